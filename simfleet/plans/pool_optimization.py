"""Rate plans for devices sharing a data pool, chosen to lower the pool's charge.

A pool (``customer_rate_pool_id``, carrier) shares its plans' allowances: with
``n_p`` devices on plan ``p`` the pool pays

    sum(n_p * base_p) + r * max(0, U - sum(n_p * plan_mb_p))

where ``U`` is the pool's usage in MB and ``r`` the pooled overage rate (the
lowest overage rate among the carrier's pooling plans). Candidate plans are the
carrier's active pooling plans with both rates set.

The search starts every pool with all devices on the plan with the lowest base
rate and repeats, for all pools at once, the best single move "put ``k``
devices of plan ``a`` on plan ``b``". For a fixed pair the cost is convex and
piecewise linear in ``k``, so its best ``k`` is an end point or a breakpoint;
only those are tried. A round is one Spark job over the (pool, plan) state
table, whose size is bounded by the plans per carrier; the state is
checkpointed every round so lineage stays short. Rounds stop when no pool
improves. Devices are then placed: the largest plans go to the heaviest users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import charge
from ..functions.units import bytes_to_mb
from ..operators.devices import devices
from ..operators.joins import fixed_dim, top1
from ..operators.numbering import row_number_within
from ..session import staged
from ..sources.tables import Tables

POOL = ["customer_rate_pool_id", "service_provider_id"]
MONEY = "decimal(38,4)"
MB = "decimal(38,10)"


def pool_members(t: Tables) -> DataFrame:
    """Active pooled devices of active carriers with their usage in MB."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["service_provider_id", "customer_rate_pool_id", "carrier_cycle_usage", "is_active"])
    dev = dev.where(F.col("is_active") & F.col("customer_rate_pool_id").isNotNull())
    sp = fixed_dim(t.service_provider.where(F.col("is_active"))
                   .select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    dev = dev.join(sp, "service_provider_id", "inner")
    return dev.select("family", "device_id", *POOL, "carrier_cycle_usage", "integration_id",
                      bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id")).alias("usage_mb"))


def candidate_plans(t: Tables) -> DataFrame:
    rp = t.rate_plan.where(F.col("is_active") & F.col("allows_sim_pooling") & F.col("base_rate").isNotNull()
                           & F.col("overage_rate_cost").isNotNull())
    return fixed_dim(rp.select(F.col("id").alias("plan_id"), "service_provider_id",
                               F.col("plan_mb").cast(MB).alias("plan_mb"),
                               F.col("base_rate").cast(MONEY).alias("base_rate"),
                               F.col("overage_rate_cost").cast(MONEY).alias("overage_rate_cost")), "rate_plan")


def pool_cost(base_total: F.Column, usage: F.Column, alloc: F.Column, rate: F.Column) -> F.Column:
    excess = F.greatest(usage.cast("decimal(30,10)") - alloc.cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
    return charge(base_total, excess, rate)


def initial_state(members: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pools, state)``: per pool N, U, r; per (pool, plan) the starting device count."""
    pools = members.groupBy(*POOL).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum(F.coalesce("carrier_cycle_usage", F.lit(0)).cast("decimal(38,0)")).alias("_bytes"),
        F.max("integration_id").alias("integration_id"))
    pools = pools.withColumn("usage_mb", bytes_to_mb(F.col("_bytes"), F.col("integration_id"))) \
                 .drop("_bytes", "integration_id")
    rate = plans.groupBy("service_provider_id").agg(F.min("overage_rate_cost").alias("rate"))
    pools = pools.join(F.broadcast(rate), "service_provider_id", "inner")
    cheapest = top1(plans, ["service_provider_id"], ["base_rate", "plan_id"], []) \
        .select("service_provider_id", F.col("_o1").alias("start_plan"))
    state = pools.join(plans, "service_provider_id", "inner").join(F.broadcast(cheapest), "service_provider_id") \
        .select(*POOL, "plan_id", "plan_mb", "base_rate",
                F.when(F.col("plan_id") == F.col("start_plan"), F.col("devices")).otherwise(F.lit(0))
                .cast("bigint").alias("n"))
    return pools, state


def pool_totals(pools: DataFrame, state: DataFrame) -> DataFrame:
    tot = state.groupBy(*POOL).agg(
        F.sum(F.col("n") * F.col("base_rate")).alias("base_total"),
        F.sum(F.col("n") * F.col("plan_mb")).alias("alloc"))
    out = pools.join(tot, POOL, "inner")
    return out.withColumn("cost", pool_cost(F.col("base_total"), F.col("usage_mb"), F.col("alloc"), F.col("rate")))


def best_moves(pools: DataFrame, state: DataFrame) -> DataFrame:
    """Per pool, the best improving single move ``(a, b, k)`` and its cost; pools without one drop out."""
    tot = pool_totals(pools, state)
    src = state.where(F.col("n") > 0).select(*POOL, F.col("plan_id").alias("a"), F.col("n").alias("n_a"),
                                             F.col("plan_mb").alias("mb_a"), F.col("base_rate").alias("base_a"))
    dst = state.select(*POOL, F.col("plan_id").alias("b"), F.col("plan_mb").alias("mb_b"),
                       F.col("base_rate").alias("base_b"))
    pairs = src.join(dst, POOL, "inner").where(F.col("a") != F.col("b")).join(tot, POOL, "inner")
    excess = F.col("usage_mb").cast("decimal(30,10)") - F.col("alloc").cast("decimal(30,10)")
    d = (F.col("mb_b") - F.col("mb_a")).cast("decimal(30,10)")
    ratio = F.when(d != 0, F.abs(excess) / F.abs(d))
    ks = F.array(F.lit(1).cast("bigint"), F.col("n_a"),
                 F.floor(ratio).cast("bigint"), F.ceil(ratio).cast("bigint"))
    moves = pairs.withColumn("k", F.explode(F.array_distinct(ks))) \
        .where(F.col("k").isNotNull() & (F.col("k") >= 1) & (F.col("k") <= F.col("n_a")))
    new_base = F.col("base_total") + F.col("k") * (F.col("base_b") - F.col("base_a"))
    new_alloc = F.col("alloc") + F.col("k") * d
    moves = moves.withColumn("new_cost", pool_cost(new_base, F.col("usage_mb"), new_alloc, F.col("rate"))) \
                 .where(F.col("new_cost") < F.col("cost"))
    best = top1(moves, POOL, ["new_cost", "a", "b", "k"], [])
    return best.select(*POOL, F.col("_o1").alias("a"), F.col("_o2").alias("b"), F.col("_o3").alias("k"))


def apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame:
    s = state.join(moves, POOL, "left")
    n = (F.col("n") - F.when(F.col("plan_id") == F.col("a"), F.col("k")).otherwise(0)
         + F.when(F.col("plan_id") == F.col("b"), F.col("k")).otherwise(0))
    return s.select(*POOL, "plan_id", "plan_mb", "base_rate", n.cast("bigint").alias("n"))


def optimize_mix(pools: DataFrame, state: DataFrame) -> tuple[DataFrame, int]:
    """Improve every pool's mix until no single move helps; returns the final state and rounds run.

    Each round lowers a cost, so the rounds end.
    """
    state = state.checkpoint()
    rounds = 0
    while True:
        moves = best_moves(pools, state).checkpoint()
        if moves.isEmpty():
            break
        state = apply_moves(state, moves).checkpoint()
        rounds += 1
    return state, rounds


def place_devices(members: DataFrame, state: DataFrame) -> DataFrame:
    """Give the heaviest users the largest plans, filling each plan's device count in turn."""
    ranked = row_number_within(members, POOL, ["usage_mb", "family", "device_id"], "pos",
                               descending=[True, False, False])
    w = Window.partitionBy(*POOL).orderBy(F.col("plan_mb").desc(), F.col("plan_id").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = state.where(F.col("n") > 0).withColumn("_hi", F.sum("n").over(w)) \
        .withColumn("_lo", F.col("_hi") - F.col("n") + 1).select(*POOL, "plan_id", "_lo", "_hi")
    placed = ranked.join(ranges, POOL, "inner").where(F.col("pos").between(F.col("_lo"), F.col("_hi")))
    return placed.select("family", "device_id", *POOL, "plan_id", "usage_mb")


def optimize_pools(t: Tables) -> DataFrame:
    members = pool_members(t)
    plans = candidate_plans(t)
    pools, state = initial_state(members, plans)
    pools = pools.checkpoint()
    start = pool_totals(pools, state).select(*POOL, F.col("cost").alias("start_cost"))
    final, rounds = optimize_mix(pools, state)
    # Read back from files, whose size Spark knows; it takes a checkpoint for a huge table.
    pools, final = staged(pools, "pool_usage"), staged(final, "pool_mix")
    end = pool_totals(pools, final).select(*POOL, F.col("cost").alias("pool_cost"))
    placed = place_devices(members, final).select("family", "device_id", "plan_id")
    # Every pooled device appears; pools whose carrier has no pooling plan get no plan and no cost.
    out = members.select("family", "device_id", *POOL, "usage_mb") \
        .join(placed, ["family", "device_id"], "left").join(end, POOL, "left").join(start, POOL, "left")
    return out.withColumn("rounds", F.lit(rounds)) \
        .select("family", "device_id", *POOL, "plan_id", "usage_mb", "pool_cost", "start_cost", "rounds")


def run_pool_plan_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return optimize_pools(Tables(spark, data_dir))
