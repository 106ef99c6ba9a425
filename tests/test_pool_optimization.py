from decimal import ROUND_HALF_UP, Decimal

from simfleet.plans import pool_optimization as po
from simfleet.sources.tables import Tables


def _cost(mix, plans, usage, rate):
    base = sum(n * plans[p][1] for p, n in mix.items())
    alloc = sum(n * plans[p][0] for p, n in mix.items())
    return (base + max(Decimal(0), usage - alloc) * rate).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_pools_reach_a_local_optimum(spark, small_dir):
    t = Tables(spark, small_dir)
    out = po.run_pool_plan_optimization(spark, small_dir).collect()
    assert out
    members = po.pool_members(t).collect()
    assert len(out) == len(members)
    plans = {}
    for r in po.candidate_plans(t).collect():
        plans.setdefault(r["service_provider_id"], {})[r["plan_id"]] = (r["plan_mb"], r["base_rate"],
                                                                         r["overage_rate_cost"])
    pools = {}
    for r in out:
        if r["service_provider_id"] not in plans:
            assert r["plan_id"] is None and r["pool_cost"] is None
            continue
        pools.setdefault((r["customer_rate_pool_id"], r["service_provider_id"]), []).append(r)
    assert pools
    usage_by_pool = {(r["customer_rate_pool_id"], r["service_provider_id"]): r["usage_mb"]
                     for r in po.initial_state(po.pool_members(t), po.candidate_plans(t))[0].collect()}
    for key, rows in pools.items():
        cand = {p: (v[0], v[1]) for p, v in plans[key[1]].items()}
        rate = min(v[2] for v in plans[key[1]].values())
        mix = {}
        for r in rows:
            mix[r["plan_id"]] = mix.get(r["plan_id"], 0) + 1
        usage = usage_by_pool[key]
        cost = _cost(mix, cand, usage, rate)
        assert cost == rows[0]["pool_cost"] and cost <= rows[0]["start_cost"]
        for a, na in mix.items():
            for b in cand:
                if a == b:
                    continue
                for k in range(1, na + 1):
                    trial = dict(mix)
                    trial[a] -= k
                    trial[b] = trial.get(b, 0) + k
                    assert _cost(trial, cand, usage, rate) >= cost


def test_heaviest_users_get_largest_plans(spark, small_dir):
    out = po.run_pool_plan_optimization(spark, small_dir).collect()
    t = Tables(spark, small_dir)
    mb = {r["plan_id"]: r["plan_mb"] for r in po.candidate_plans(t).collect()}
    pools = {}
    for r in out:
        if r["plan_id"] is not None:
            pools.setdefault((r["customer_rate_pool_id"], r["service_provider_id"]), []).append(r)
    for rows in pools.values():
        rows.sort(key=lambda r: (-r["usage_mb"], r["family"], r["device_id"]))
        sizes = [mb[r["plan_id"]] for r in rows]
        assert sizes == sorted(sizes, reverse=True)
