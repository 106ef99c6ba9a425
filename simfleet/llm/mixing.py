"""Mix sources to target weights, by pivotal dependent rounding.

Each document of a source should be taken as often as the source's target is
times its size, which is seldom a whole number. Pairs of documents pass fractions
to one another, at random but true to each one's expected number, until one
of the two is whole. What is left of a block of documents goes on to the next
level of a tree of blocks, until one document at most of a source is left, and
is drawn. Blocks hold documents of like size, so the words that a source gives
stay near its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from simfleet.llm.shared import WORD, read_table, staged

#: Documents that one block holds on average, if all were of one source and size; also how much fewer blocks each level has.
BLOCK_ROWS = 20_000
#: Documents that share the words of one.
PARTNERS = 64
#: Stands for a null doc_id while blocks are rounded, as pandas would turn the ids beside a null into floats.
NO_ID = -(1 << 63)


def word_count(text: str | Column) -> Column:
    """Words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target) from the (source, size) of documents.

    Sources in code-point order, null last, take the weights in turn and share
    the size of the whole by weight. None exceeds ``most`` times its own size;
    what is over goes to the others by weight. The windows hold one row for
    each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    # Sources in the order in which a growing share per weight fills them.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    shares = sources.withColumn("weight", weight).withColumn("share", share).withColumn("fits", F.col("share") * F.col("weight") <= limit)
    level = F.max(F.when(F.col("fits"), F.col("share"))).over(Window.partitionBy())
    return shares.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"))


def round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Pass words between documents until at most one row of the block isn't whole.

    What one document gets, in words, the next smaller ones give, or the other
    way round, so the block's words stay as they are. The largest come first and
    are whole at once where the rest has room for their words; the row that
    stays open is therefore a small one.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
    mass, sizes, draws = rows["mass"].tolist(), rows["size"].tolist(), rows["draw"].tolist()
    open_ = [i for i, m in enumerate(mass) if not is_whole(m)][::-1]
    while len(open_) > 1:
        a = open_.pop()
        up, down, partners, need = (1 - mass[a]) * sizes[a], mass[a] * sizes[a], [], 1.0
        for b in reversed(open_[-PARTNERS:]):
            # The part of either change that b can take.
            part = min(need, mass[b] * sizes[b] / up, (1 - mass[b]) * sizes[b] / down)
            partners.append((b, part))
            need -= part
            if need < 1e-12:
                break
        else:  # they have too little room: as many words as the next one can take
            b = open_[-1]
            up, down, partners = min(up, mass[b] * sizes[b]), min(down, (1 - mass[b]) * sizes[b]), [(b, 1.0)]
        words = up if draws[a] * (up + down) < down else -down
        draws[a] = draws[a] * 7919 % 1
        mass[a] += words / sizes[a]
        for b, part in partners:
            mass[b] -= part * words / sizes[b]
        del open_[-len(partners):]
        open_ += [b for b, _ in reversed(partners) if not is_whole(mass[b])]
        if not is_whole(mass[a]):
            open_.append(a)
    return rows.assign(mass=[float(round(m)) if is_whole(m) else m for m in mass])


def is_whole(mass: float) -> bool:
    return mass < 1e-9 or mass > 1 - 1e-9


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    ``docs`` has doc_id, text and source; other columns are ignored. A null text
    has size 0 and is not taken. Rows with one doc_id, source and size share one
    number of copies. An empty table gives no rows. A second run gives the same.
    """
    sizes = staged(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count("text").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0.0))
             .withColumn("whole", F.floor("copies")).withColumn("mass", F.col("copies") - F.col("whole")))
    units = staged(units, "mix-units")

    # Level by level: blocks of like size within a source, then ever fewer blocks.
    open_ = units.where("mass > 0").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "source", "size", "mass", F.round(F.log2("size") * 4).cast("int").alias("scale"))
    blocks, level, closed = units.count() // BLOCK_ROWS + 1, 0, []
    while True:
        last = blocks == 1
        keys = ["source"] if last else ["source", "scale", "block"]
        draw = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.lit(1 << 30)) / float(1 << 30)
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks))
        rounded = staged(open_.withColumn("draw", draw).withColumn("block", block).groupBy(*keys).applyInPandas(
            round_block, "doc_id BIGINT, source STRING, size BIGINT, mass DOUBLE, scale INT, draw DOUBLE, block BIGINT")
            .drop("draw", "block"), "mix-level")
        whole = F.col("mass").isin(0.0, 1.0)
        closed.append(rounded.where(whole))
        open_ = rounded.where(~whole)
        if last:
            break
        level, blocks = level + 1, blocks // BLOCK_ROWS + 1
    # One document of a source at most is left; its fraction is the chance to be taken.
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed - 1)), F.lit(1 << 30)) / float(1 << 30)
    drawn = open_.withColumn("mass", (draw < F.col("mass")).cast("double"))
    for part in closed:
        drawn = drawn.unionByName(part)
    extra = drawn.select("doc_id", F.col("source").alias("of"), F.col("size").alias("words"), F.col("mass").cast("bigint").alias("extra"))
    same = (F.coalesce(units["doc_id"], F.lit(NO_ID)) == extra["doc_id"]) & (units["size"] == extra["words"]) & units["source"].eqNullSafe(extra["of"])
    return (units.join(extra, same, "left")
            .select(units["doc_id"], "source", "size", "source_size", "target", "rows",
                    (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies")))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    ``docs`` is as in ``mix``; its columns stay as they are, whatever their names.
    Rows with one doc_id, source and size are taken equally often.
    """
    taken = mix(docs, **settings).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.col("source").cast("string").alias("of"),
                       word_count("text").alias("words"))
    same = rows["id"].eqNullSafe(taken["doc_id"]) & (rows["words"] == taken["size"]) & rows["of"].eqNullSafe(taken["source"])
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents and return how many words the mix takes of each."""
    units = mix(read_table(spark, data_dir, "documents"))
    each = units.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
