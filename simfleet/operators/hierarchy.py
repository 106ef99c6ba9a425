"""Totals over parent links of any depth, loops included.

A group is a node and everything below it. Listing every (ancestor, node) pair
grows with the depth of the tree, so totals double their reach instead: once a
node knows the total of everything less than d steps below it, adding the totals
known to the nodes exactly d steps below gives everything less than 2d steps
below. A tree of depth d takes about log2 d rounds of one aggregate and two
joins, and no row is ever repeated for its ancestors.

Parents can form loops, and all nodes of a loop have the same group. Each loop is
therefore first contracted to one node, the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def loops(links: DataFrame) -> DataFrame:
    """``(id, loop)`` for each node of ``links`` (id, above) on a loop; ``loop`` is the smallest id on it.

    Each round doubles how far up a node looks and keeps the nodes that some node
    looks at. Nodes that reach a top drop out at once, side branches of a loop
    after as many rounds as their depth doubles. What stays unchanged in number
    and in its smallest ids is the loops, each seen whole.
    """
    seen = staged(links.where("above IS NOT NULL").select("id", F.col("above").alias("far"), F.col("id").alias("loop")), "loops")
    size = seen.count()
    while size:
        ahead = seen.select(F.col("id").alias("far"), F.col("far").alias("next"), F.col("loop").alias("ahead"))
        moved = seen.join(ahead, "far").select(
            "id", F.col("next").alias("far"), F.least("loop", "ahead").alias("loop"), (F.col("ahead") < F.col("loop")).alias("changed"))
        moved = staged(moved, "loops")
        looked_at = moved.select(F.col("far").alias("id")).distinct()
        seen = staged(moved.join(looked_at, "id", "left_semi"), "loops")
        left, changed = seen.agg(F.count("*"), F.count_if("changed")).first()
        if left == size and not changed:
            break
        size, seen = left, seen.drop("changed")
    return seen.select("id", "loop")


def group_totals(nodes: DataFrame, node: str, parent: str, values: Sequence[str]) -> DataFrame:
    """``nodes`` with ``group_<value>``: each value summed over the node and all nodes below it.

    ``node`` is unique. A parent that is null or no node counts as none; a node
    that is its own parent, or one of several on a loop, counts once per group.
    Null values count as 0 and totals keep the type of their column. A row whose
    ``node`` is null stands alone.
    """
    known = nodes.select(F.col(node).alias("id"), F.col(parent).alias("above"), *values).where("id IS NOT NULL")
    known = staged(known.join(known.select(F.col("id").alias("above"), F.lit(True).alias("there")), "above", "left")
                   .withColumn("above", F.when(F.col("there"), F.col("above"))).drop("there"), "hierarchy")
    on_loop = loops(known.select("id", "above"))
    # A loop hangs below nothing; any other node hangs below its parent's loop, if that is on one.
    placed = (known.join(on_loop, "id", "left")
              .join(on_loop.select(F.col("id").alias("above"), F.col("loop").alias("loop_above")), "above", "left")
              .select("id", F.coalesce("loop", "id").alias("top"), *values,
                      F.when(F.col("loop").isNull(), F.coalesce("loop_above", "above")).alias("far")))
    types = dict(known.dtypes)

    def total(value: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(types[value]).alias(value)

    reach = staged(placed.groupBy("top").agg(F.max("far").alias("far"), *map(total, values)), "hierarchy")
    while not reach.where("far IS NOT NULL").isEmpty():
        below = reach.where("far IS NOT NULL").groupBy(F.col("far").alias("top")).agg(*(F.sum(v).alias(f"below_{v}") for v in values))
        ahead = reach.select(F.col("top").alias("far"), F.col("far").alias("next"))
        reach = staged(reach.join(below, "top", "left").join(ahead, "far", "left").select(
            "top", F.col("next").alias("far"),
            *((F.col(v) + F.coalesce(f"below_{v}", F.lit(0))).cast(types[v]).alias(v) for v in values)), "hierarchy")

    groups = placed.select(F.col("id").alias(node), "top").join(reach, "top").select(node, *(F.col(v).alias(f"group_{v}") for v in values))
    own = {f"group_{v}": F.coalesce(F.col(f"group_{v}"), F.col(v), F.lit(0)).cast(types[v]) for v in values}
    return nodes.join(groups, node, "left").withColumns(own)
