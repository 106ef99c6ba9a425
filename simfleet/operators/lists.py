"""Lists inside values: comma-separated id lists turned into names, and
parent/child/grandchild name columns turned into a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_for_id_list(df: DataFrame, key: str, list_col: str, lookup: DataFrame, lookup_id: str,
                      lookup_name: str, out: str, sep: str = ", ") -> DataFrame:
    """Replace a comma-separated id list with the matching names, in list order.

    Ids without a name are skipped; an empty or null list gives null. The
    exploded ids join the lookup as an ordinary equi-join, so a long list or a
    large lookup is handled by the planner like any other join.
    """
    ids = df.select(key, F.posexplode(F.split(F.col(list_col), ",")).alias("_pos", "_raw")) \
        .withColumn("_id", F.trim("_raw").try_cast(lookup.schema[lookup_id].dataType)) \
        .where(F.col("_id").isNotNull())
    named = ids.join(lookup.select(F.col(lookup_id).alias("_id"), F.col(lookup_name).alias("_name")), "_id", "inner")
    joined = named.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_name"))).alias("_items"))
    joined = joined.select(key, F.concat_ws(sep, F.transform("_items", lambda s: s["_name"])).alias(out))
    return df.join(joined, key, "left")


def hierarchy(df: DataFrame, levels: Sequence[str], absent: str = "None") -> DataFrame:
    """Tree of up to three name levels: one row per top value with its children and their children.

    A value equal to ``absent`` (or null) means the level is missing for that
    row. Children and grandchildren are sorted, unique lists.
    """
    top, mid, low = levels

    def present(c: str) -> F.Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != absent), F.col(c))

    d = df.select(present(top).alias("t"), present(mid).alias("m"), present(low).alias("l")) \
        .where(F.col("t").isNotNull())
    second = d.groupBy("t", "m").agg(F.array_sort(F.collect_set("l")).alias("children"))
    tree = second.groupBy("t").agg(
        F.array_sort(F.collect_list(F.when(F.col("m").isNotNull(),
                                           F.struct(F.col("m").alias("name"), "children")))).alias("children"))
    return tree.select(F.col("t").alias(top), "children")
