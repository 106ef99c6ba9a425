"""An index from three-letter pieces to rows, so that a phrase search reads few of them.

Any text that contains a phrase contains each of its pieces. The index lists, for
every piece, the rows that have it; a search takes the rows listed under all
pieces of the phrase, and checks the text of those rows alone.

- ``rows``: the search copy, a folder for each block of rows.
- ``pieces``: for each piece and block, the places of its rows in the block,
  dealt over folders by the piece.

A phrase of fewer than three letters has no piece and is looked for in all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import row_number_within
from ..session import work_dir
from ..sources.tables import Tables
from .search import SEARCH_PHRASE_SQL, search_copy

PIECE = 3
BLOCK_ROWS = 100_000
FOLDERS = 64
PIECES_SCHEMA = "piece STRING, block BIGINT, places ARRAY<INT>, folder INT"


def pieces_of(text: Column) -> Column:
    """The different pieces of a text."""
    last = F.length(text) - PIECE + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def build_index(copy: DataFrame, folder: str, block_rows: int = BLOCK_ROWS) -> None:
    """Write the index of a search copy (family, id, search_text and more) under ``folder``.

    Rows follow one another by customer, so that the devices of one customer, for
    which most searches look, lie in few blocks. A null text matches nothing.
    """
    spark = copy.sparkSession
    placed = row_number_within(copy, [], ["customer_name", "family", "id"], "at")
    placed = placed.withColumns({"block": F.floor((F.col("at") - 1) / block_rows), "place": ((F.col("at") - 1) % block_rows).cast("int")})
    # Without rows there would be no partition, and so no file that holds the columns.
    by_block = [] if placed.isEmpty() else ["block"]
    placed.drop("at").hint("rebalance", "block").write.partitionBy(*by_block).parquet(os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    listed = (rows.select("block", "place", F.explode(pieces_of(F.col("search_text"))).alias("piece"))
              .groupBy("piece", "block").agg(F.sort_array(F.collect_list("place")).alias("places")))
    (listed.withColumn("folder", F.pmod(F.xxhash64("piece"), F.lit(FOLDERS)).cast("int")).repartition("folder").sortWithinPartitions("folder", "piece")
     .write.partitionBy("folder").parquet(os.path.join(folder, "pieces")))


def find_phrase(spark: SparkSession, folder: str, phrase: str) -> DataFrame:
    """The rows of the index at ``folder`` whose text contains ``phrase``, case and outer blanks aside."""
    needle = phrase.strip().lower()
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    pieces = sorted({needle[i:i + PIECE] for i in range(len(needle) - PIECE + 1)})
    if pieces:
        wanted = spark.createDataFrame([(p,) for p in pieces], "piece STRING").select(F.pmod(F.xxhash64("piece"), F.lit(FOLDERS)).cast("int"))
        folders = sorted({r[0] for r in wanted.collect()})
        listed = spark.read.schema(PIECES_SCHEMA).parquet(os.path.join(folder, "pieces")).where(F.col("folder").isin(folders) & F.col("piece").isin(pieces))
        # Places listed under every piece; one block has at most as many as it has rows.
        common = F.aggregate(F.slice("all", 2, len(pieces)), F.col("all")[0], lambda found, more: F.array_intersect(found, more))
        found = (listed.groupBy("block").agg(F.collect_list("places").alias("all")).where(F.size("all") == len(pieces))
                 .select("block", F.explode(common).alias("place")))
        # The blocks are named in the filter, so that no file of another one is read.
        blocks = [r["block"] for r in found.select("block").distinct().collect()]
        rows = rows.where(F.col("block").isin(blocks)).join(found, ["block", "place"], "left_semi")
    return rows.where(F.col("search_text").contains(needle)).drop("block", "place")


def run_search_phrase_indexed(spark: SparkSession, data_dir: str, phrase: str = "acme") -> DataFrame:
    """Index the search copy and answer a phrase search from the index."""
    folder = work_dir(spark, "search_index")
    build_index(search_copy(Tables(spark, data_dir)), os.path.join(folder, "index"))
    hits = find_phrase(spark, os.path.join(folder, "index"), phrase).where("is_active").select("family", "id", "iccid")
    return row_number_within(hits, [], ["family", "id"], "rank")


SEARCH_PHRASE_INDEXED_SQL = SEARCH_PHRASE_SQL
