"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before has kept, and returns those that it keeps, with the columns of
``documents``; the last returns the packed sequences. Labels to learn from are
read from ``data_dir``.

Null texts, like those with fewer than 20 words, go in the first stage. Null ids
and sources are kept as they are, further columns may have any name, and a table
without rows gives one without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from simfleet.llm import mixing, near_duplicates, packing, quality, toxicity
from simfleet.llm.shared import read_table, staged, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def civil_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more. Unlabelled documents are scored like the others."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs.select(F.struct("*").alias("row"), "text"), model).where("score < 0.7").select("row.*")


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, on shingles of five words.

    Documents are told apart by id and text together, so different texts with one
    id, or without any, are all kept. Of repeated rows one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("key"), "text")
    found = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias("key")).distinct()
    return rows.drop("text").dropDuplicates(["key"]).join(kept, "key").select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", different_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
