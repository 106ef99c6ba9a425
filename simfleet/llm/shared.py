"""Helpers that several document operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from simfleet.session import work_dir
from simfleet.sources.tables import table_path

#: Words as byte runs between the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    What follows starts from the files, so neither a second use nor a lost
    executor repeats the work before them.
    """
    return staged_in(df, job)[0]


def staged_in(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """As ``staged``, with the folder that was made for it."""
    folder = work_dir(df.sparkSession, job)
    path = os.path.join(folder, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``staged_in`` has made, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
