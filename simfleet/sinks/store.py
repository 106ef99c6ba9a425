"""Versioned parquet tables with keyed merges, job marks and CSV exports.

Plain parquet has no transactions, so a table is a folder of immutable version
folders plus a ``_commits`` folder. A writer first writes the new version in
full, then creates the commit file ``_commits/<version>``; readers take the
highest committed version. A job that stops mid-write leaves an uncommitted
folder that no reader sees, and a rerun writes a fresh version, so restarts
never expose partial data or duplicate keys.

Small files (commit markers, job marks) go through the Hadoop file system API,
so the same code works on local disks and on shared cluster storage.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bucket count of keyed tables that jobs keep merging into (stream state, landed
# copies). Size it so one bucket is a comfortable single-task rewrite.
DEFAULT_BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> bool:
    """Create a small text file; with ``overwrite=False`` fail (False) if it exists.

    The text is written under another name and renamed, so a reader finds all of
    it or no file.
    """
    fs, p = _fs(spark, path)
    if not overwrite and fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if overwrite else rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(part), fs.makeQualified(p), how)
    except Py4JJavaError:
        fs.delete(part, False)
        if overwrite or not fs.exists(p):
            raise
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """Named versioned tables under one root folder.

    A table may be bucketed by a hash of its key columns (``buckets``): each
    bucket lives in its own folder, and a keyed merge rewrites only the
    buckets its keys fall into, while the commit carries the other buckets'
    folders over unchanged. Without buckets a merge rewrites the table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.buckets = buckets

    def _table(self, name: str) -> str:
        return os.path.join(self.root, name)

    # -- metadata and commits ---------------------------------------------------------
    def _meta(self, name: str) -> dict:
        text = read_text(self.spark, os.path.join(self._table(name), "_meta.json"))
        return json.loads(text) if text else {}

    def _ensure_meta(self, name: str, keys: Sequence[str], schema) -> dict:
        meta = self._meta(name)
        # Only a new table becomes bucketed; one first written whole stays whole.
        if not meta and self.buckets and keys and not self.exists(name):
            meta = {"keys": list(keys), "buckets": int(self.buckets), "schema": schema.json()}
            write_text(self.spark, os.path.join(self._table(name), "_meta.json"), json.dumps(meta))
        return meta

    def current_version(self, name: str) -> int | None:
        commits = [int(n) for n in list_names(self.spark, os.path.join(self._table(name), "_commits"))
                   if n.isdigit()]
        return max(commits) if commits else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _entries(self, name: str, v: int | None) -> list[tuple[int | None, str]]:
        """``(bucket, folder)`` pairs of a committed version (bucket is None when unbucketed)."""
        if v is None:
            return []
        text = read_text(self.spark, os.path.join(self._table(name), "_commits", f"{v:08d}")) or ""
        out = []
        for line in text.splitlines():
            if not line.strip():
                continue
            if "\t" in line:
                b, path = line.split("\t", 1)
                out.append((int(b), path))
            else:
                out.append((None, line))
        return out

    def _commit(self, name: str, v: int, entries: Sequence[tuple[int | None, str]]) -> int:
        text = "\n".join(path if b is None else f"{b}\t{path}" for b, path in entries)
        if not write_text(self.spark, os.path.join(self._table(name), "_commits", f"{v:08d}"), text,
                          overwrite=False):
            raise RuntimeError(f"concurrent commit of {name} version {v}")
        return v

    # -- reading -------------------------------------------------------------------------
    def _read_paths(self, paths: Sequence[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read(self, name: str, schema=None) -> DataFrame | None:
        v = self.current_version(name)
        meta = self._meta(name)
        if schema is None and meta.get("schema"):
            from pyspark.sql.types import StructType
            schema = StructType.fromJson(json.loads(meta["schema"]))
        if v is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self._read_paths([p for _, p in self._entries(name, v)], schema)

    # -- writing -------------------------------------------------------------------------
    def _write_folder(self, name: str, v: int, df: DataFrame, partition_by: Sequence[str]) -> str:
        path = os.path.join(self._table(name), f"v{v:08d}")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _bucket_col(self, meta: dict):
        return F.pmod(F.xxhash64(*[F.col(k) for k in meta["keys"]]), F.lit(meta["buckets"]))

    def _write_buckets(self, name: str, v: int, df: DataFrame, meta: dict) -> list[tuple[int, str]]:
        # One file per bucket: rows are shuffled by bucket (at the session's shuffle
        # parallelism, so one task may write several buckets) before the partitioned write.
        keyed = df.withColumn("bucket", self._bucket_col(meta))
        path = self._write_folder(name, v, keyed.repartition("bucket"), ["bucket"])
        leaves = [n for n in list_names(self.spark, path) if n.startswith("bucket=")]
        return [(int(n.split("=", 1)[1]), os.path.join(path, n)) for n in leaves]

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version and commit it."""
        v = (self.current_version(name) or 0) + 1
        meta = self._meta(name)
        if meta.get("buckets") and not partition_by:
            return self._commit(name, v, self._write_buckets(name, v, df, meta))
        return self._commit(name, v, [(None, self._write_folder(name, v, df, partition_by))])

    def append(self, name: str, df: DataFrame) -> int:
        """Commit a version made of the current data folders plus new folders holding ``df``.

        Nothing already written is rewritten, and readers see the new rows only
        once the commit file exists.
        """
        cur = self.current_version(name)
        v = (cur or 0) + 1
        meta = self._meta(name)
        new = self._write_buckets(name, v, df, meta) if meta.get("buckets") else \
            [(None, self._write_folder(name, v, df, ()))]
        return self._commit(name, v, self._entries(name, cur) + new)

    def merge(self, name: str, updates: DataFrame, keys: Sequence[str],
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Commit ``combine(current rows, updates)`` as the next version.

        On a bucketed table ``current rows`` are only those in the buckets the
        update keys fall into (their number is at most the bucket count), and
        only those buckets are rewritten; ``combine`` must keep every key in
        its bucket (it sees and returns whole buckets).
        """
        schema = updates.schema
        meta = self._ensure_meta(name, keys, schema)
        cur = self.current_version(name)
        entries = self._entries(name, cur)
        if meta.get("buckets") and not entries:
            touched = set()
            current = self.spark.createDataFrame([], schema)
        elif meta.get("buckets"):
            touched = {r[0] for r in updates.select(self._bucket_col(meta)).distinct().collect()}
            current = self._read_paths([p for b, p in entries if b in touched], schema)
        else:
            touched = None
            current = self._read_paths([p for _, p in entries], schema)
        merged = combine(current, updates)
        v = (cur or 0) + 1
        if touched is None:
            return self._commit(name, v, [(None, self._write_folder(name, v, merged, ()))])
        kept_entries = [(b, p) for b, p in entries if b not in touched]
        return self._commit(name, v, kept_entries + self._write_buckets(name, v, merged, meta))

    def upsert(self, name: str, updates: DataFrame, keys: Sequence[str],
               order: Sequence[str] = (), keep_columns_on_update: Sequence[str] = ()) -> int:
        """Keyed merge: update rows whose keys exist, insert the others.

        Within ``updates`` the last row per key by ``order`` wins (any row when
        no order is given: callers pass de-duplicated input). Columns in
        ``keep_columns_on_update`` keep their stored value on update.
        """
        schema = updates.schema
        if order:
            w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order])
            latest = updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        else:
            latest = updates.dropDuplicates(list(keys))

        def combine(current: DataFrame, new: DataFrame) -> DataFrame:
            if keep_columns_on_update:
                kept = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep_columns_on_update])
                new = new.join(kept, list(keys), "left")
                for c in keep_columns_on_update:
                    new = new.withColumn(c, F.coalesce(F.col(f"_old_{c}"), F.col(c))).drop(f"_old_{c}")
                new = new.select(*schema.names)
            return current.join(new.select(*keys), list(keys), "left_anti").unionByName(new.select(*schema.names))

        return self.merge(name, latest, keys, combine)


class JobState:
    """High-water marks and status of copy jobs, one small JSON file per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, job: str) -> str:
        return os.path.join(self.root, "_jobs", f"{job}.json")

    def load(self, job: str) -> dict:
        text = read_text(self.spark, self._path(job))
        return json.loads(text) if text else {}

    def save(self, job: str, state: dict) -> None:
        write_text(self.spark, self._path(job), json.dumps(state, default=str, sort_keys=True))


def write_partitioned(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by columns and return the written table, typed as ``df``."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, labels: dict[str, str] | None = None,
              single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header row, renaming columns to display ``labels``.

    ``single_file`` merges the output into one file (for small downloads);
    large exports keep the natural partitioning and write in parallel.
    """
    out = df
    if labels:
        out = out.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
