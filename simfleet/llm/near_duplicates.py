"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Documents with equal shingle sets form a class; only its smallest doc_id goes on.
2. A sketch has 128 registers: of the smallest hash in each, the number of
   leading zeros and ten more bits. Four registers in a row are a band; classes
   that share a band meet in a bucket.
3. In each bucket one class, a different one in each band, is compared with all
   others. Pairs whose estimated similarity is near the threshold or above are
   confirmed on the full sets, the likeliest of each class first, and linked.
4. Where a bucket still holds more than one component, every class outside its
   main component is compared with all others, in blocks, on a sketch of 1024
   registers. So no pair of a bucket is left out, and a large group of copies
   costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from simfleet.llm.components import components
from simfleet.llm.shared import read_table, staged

REGISTERS, BAND = 128, 4
#: Chance that two different smallest hashes give one register, for sets of like size:
#: the integral of exp(-2x) * x / 1400, where x / 1400 is the mean width of a register's range at x.
COLLISIONS = 1.8e-4
#: How far an estimate may lie under the threshold: four standard deviations at a similarity of 0.8.
SLACK = 0.14
#: Registers of the sketch that decides which pairs of large buckets are worth a look at their texts.
FINE = 1024
#: Classes that are compared with one another in one step.
BLOCK = 512
#: The registers from which an empty one takes its value: the first in its row that isn't empty.
LENDERS = np.stack([np.concatenate([[j], np.random.default_rng(j).permutation(np.delete(np.arange(REGISTERS), j))]) for j in range(REGISTERS)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """For each text the sorted different hashes of its shingles; A-Z count as a-z.

    A text with fewer words gives one hash of all of them; one without words, or a null, none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    at = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()] or [0], dtype=np.uint64)
    real = np.array([bool(w) for w in coded.dictionary.to_pylist()] or [False])
    order = coded.indices.to_numpy()
    kept = real[order]  # white space at either end leaves an empty word
    at = np.concatenate([[0], np.cumsum(kept)])[at - at[0]]
    flat = hashes[order[kept]]
    rolled = np.zeros(len(flat), dtype=np.uint64)
    for k in range(words_each):
        rolled[: len(flat) - k] = rolled[: len(flat) - k] * np.uint64(0x9E3779B97F4A7C15) + flat[k:]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        if b - a >= words_each:
            out.append(np.unique(rolled[a: b - words_each + 1]))
        else:
            out.append(np.array([xxhash.xxh64_intdigest(flat[a:b].tobytes())], dtype=np.uint64) if b > a else flat[:0])
    return out


def fill(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` registers of a sorted set of hashes; 0 marks an empty one."""
    filled = np.zeros(size, dtype=np.uint16)
    # A float's exponent counts the leading zeros, and its next ten bits follow them.
    value = (((hashes // np.uint64(size)).astype(np.float64) + 1).view(np.uint64) >> np.uint64(42)).astype(np.uint16)
    filled[(hashes % np.uint64(size)).astype(np.int64)[::-1]] = value[::-1]  # the last, and so the smallest, stays
    return filled


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set of hashes, empty ones filled from others."""
    filled = fill(hashes, REGISTERS)
    used = filled > 0
    return filled if used.all() else filled[LENDERS[np.arange(REGISTERS), used[LENDERS].argmax(axis=1)]]


def similarity(same: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the equality of registers (last axis), without chance collisions."""
    return (same.mean(axis=-1) - COLLISIONS) / (1 - COLLISIONS)


def may_reach(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity from fine registers, and whether the true one may be ``threshold`` or more.

    The room for error is four standard deviations of a draw without return: the
    registers in use, out of as many shingles as usually fill so many. One
    register more allows for sets of a few shingles.
    """
    used = ((a > 0) | (b > 0)).sum(axis=-1)
    near = (((a == b) & (a > 0)).sum(axis=-1) / used - COLLISIONS) / (1 - COLLISIONS)
    shingles = -FINE * np.log1p(-np.minimum(used, FINE - 0.5) / FINE)
    room = 4 * np.sqrt(threshold * (1 - threshold) / used * (1 - used / np.maximum(shingles, used))) + 1 / used
    return near, near >= threshold - room


def registers(column: pa.Array, size: int = REGISTERS) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, size)


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words_each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([sketch(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.mapInArrow(sign, "doc_id BIGINT, n_shingles BIGINT, set_id BINARY, sketch BINARY")


def estimated(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """(a, b, near) of the pairs whose estimated similarity is ``least`` or more."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = similarity(registers(batch.column("sketch_a")) == registers(batch.column("sketch_b")))
            keep = pa.array(near >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(keep), batch.column("b").filter(keep), pa.array(near).filter(keep)], names=["a", "b", "near"])

    of = lambda side: classes.select(F.col("class").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(estimate, "a BIGINT, b BIGINT, near DOUBLE")


def confirmed(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b) of the pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                keep = []
                for x, y in zip(shingle_sets(part.column("text_a"), words_each), shingle_sets(part.column("text_b"), words_each)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                keep = pa.array(keep, pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(c).filter(keep) for c in "ab"], names=["a", "b"])

    of = lambda side: texts.select(F.col("class").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a BIGINT, b BIGINT")


def labelled(rows: DataFrame, node: str, labels: DataFrame | None, name: str) -> DataFrame:
    """Add the component of column ``node``; a node without links is its own."""
    if labels is None:
        return rows.withColumn(name, F.col(node))
    of = labels.select(F.col("node").alias(node), F.col("component").alias("_label"))
    return rows.join(of, node, "left").withColumn(name, F.coalesce("_label", node)).drop("_label")


def joined(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``labels`` after more ``links`` (a, b) between their components."""
    ends = labelled(labelled(links, "a", labels, "in_a"), "b", labels, "in_b")
    moved = components(ends.select(F.col("in_a").alias("a"), F.col("in_b").alias("b")))
    if labels is None:
        return moved
    known = labelled(labels.withColumnRenamed("component", "was"), "was", moved, "component").select("node", "component")
    return staged(known.unionByName(moved.join(labels, "node", "left_anti")), "near-labels")


def link_pool(pool: DataFrame, labels: DataFrame | None, texts: DataFrame, words_each: int, percent: int) -> DataFrame | None:
    """Components after every pair of ``pool`` (a, b, near) either is a link or would join nothing new.

    The likeliest pair of each class goes first; of the others, only those
    between components need a look.
    """
    number = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("near"), "a"))
    pool = staged(pool.withColumn("first", number == 1), "near-pool")
    for turn in (F.col("first"), ~F.col("first")):
        now = labelled(labelled(pool.where(turn), "a", labels, "in_a"), "b", labels, "in_b").where("in_a <> in_b")
        found = staged(confirmed(now.select("a", "b"), texts, words_each, percent), "near-links")
        if not found.isEmpty():
            labels = joined(labels, found)
    return labels


def fine_sketches(texts: DataFrame, words_each: int) -> DataFrame:
    """(class, fine) with the fine registers of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [fill(s, FINE).tobytes() for s in shingle_sets(batch.column("text"), words_each)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(fine, pa.binary())], names=["class", "fine"])

    return texts.select("class", "text").mapInArrow(sign, "class BIGINT, fine BINARY")


def remaining_pairs(rows: DataFrame, classes: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b, near) of likely pairs between components, from buckets that hold several.

    ``rows`` has key, band, class and component. ``b`` lies outside the component
    that most of the bucket's classes are in. Each pair comes once, from the
    first band that its classes share.
    """
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    mains = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.count("*").alias("parts"))
    mains = mains.where("parts > 1 AND all > 2").select(
        "key", F.col("main.component").alias("main"), F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("minor_blocks"),
        F.ceil(F.col("main.n") / BLOCK).alias("main_blocks"))
    rows = staged(rows.join(mains, "key").withColumn("minor", F.col("component") != F.col("main")), "near-rest")
    fine = fine_sketches(texts.join(rows.select("class").distinct(), "class", "left_semi"), words_each)
    sketches = staged(fine.join(classes, "class"), "near-fine")
    block = F.when(F.col("minor"), F.pmod(F.xxhash64("class"), "minor_blocks")).otherwise(
        F.col("minor_blocks") + F.pmod(F.xxhash64("class"), "main_blocks"))
    rows = rows.withColumn("block", block)
    # A block of minor classes meets every other block once; a main block meets only minor ones.
    others = F.when(F.col("minor"), F.sequence(F.lit(0), F.col("minor_blocks") + F.col("main_blocks") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("minor_blocks") - 1))
    units = rows.withColumn("other", F.explode(others)).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "band", "class", "component", "minor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            unit = rows.column("unit").to_numpy()
            cuts = np.flatnonzero(np.diff(unit)) + 1
            if len(cuts):
                yield from compare_units(rows.slice(0, cuts[-1]), np.concatenate([[0], cuts]), percent / 100)
                held = rows.slice(cuts[-1]).to_batches()
        if held:
            rows = pa.Table.from_batches(held)
            yield from compare_units(rows, np.array([0, rows.num_rows]), percent / 100)

    return (units.join(sketches, "class").repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(compare, "a BIGINT, b BIGINT, near DOUBLE"))


def compare_units(rows: pa.Table, cuts: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """Likely pairs between components within each run of rows."""
    rows = rows.combine_chunks()
    known, fine = registers(rows.column("sketch")), registers(rows.column("fine"), FINE)
    ids, parts, minor, band = (rows.column(c).to_numpy() for c in ("class", "component", "minor", "band"))
    a, b, near = [], [], []
    for s, e in zip(cuts, cuts[1:]):
        for i in np.flatnonzero(minor[s:e]) + s:
            other = np.flatnonzero((parts[s:e] != parts[i]) & ~(minor[s:e] & (ids[s:e] > ids[i]))) + s
            same = known[other] == known[i]
            first_band = same.reshape(-1, REGISTERS // BAND, BAND).all(axis=2).argmax(axis=1)
            other = other[(similarity(same) >= threshold - SLACK) & (first_band == band[i])]
            score, likely = may_reach(fine[other], fine[i], threshold)
            a.append(ids[other[likely]]), b.append(np.full(likely.sum(), ids[i])), near.append(score[likely])
    columns = [np.concatenate([np.empty(0, kind), *found]) for kind, found in ((np.int64, a), (np.int64, b), (np.float64, near))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "near"])


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs`` (doc_id, text).

    Texts are linked if 100 times their shared shingles are at least ``percent``
    times all their shingles. ``component_id`` is the smallest doc_id that links
    lead to; ``kept`` marks it. A text without words, or a null, is linked with
    nothing. Repeated rows get one component. An empty table gives no rows;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = staged(signatures(docs, words_each), "near-signatures")
    sets = staged(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class")), "near-sets")
    classes = staged(signed.join(sets, "set_id").where("doc_id = class").select("class", "sketch").dropDuplicates(["class"]), "near-classes")

    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(REGISTERS // BAND)])
    rows = classes.select("class", F.posexplode(bands).alias("band", "key"))
    # The class that comes first after a scramble by the bucket's key: another one in each band.
    scrambled = F.col("class").bitwiseXOR(F.xxhash64("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("n"), F.min(scrambled).alias("first")).where("n > 1")
    rows = staged(rows.join(buckets, "key").select("key", "band", "class", F.col("first").bitwiseXOR(F.xxhash64("key")).alias("leader")), "near-buckets")

    texts = staged(docs.join(rows.select("class").distinct(), docs["doc_id"] == F.col("class")).select("class", "text").dropDuplicates(["class"]), "near-texts")
    least = percent / 100 - SLACK
    pairs = rows.where("class <> leader").select(F.col("leader").alias("a"), F.col("class").alias("b")).distinct()
    labels = link_pool(estimated(pairs, classes, least), None, texts, words_each, percent)
    rest = remaining_pairs(labelled(rows, "class", labels, "component"), classes, texts, words_each, percent)
    labels = link_pool(rest, labels, texts, words_each, percent)

    found = signed.join(labelled(sets, "class", labels, "component"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_each=4)
