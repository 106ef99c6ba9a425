"""Source divergence audit: how far the sources of a language differ in the words they use.

Counting is most of the work, so terms are packed by length: one of up to 8 bytes
becomes an unsigned 64-bit integer, one of up to 16 bytes two of them, and numpy
sorts these by radix and counts runs of equal ones. Longer terms stand in buckets
of like length, sorted byte by byte. Spark then only adds up counts for each
source and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from simfleet.llm.shared import read_table, staged

#: Terms are runs of letters and of all characters beyond ASCII, whose UTF-8 bytes are 128 and more.
#: Each byte of a term as it is counted, A-Z in lower case; 0 for bytes between terms.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], dtype=np.uint8)
#: Keeps the first 0 to 8 bytes of a big-endian word.
FIRST_BYTES = np.array([0] + [2**64 - 2**(64 - 8 * n) for n in range(1, 9)], dtype=np.uint64)
#: Bytes of text counted at once; a longer document is counted whole.
CHUNK = 8 << 20
#: Cells of the matrix of sources by terms that one group compares.
CELLS = 1 << 16

COUNTS = "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows of unsigned words, the first word counting most; equal rows keep their places."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(words: list[np.ndarray], order: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place of each run of one term and group, its length, and the documents in it.

    ``doc`` ascends within equal terms, and so does the ``group`` of its document.
    """
    doc = doc[order]
    other = np.ones(len(order), dtype=bool)
    other[1:] = np.any([w[order][1:] != w[order][:-1] for w in words], axis=0)
    new_doc, new_group = other.copy(), other.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    new_group[1:] |= group[doc[1:]] != group[doc[:-1]]
    runs = np.flatnonzero(new_group)
    return order[runs], np.diff(np.append(runs, len(order))), np.add.reduceat(new_doc.astype(np.int64), runs)


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(groups, terms, occurrences, documents) of texts that are ordered by ``group``."""
    at = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if at[-1] == at[0]:
        return
    low = FOLD[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]]
    at -= at[0]
    inside = low > 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(low))]  # a term ends with its document
    starts[edge], ends[edge - 1] = inside[edge], inside[edge - 1]
    starts = np.flatnonzero(starts)
    size = np.flatnonzero(ends) + 1 - starts
    doc = np.searchsorted(at, starts, side="right") - 1
    held = np.concatenate([low, np.zeros(16, np.uint8)])
    eight = np.ndarray(shape=(len(held) - 7,), dtype=">u8", buffer=held, strides=(1,))

    for n_words, own in ((1, size <= 8), (2, (size > 8) & (size <= 16))):
        if own.any():
            s, n = starts[own], size[own]
            words = [eight[s + 8 * w].astype(np.uint64) & FIRST_BYTES[np.clip(n - 8 * w, 0, 8)] for w in range(n_words)]
            first, count, docs = count_runs(words, radix_order(words), doc[own], group)
            terms = np.stack([w[first] for w in words], axis=1).astype(">u8").view(f"S{8 * n_words}").ravel()
            yield group[doc[own][first]], pa.array(terms, pa.binary()).cast(pa.string()), count, docs

    length = np.ceil(np.log2(size)).astype(np.int64)
    for bucket in np.unique(length[size > 16]):
        own = (size > 16) & (length == bucket)
        terms = np.array([low[s:s + n].tobytes() for s, n in zip(starts[own], size[own])], dtype=f"S{1 << bucket}")
        first, count, docs = count_runs([terms], np.argsort(terms, kind="stable"), doc[own], group)
        yield group[doc[own][first]], pa.array(terms[first].tolist(), pa.binary()).cast(pa.string()), count, docs


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by lang and source of ``docs`` (text, lang, source).

    Nulls are read as empty text. The empty term stands for a source as such, so
    one without any term is there too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            codes = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            texts, codes = batch.column("text").take(pa.array(order)), codes[order]
            ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
            cuts = np.flatnonzero(np.diff(ends // CHUNK)) + 1

            def rows(group: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
                lang, source = np.divmod(group, len(sources.dictionary))
                return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                                                   terms, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])

            there = np.unique(codes)
            none = np.zeros(len(there), np.int64)
            yield rows(there, pa.array([""] * len(there)), none, none)
            for a, b in zip([0, *cuts], [*cuts, len(codes)]):
                for found in count_terms(texts.slice(a, b - a), codes[a:b]):
                    yield rows(*found)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


#: A smoothed share in billionths: of ``total`` occurrences of ``terms`` terms, ``n`` are of this one.
SHARE = "1 + (cast({n} AS DECIMAL(20, 0)) + 2) * 1000000000 div ({total} + 2 * {terms})"
#: How far two shares differ.
DIFFERENCE = "(p - q) * (p - q) div (p + q)"


def compare_sources(cell: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differences of all pairs of a language's sources, summed over some of its terms."""
    rows = pa.Table.from_batches(list(batches))
    named = rows.filter(pc.is_null(rows["term"]))
    sources = named["source"].to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    terms = rows.filter(pc.is_valid(rows["term"]))
    of = terms["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(named["p"].to_numpy()[:, None], len(of.dictionary), axis=1)
    shares[[place[s] for s in terms["source"].to_pylist()], of.indices.to_numpy()] = terms["p"].to_numpy()
    for i, source in enumerate(sources):
        q = np.delete(shares, i, axis=0)
        value = ((q - shares[i]) ** 2 // (q + shares[i])).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([cell[0].as_py()] * len(q), pa.string()), pa.array([source] * len(q), pa.string()),
                                          pa.array(sources[:i] + sources[i + 1:], pa.string()), pa.array(value)],
                                         names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language with one another and with the language as a whole.

    Each language keeps the terms that ``least_docs`` of its documents have. A
    source gives each of them a share in billionths, smoothed so that none is
    nothing; shares p and q differ by (p - q)² / (p + q), rounded down. Returns
    lang, source, part, item, value, rank:

    - part ``pair``: each other source of the language with the summed difference.
    - part ``term``: the ``top`` terms that the source uses more than its language
      does, with their difference.

    Ranks go by falling value, then by the item's bytes. Null text, lang and source
    are read as empty. A source without terms is compared like any other; a
    language without kept terms has pairs of value 0. Repeated rows count each.
    Other columns are ignored. An empty table gives no rows.
    """
    counts = staged(term_counts(docs), "term-counts")
    terms = counts.where("term != ''")
    kept = (terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    used = staged(terms.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    # One row for each source of each language.
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (used.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
             .agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    width = F.count("*").over(Window.partitionBy("lang"))
    groups = staged(groups.withColumn("cells", F.ceil(F.greatest(width * F.col("terms"), F.lit(1)) / CELLS)), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", F.expr(SHARE.format(n="n", total="total", terms="terms")))
    cell = F.pmod(F.xxhash64("term"), "cells").alias("cell")
    none = F.expr(f"if(terms = 0, 1, {SHARE.format(n='0', total='total', terms='greatest(terms, 1)')})")
    named = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "source",
                          F.lit(None).cast("string").alias("term"), none.alias("p"))
    pairs = (shares.select("lang", cell, "source", "term", "p").unionByName(named).groupBy("lang", "cell")
             .applyInArrow(compare_sources, "lang STRING, source STRING, item STRING, value BIGINT")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.withColumn("q", F.expr(SHARE.format(n="lang_n", total="lang_total", terms="terms"))).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), F.expr(DIFFERENCE).alias("value")))

    def part(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return part("pair", pairs).unionByName(part("term", telling).where(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
