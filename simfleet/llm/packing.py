"""Pack documents into as few fixed-size sequences as possible, by bin completion.

Only the lengths matter to a packing, and there are at most as many different
lengths as a sequence has tokens. So the search works on the number of pieces
of each length, a table that doesn't grow with the corpus, and gives patterns:
lengths that share a sequence, and how many sequences are filled that way.
Spark cuts the documents, counts the lengths and deals the pieces to the
patterns' places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from simfleet.llm.shared import read_table, staged, tokenizer_file
from simfleet.llm.tokens import bounded, encoder

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 50_000
#: Fillings that the search looks at for one sequence, and for all after the first packing.
FILLINGS, MORE_FILLINGS = 2_000, 100_000

Pattern = tuple[int, dict[int, int]]


def least_sequences(counts: np.ndarray, size: int) -> int:
    """A bound that no packing goes below.

    For each small length a: pieces too long to share with a piece of length a
    stand alone, pieces over half a sequence stand apart, and what is at least
    a long must fit into the room that the latter leave.
    """
    lengths = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half, a = size // 2, np.arange(1, size // 2 + 1)
    apart = number[size] - number[half]
    beside = total[size - a] - total[half]
    between = number[size - a] - number[half]
    rest = (total[half] - total[a - 1]) - (between * size - beside)
    bounds = apart + np.maximum(0, -(-rest // size))
    return int(max([-(-total[size] // size), apart, *bounds]))


class BinCompletion:
    """Branch and bound over fillings around the largest piece that is left."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size = size
        self.left = {int(n): int(counts[n]) for n in np.flatnonzero(counts)}
        self.lengths = sorted(self.left)
        self.bound = least_sequences(counts, size)
        self.looks = MORE_FILLINGS

    def take(self, filling: dict[int, int], times: int) -> None:
        """Use the filling so many times; a negative number puts it back."""
        for n, k in filling.items():
            before = self.left[n]
            self.left[n] -= k * times
            if before == 0:
                self.lengths.insert(bisect_right(self.lengths, n), n)
            elif self.left[n] == 0:
                self.lengths.remove(n)

    def fillings(self, room: int, most: int, used: Counter) -> Iterator[tuple[int, dict[int, int]]]:
        """(waste, pieces) of undominated fillings of ``room``, larger pieces first."""
        at, none = bisect_right(self.lengths, min(room, most)), True
        while at:
            at -= 1
            n = self.lengths[at]
            k = min(room // n, self.left[n] - used[n])
            if k <= 0:
                continue
            none = False
            k = k if n * 2 <= room and room % n < self.lengths[0] else 1
            used[n] += k
            yield from self.fillings(room - k * n, n, used)
            used[n] -= k
        if none and not self.dominated(room, used):
            yield room, {n: k for n, k in used.items() if k}

    def dominated(self, waste: int, used: Counter) -> bool:
        """Whether a larger piece that is left fits in the place of a used one."""
        for n, k in used.items():
            at = bisect_right(self.lengths, n + waste) - 1
            if k and waste and self.lengths[at] > n and self.left[self.lengths[at]] > used[self.lengths[at]]:
                return True
        return False

    def best(self, top: int, looks: int) -> list[dict[int, int]]:
        """Fillings around a piece of length ``top``, least waste first."""
        found, self.left[top] = [], self.left[top] - 1
        for _, (waste, filling) in zip(range(looks), self.fillings(self.size - top, top, Counter())):
            found.append((waste, len(found), filling))
            if not waste:
                break
        self.left[top] += 1
        return [dict(Counter(f) + Counter({top: 1})) for _, _, f in sorted(found, key=lambda x: x[:2])[:3]]

    def dive(self, looks: int) -> Iterator[tuple[int, list[Pattern]]]:
        """Complete packings, the first by the best filling each time, then by going back on late choices."""
        path: list[tuple[int, dict[int, int], list[dict[int, int]]]] = []
        number, incumbent = 0, None
        while True:
            while self.lengths and (incumbent is None or number + self.rest() < incumbent):
                found = self.best(self.lengths[-1], looks)
                self.choose(path, found)
                number += path[-1][0]
            if not self.lengths and (incumbent is None or number < incumbent):
                incumbent = number
                yield number, [(t, f) for t, f, _ in path]
            while path:
                times, filling, others = path.pop()
                self.take(filling, -times)
                number -= times
                self.looks -= 1
                if others:
                    self.choose(path, others)
                    number += path[-1][0]
                    break
            if not path or self.looks <= 0:
                return

    def choose(self, path: list, found: list[dict[int, int]]) -> None:
        filling = found[0]
        times = min(self.left[n] // k for n, k in filling.items())
        self.take(filling, times)
        path.append((times, filling, found[1:]))

    def rest(self) -> int:
        """Sequences that the pieces left need at least."""
        return -(-sum(n * self.left[n] for n in self.lengths) // self.size)


def plan_sequences(counts: np.ndarray, size: int) -> list[Pattern]:
    """(times, {length: pieces}) of a packing of ``counts[length]`` pieces.

    Best fit gives the packing to beat. The search ends as soon as a packing
    needs no more sequences than the bound, or when it has looked at
    MORE_FILLINGS fillings; every piece has its place in either case.
    """
    best: tuple[int, list[Pattern]] | None = None
    for looks in (1, FILLINGS):
        search = BinCompletion(counts, size)
        for number, patterns in search.dive(looks):
            if best is None or number < best[0]:
                best = number, patterns
            if number <= search.bound or looks == 1:
                break
        if best and best[0] <= search.bound:
            break
    return best[1] if best else []


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, cut only where they exceed ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids, at = encoder(tokenizer).encode(batch.column("text"), end_id)
            ids, rows = ids.astype("<u4"), []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), at.tolist(), at[1:].tolist()):
                rows += [(doc, i, s - a, min(size, b - s), zlib.crc32(ids[s:min(s + size, b)])) for i, s in enumerate(range(a, b, size))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT")


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``."""
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row for each length, ``size`` at most
        counts[row["length"]] = row["count"]
    # Runs: from piece number ``rank`` of a length on, ``each`` pieces go to each sequence from ``first`` on.
    runs, first, dealt = [], 0, Counter()
    for times, filling in plan_sequences(counts, size):
        offset = 0
        for n in sorted(filling, reverse=True):
            runs.append((n, dealt[n], filling[n], first, offset))
            dealt[n] += filling[n] * times
            offset += n * filling[n]
        first += times
    table = np.array(sorted(runs) or [(0, 0, 1, 0, 0)], dtype=np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            n, begin, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            columns["sequence_id"] = pa.array(sequence + (rank - begin) // each)
            columns["offset"] = pa.array(offset + (rank - begin) % each * n)
            yield pa.RecordBatch.from_pydict(columns)

    # Number the pieces of each length; a length that many share is numbered in parts.
    parts = int(counts.sum()) // NUMBERED_TOGETHER + 1
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = parted.withColumn("in_part", F.row_number().over(within)).join(starts, ["length", "part"]).select(
        *pieces.columns, (F.col("part_start") + F.col("in_part") - 1).alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id BIGINT, offset BIGINT")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096) -> DataFrame:
    """One row per piece of each document: its ids' checksum, sequence and offset there.

    A null or empty text is a piece that holds the end mark alone. Repeated rows
    are packed as often as they come. An empty table gives no rows. Columns other
    than doc_id and text are ignored.
    """
    return pack_pieces(staged(cut_documents(docs, tokenizer, size), "packing"), size)


def run_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
