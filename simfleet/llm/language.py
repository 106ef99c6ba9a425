"""Language identification: the language family first, then pairwise linear SVMs within it.

A text is described by the relative frequency of the letter groups in its words.
One set of support vector machines tells the families apart; within the family
that wins, one machine for each two languages votes. All machines are linear, so
a text's margins are sums over its words, and each different word of a batch is
looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from simfleet.llm.shared import read_table

#: Families of languages by ISO 639-1 code; a language that is in none is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
#: Letter groups of one to four bytes are hashed to so many features.
FEATURES, LONGEST = 4096, 4
#: Labelled documents to learn from, for each language.
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"


@dataclass
class Machines:
    """Linear machines: a text's margin is ``frequencies @ weights + bias``; ``ends`` names both sides."""

    weights: np.ndarray
    bias: np.ndarray
    ends: list[tuple[str, str]]
    family: dict[str, str]


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letter groups of a batch's different words, and where the words stand.

    Returns each group's feature and its word, then each word's number of groups,
    and for all words of all texts in turn the text and the word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes = np.diff(words.offsets.to_numpy())
    coded = words.flatten().dictionary_encode()
    clean = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}]+", " ")
    padded = pc.binary_join_element_wise("", clean, "", " ").cast(pa.binary())
    lengths = pc.binary_length(padded).to_numpy().astype(np.int64)
    letters = np.frombuffer(b"".join(padded.to_pylist()) + b" " * LONGEST, dtype=np.uint8)
    n, space = int(lengths.sum()), letters == 32
    of_word = np.repeat(np.arange(len(lengths)), lengths)
    features, owners = [], []
    value, inner = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for k in range(LONGEST):
        value = value * np.uint64(257) + letters[k: k + n]
        # A group may begin and end with a word's edge but not go beyond it.
        good = inner & ~(space[:n] & space[k: k + n])
        features.append((value[good] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % FEATURES)
        owners.append(of_word[good])
        if k:
            inner &= ~space[k: k + n]
    features, owners = np.concatenate(features), np.concatenate(owners)
    return features, owners, np.bincount(owners, minlength=len(lengths)), np.repeat(np.arange(len(texts)), sizes), coded.indices.to_numpy()


def frequencies(texts: pa.Array) -> np.ndarray:
    """A row of relative frequencies for each text; zeros without letters."""
    features, owners, _, text, word = letter_groups(texts)
    order = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[order], np.arange(owners.max(initial=0) + 2))
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for t in range(len(texts)):
        used, times = np.unique(word[text == t], return_counts=True)
        for w, n in zip(used, times):
            if w + 1 < len(starts):
                np.add.at(out[t], features[order[starts[w]:starts[w + 1]]], n)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss for y of -1 or 1, by dual coordinate descent."""
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    square = (x * x).sum(axis=1) + 1 / (2 * cost)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + alpha[i] / (2 * cost)) / square[i], 0.0) - alpha[i]
            alpha[i] += step
            w += step * y[i] * x[i]
    return w


def draw(labelled: DataFrame, numbers: dict[str, int], per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, of which ``numbers`` tells the rows. A repeated text comes once."""
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in numbers.items()])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Machines | None:
    """Learn from about ``per_language`` texts of each language in ``labelled`` (text, lang); None without any."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    numbers = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not numbers:
        return None
    sample = draw(labelled, numbers, per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([r.tobytes() for r in frequencies(part.column("text"))], pa.binary())], names=["lang", "x"])

    rows = sample.mapInArrow(describe, "lang STRING, x BINARY").collect()
    langs = np.array([r["lang"] for r in rows])
    x = np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in rows]) if rows else np.zeros((0, FEATURES), np.float32)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x = np.hstack([x * scale, np.ones((len(x), 1), np.float32)])
    family = {lang: next((f for f, members in FAMILIES.items() if lang in members), lang) for lang in numbers}
    families = np.array([family[lang] for lang in langs])
    ends, found = [], []
    for names, of in [(sorted(set(family.values())), families)] + [
            (sorted(lang for lang in family if family[lang] == f), langs) for f in sorted(set(family.values()))]:
        for a, b in combinations(names, 2):
            chosen = (of == a) | (of == b)
            ends.append((a, b))
            found.append(separate(x[chosen], np.where(of[chosen] == a, 1.0, -1.0)))
    weights = np.array(found).reshape(-1, FEATURES + 1)
    return Machines((weights[:, :-1] * scale).T.copy(), weights[:, -1], ends, family)


def decide(margins: np.ndarray, machines: Machines) -> tuple[list[str], np.ndarray]:
    """The language of each row of margins, and how sure that is (0 to 1)."""
    sure = 1 / (1 + np.exp(-4 * np.abs(margins)))

    def vote(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The name with most votes, the surest of equals, and its least sure duel."""
        votes, least = np.zeros((len(margins), len(names))), np.ones((len(margins), len(names)))
        for m, (a, b) in enumerate(machines.ends):
            if a in names and b in names:
                i, j = names.index(a), names.index(b)
                first = margins[:, m] >= 0
                votes[:, i] += first * (1 + sure[:, m] / 1000)
                votes[:, j] += ~first * (1 + sure[:, m] / 1000)
                least[:, i] = np.minimum(least[:, i], np.where(first, sure[:, m], 1 - sure[:, m]))
                least[:, j] = np.minimum(least[:, j], np.where(first, 1 - sure[:, m], sure[:, m]))
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(best)), best]

    families = sorted(set(machines.family.values()))
    family, score = vote(families)
    lang = np.empty(len(margins), dtype=object)
    for f, name in enumerate(families):
        members, chosen = sorted(k for k, v in machines.family.items() if v == name), family == f
        best, sure_of = vote(members)
        lang[chosen] = np.array(members, dtype=object)[best[chosen]]
        score = np.where(chosen, np.minimum(score, sure_of), score)
    return lang.tolist(), score


def identify(docs: DataFrame, machines: Machines | None) -> DataFrame:
    """(doc_id, lang_pred, score) from the whole text of each row of ``docs``.

    A null text, one without a letter, and any text when nothing could be
    learned, is ``und`` with score 0. Columns other than doc_id and text are
    ignored; repeated rows are repeated.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, owners, groups, text, word = letter_groups(batch.column("text"))
            total = np.bincount(text, weights=groups[word], minlength=batch.num_rows)
            if machines is None:
                lang, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            else:
                margins = np.empty((batch.num_rows, len(machines.ends)))
                for m, weights in enumerate(machines.weights.T):
                    of_word = np.bincount(owners, weights=weights[features], minlength=len(groups))
                    margins[:, m] = np.bincount(text, weights=of_word[word], minlength=batch.num_rows) / np.maximum(total, 1) + machines.bias[m]
                lang, score = decide(margins, machines)
            lang = [k if n else UNDETERMINED for k, n in zip(lang, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(np.where(total > 0, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE")


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document is in one of the folds that its id's checksum makes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, fit(docs.where(~in_fold("doc_id", 4, 2))))
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
