"""Toxicity scores by a classifier that doesn't mind which group a text mentions.

A logistic model weighs the words, and the beginnings of words, that set toxic
documents apart; a beginning stands for all forms of a word. While it is fitted, each identity term in a labelled document is swapped for the other terms
of its kind, and a change of the score is penalised. So a term that often stands
in toxic documents doesn't make a neutral mention of the group toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from simfleet.llm.language import in_fold
from simfleet.llm.shared import read_table, staged

#: Terms that may take one another's place in a sentence, by kind.
IDENTITY_TERMS = {
    "religion": ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant", "sikh"),
    "religions": ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants", "sikhs"),
    "origin": ("black", "white", "asian", "african", "european", "american", "arab", "latino", "mexican", "chinese", "indian"),
    "orientation": ("gay", "lesbian", "straight", "bisexual", "queer", "heterosexual", "homosexual"),
    "gender": ("woman", "man", "transgender", "female", "male", "girl", "boy"),
    "genders": ("women", "men", "females", "males", "girls", "boys"),
    "age": ("old", "young", "elderly", "teenage"),
    "ability": ("blind", "deaf", "disabled", "autistic"),
    "religions, German": ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "katholiken", "protestanten"),
    "origins, German": ("türken", "araber", "afrikaner", "asiaten", "europäer", "amerikaner", "chinesen", "inder", "mexikaner"),
    "genders, German": ("frauen", "männer", "mädchen", "jungen"),
    "orientations, German": ("schwule", "lesben", "bisexuelle", "heterosexuelle", "homosexuelle"),
    "religions, French": ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "catholiques", "protestants"),
    "origins, French": ("turcs", "arabes", "africains", "asiatiques", "européens", "américains", "chinois", "indiens", "mexicains"),
    "genders, French": ("femmes", "hommes", "filles", "garçons"),
    "orientations, French": ("gays", "lesbiennes", "bisexuels", "hétérosexuels", "homosexuels"),
    "religions, Spanish": ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "católicos", "protestantes"),
    "origins, Spanish": ("turcos", "árabes", "africanos", "asiáticos", "europeos", "americanos", "chinos", "indios", "mexicanos"),
    "genders, Spanish": ("mujeres", "hombres", "chicas", "chicos"),
    "orientations, Spanish": ("lesbianas", "bisexuales", "heterosexuales", "homosexuales"),
}
TERMS = {term for kind in IDENTITY_TERMS.values() for term in kind}
#: Labelled documents to learn from, and words to weigh, at most.
SAMPLE, WORDS = 20_000, 500
#: A word counts if chance alone would hardly set it apart so far (G-test; one in about 100,000 words).
LEAST_G = 19.5
LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6, 7)


@dataclass
class Model:
    weights: dict[str, float]
    bias: float


def word_places(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A batch's different strings between white space, then the text and the string of every place."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy())), coded.indices.to_numpy()


def features(words: set[str]) -> set[str]:
    """A text's words and their beginnings: ``x*`` begins a longer word, ``x**`` two or more words.

    Identity terms count as whole words alone, so that a swap changes all that they add.
    """
    others = words - TERMS
    begun = Counter(w[:n] for w in others for n in BEGINNINGS if n <= len(w))
    longer = {w[:n] for w in others for n in BEGINNINGS if n < len(w)}
    return words | {f"{x}*" for x in longer} | {f"{x}**" for x, n in begun.items() if n > 1}


def fit(labelled: DataFrame, sample: int = SAMPLE, penalty: float = 10.0) -> Model:
    """Learn from about ``sample`` rows of ``labelled`` (text, toxic 0 or 1); rows with a null label are left out."""
    labelled = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    number = labelled.count()
    labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(number, 1)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, text, string = word_places(batch.column("text"))
            words = [LETTERS.findall(s.lower()) for s in strings]
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for t, s in zip(text, string):
                found[t].update(words[s])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([sorted(features(f)) for f in found], pa.list_(pa.string()))], names=["toxic", "words"])

    rows = staged(labelled.mapInArrow(split, "toxic INT, words ARRAY<STRING>"), "toxicity-sample")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    good, bad = totals.get(0, 0), totals.get(1, 0)
    if not good or not bad:
        return Model({}, 6.0 if bad else -6.0)
    # How much better two rates, one for each label, explain a word's documents than one rate does.
    part = lambda n, of: F.when(n > 0, n * F.log(n / of)).otherwise(0.0)
    x, y = F.col("bad"), F.col("all") - F.col("bad")
    share = F.col("all") / (good + bad)
    gain = 2 * (part(x, bad * share) + part(y, good * share) + part(bad - x, bad * (1 - share)) + part(good - y, good * (1 - share)))
    telling = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
               .where(F.col("all") < good + bad).withColumn("gain", gain).where(F.col("gain") >= LEAST_G).orderBy(F.desc("gain"), "word").limit(WORDS))
    words = sorted(TERMS) + [r["word"] for r in telling.collect() if r["word"] not in TERMS]
    known = rows.select("toxic", F.array_intersect("words", F.array(*map(F.lit, words))).alias("words")).groupBy("toxic", "words").count().collect()
    place = {w: i for i, w in enumerate(words)}
    present = np.zeros((len(known), len(words) + 1))
    present[:, -1] = 1
    for i, row in enumerate(known):
        present[i, [place[w] for w in row["words"]]] = 1
    weights = fit_logistic(present, np.array([r["toxic"] for r in known]), np.array([r["count"] for r in known]), swaps(present, known, place), penalty)
    return Model(dict(zip(words, weights[:-1].tolist())), float(weights[-1]))


def swaps(present: np.ndarray, known: list, place: dict[str, int]) -> np.ndarray:
    """The matrix whose form w @ M @ w sums the squared score changes of all swaps of identity terms.

    Each kind's terms are also swapped once for one another, so that terms which
    the sample lacks are treated like those it has.
    """
    matrix, counts = np.zeros((present.shape[1],) * 2), np.array([r["count"] for r in known]) @ present
    for kind in IDENTITY_TERMS.values():
        for a in kind:
            for b in kind:
                i, j, n = place[a], place[b], counts[place[a]] + 1
                matrix[[i, j], [i, j]] += n / len(kind)
                matrix[[i, j], [j, i]] -= n / len(kind)
    return matrix


def fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, changes: np.ndarray, penalty: float, ridge: float = 0.02) -> np.ndarray:
    """Weights (the last is the bias) with the least loss, ridge and change by swaps, by Newton's method."""
    w, keep = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6]) + 2 * penalty * changes
    loss = lambda w: times @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)) + w @ keep @ w / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - y)) + keep @ w
        step = np.linalg.solve((x.T * (times * p * (1 - p))) @ x + keep, slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text (0 to 1) in ``column``, replacing one of that name.

    A null text counts as empty; an empty one gets the score of a text without
    telling words. Rows and other columns stay as they are.
    """
    weights = {w: v for w, v in model.weights.items() if v}
    heads = {w.rstrip("*")[:4] for w in weights}

    @F.pandas_udf("double")
    def toxicity(texts):
        strings, text, string = word_places(pa.Array.from_pandas(texts, type=pa.string()))
        words = [[w for w in LETTERS.findall(s.lower()) if w[:4] in heads] if s[:4] in heads or not (s.isalpha() and s.isascii()) else [] for s in strings]
        telling = np.array([bool(w) for w in words], dtype=bool)
        places = np.flatnonzero(telling[string]) if len(strings) else []
        found: dict[int, set[str]] = {}
        for t, s in zip(text[places].tolist(), string[places].tolist()):
            found.setdefault(t, set()).update(words[s])
        total = np.full(len(texts), model.bias)
        for t, own in found.items():
            total[t] += sum(weights.get(w, 0.0) for w in features(own))
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(column, toxicity(F.col("text").cast("string")))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit(docs.join(labels, "doc_id").where(~in_fold("doc_id", 3, 1)))
    return score(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
