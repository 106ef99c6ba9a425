"""Quality rules: statistics of each text, and a decision list learned from labelled ones.

The list is an ordered set of rules such as "symbols per word > 0.4 and words >
50: reject". Each rule grows by the threshold that gains most on labelled
documents, is cut back where other labelled documents don't bear it out, and
then covers its documents before the next one is grown. Counting is Spark's
work; only counts per feature and threshold come to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from simfleet.llm.shared import WORD, read_table, staged

#: Words of a window; a text's window that comes again marks its words as repeated.
WINDOW = 8
#: Thresholds tried for each feature, rules, and conditions of a rule, at most.
THRESHOLDS, RULES, CONDITIONS = 24, 12, 4
#: A rule is kept if this share of what it rejects is bad, also of the documents that prune, and if that is so many, however many bad ones there are.
LEAST_PRECISION, LEAST_COVER, LEAST_PRUNING = 0.9, 6, 2
#: Of conditions that gain nearly as much as the best, the one that rejects least is taken, so that a trace of something isn't enough.
NEARLY = 0.95

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_in_a_row")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.transform(F.array(value), body)[0]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each text, replacing columns of these names.

    n_words, word_chars (code points in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in 8-word windows found twice or more), n_capitals (A-Z) and n_marks
    (! and ?), n_in_a_row (words that equal the one before). A null text has none. Write the result before filtering on it, or
    the filter repeats the counting.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumns({
        "_hashes": F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), lambda w: F.xxhash64(w)),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("bigint"),
        "n_marks": F.regexp_count(text, F.lit("[!?]")).cast("bigint"),
    })
    words = F.col("_hashes")
    docs = docs.withColumn("n_in_a_row", F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))).cast("bigint"))
    docs = docs.withColumn("n_words", F.size(words).cast("bigint")).withColumn("_windows", F.when(
        F.size(words) >= WINDOW, F.transform(F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
                                             lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    windows = F.col("_windows")
    # Windows in order of their hash: equal ones are neighbours.
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, e, i: F.coalesce(F.get(s, i)["h"] == e["h"], F.lit(False))
    repeated = lambda s: F.array_sort(F.transform(F.filter(s, lambda e, i: same(s, e, i - 1) | same(s, e, i + 1)), lambda e: e["i"]))
    covered = lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                                    F.lit(0), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(ordered, lambda s: let(repeated(s), covered))).cast("bigint")).drop("_hashes", "_windows")


def base_failed() -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_features() -> dict[str, Column]:
    """What rules may test, by name."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "characters per word": per("word_chars", "n_words"),
        "symbols per word": per("n_symbols", "n_words"),
        "marks per word": per("n_marks", "n_words"),
        "capitals per character": per("n_capitals", "word_chars"),
        "repeated words per word": per("n_repeat_words", "n_words"),
        "repeated lines per word": per("n_dup_lines", "n_words"),
        "words in a row per word": per("n_in_a_row", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found &= condition.column()
    return found


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: the first rule that matches rejects, else the text is kept."""
    found = None
    for rule in rules:
        found = F.when(matches(rule), False) if found is None else found.when(matches(rule), False)
    return F.lit(True) if found is None else found.otherwise(True)


def number_below(thresholds: list[float], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: t < value))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject, from rows with the statistics and ``quality`` (1 good, 0 bad; null is left out).

    Two thirds of the rows grow rules, the others prune them.
    """
    names = list(rule_features())
    rows = staged(labelled.where("quality IS NOT NULL").select(
        *COUNTS, (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64(*COUNTS), F.lit(3)) > 0).alias("grows")), "quality-labels")
    marks = [i / THRESHOLDS for i in range(THRESHOLDS)]

    rules: list[Rule] = []
    # Features and directions whose rules didn't hold on what the rules so far leave.
    failed: set[tuple[str, bool]] = set()
    while len(rules) < RULES:
        left = rows.where(verdict(rules))
        if not failed:
            # Thresholds of what is left, in which a rare kind has a larger share.
            cuts = left.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, c), marks, 10_000) for c in rule_features().values() for bad in (True, False)]).first()
            values = {n: sorted({x for part in (cuts[2 * i], cuts[2 * i + 1]) for x in part or ()}) for i, n in enumerate(names)}
            thresholds = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
            # Each feature's number of thresholds below its value.
            place = [number_below(thresholds[n], c) for n, c in rule_features().items()]
        rule: Rule = ()
        while len(rule) < CONDITIONS:
            counts = (left.where(matches(rule) & F.col("grows")).select("bad", F.posexplode(F.array(*place)).alias("feature", "place"))
                      .groupBy("feature", "place", "bad").count().collect())
            best = best_condition([(names[r["feature"]], r["place"], r["bad"], r["count"]) for r in counts], thresholds, set() if rule else failed)
            if best is None:
                break
            rule += (best,)
        # Cut back to the conditions that hold best on the other rows; shorter ones win ties.
        tries = [rule[:n] for n in range(1, len(rule) + 1)]
        if not tries:
            break
        sums = left.agg(*[F.count_if(matches(t) & (F.col("bad") == bad) & (F.col("grows") == grows)) for t in tries for bad in (True, False) for grows in (False, True)]).first()
        worth = []
        for i, t in enumerate(tries):
            bad, bad_grown, good, good_grown = sums[4 * i: 4 * i + 4]
            if bad + bad_grown >= LEAST_COVER and bad >= LEAST_PRUNING and bad + bad_grown >= LEAST_PRECISION * (bad + bad_grown + good + good_grown) and bad >= LEAST_PRECISION * (bad + good):
                worth.append((bad - good, -i, t))
        if worth:
            rules.append(max(worth, key=lambda x: x[:2])[2])
            failed = set()
        else:
            failed.add((rule[0].feature, rule[0].above))
    return rules


def best_condition(counts: list[tuple[str, int, bool, int]], thresholds: dict[str, list[float]], without: set[tuple[str, bool]]) -> Condition | None:
    """The condition that gains most information on bad rows, or None if none does; features and directions in ``without`` are left out."""
    bad = sum(n for f, _, b, n in counts if b and f == counts[0][0]) if counts else 0
    good = sum(n for f, _, b, n in counts if not b and f == counts[0][0]) if counts else 0
    if not bad or not good:
        return None
    found = []
    for feature, values in thresholds.items():
        own = [(place, b, n) for f, place, b, n in counts if f == feature]
        for i, t in enumerate(values):
            for above in (True, False):
                if (feature, above) in without:
                    continue
                held = [(b, n) for place, b, n in own if (place > i) == above]
                p, q = sum(n for b, n in held if b), sum(n for b, n in held if not b)
                if p:
                    found.append((p * (math.log2(p / (p + q)) - math.log2(bad / (bad + good))), -p - q, feature, above, t))
    most = max(found, default=(0,))[0]
    if most < 1e-9:
        return None
    _, feature, above, t = max(f[1:] for f in found if f[0] >= NEARLY * most)
    return Condition(feature, above, t)


def judge(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """(doc_id, the statistics, base_failed, kept) of ``docs``, and the rules learned from ``labels`` (doc_id, quality).

    Without labels of both kinds there are no rules, and what the base lets
    pass is kept. Repeated rows are judged alike; other columns are ignored.
    """
    rows = staged(with_statistics(docs.select(F.col("doc_id").cast("bigint"), "text")).drop("text"), "quality")
    rules = learn_rules(rows.join(labels.select("doc_id", "quality"), "doc_id").where(~base_failed()))
    return rows.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & verdict(rules)), rules


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the base nor a learned rule rejects."""
    rows = staged(with_statistics(docs.select(F.struct("*").alias("row"), "text")).drop("text"), "quality")
    rules = learn_rules(rows.select("row.doc_id", *COUNTS).join(labels.select("doc_id", "quality"), "doc_id").where(~base_failed()))
    return rows.where(~base_failed() & verdict(rules)).select("row.*")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    found, _ = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
