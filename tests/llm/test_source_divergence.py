"""The source audit against a count in plain Python, on texts made up here."""

from __future__ import annotations

import collections
import random
import re

import pytest

from simfleet.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n BIGINT, term STRING"
WORDS = ["a", "The", "THE", "eightlet", "ninelette", "sixteenlettersss", "seventeenletterss", "ÀÉß", "àéß", "漢字漢字漢字", "x" * 40, "x" * 70, "é" * 9]


def audit(docs, least_docs, top):
    """Every pair and term by the definition, in whole numbers."""
    counts, holding = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in docs:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    rows = []
    for lang, held in holding.items():
        kept = [w for w, n in held.items() if n >= least_docs]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: c for (found, s), c in counts.items() if found == lang}
        each, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), collections.Counter()))
        for source, p in each.items():
            pairs = [(-sum(apart(p[w], q[w]) for w in kept), s.encode()) for s, q in each.items() if s != source]
            terms = [(-apart(p[w], whole[w]), w.encode()) for w in kept if own[source][w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.fixture
def docs():
    rng = random.Random(3)
    made = [(" ,"[rng.randrange(2)].join(rng.choices(WORDS, k=rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s2", "", None, "é"]))
            for _ in range(200)]
    return made + [(None, "en", "silent"), ("only 1 rare-word\x00here", "fr", "a"), ("", "fr", "b"), ("Ends", "en", "s1"), ("Starts", "en", "s1"),
                   ("word " * 50_000, "en", "s2")]


@pytest.mark.parametrize("chunk, cells", [(8 << 20, 1 << 20), (300, 8)], ids=["whole", "in pieces"])
def test_audit_equals_plain_count(spark, docs, monkeypatch, chunk, cells):
    monkeypatch.setattr(source_divergence, "CHUNK", chunk)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rows = spark.createDataFrame([(i, *d, None, "x") for i, d in enumerate(docs)], SCHEMA)
    found = sorted(tuple(r) for r in source_divergence.source_divergence(rows, 5, 4).collect())
    assert found == audit(docs, 5, 4)
    assert {r[4] for r in found if r[0] == "fr"} == {0}  # pairs without a kept term
    assert source_divergence.source_divergence(rows.limit(0)).collect() == []
