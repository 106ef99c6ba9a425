"""Each document operator against a brute-force version or an exact round trip, on rows made up here."""

from __future__ import annotations

import collections
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from simfleet.llm import fingerprints, language, licences, mixing, near_duplicates, packing, page_text, quality, token_files, toxicity

WORDS = "time house river stone light water green north table paper cloud field glass music plant".split()
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score DOUBLE, kept STRING"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "."]) for _ in range(n))


def frame(spark, texts, first=1):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, None, None, "x") for i, t in enumerate(texts, first)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 30_000)
    return [None, "", " \n\t", "A", "Same text here.", "Same text here.", long, long + " end", "ÀÉ ß 漢字 <|endoftext|> it's 12.5%", "a\x0bb\x85c d", prose(2, 50)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, odd_texts, tokenizer, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(frame(spark, odd_texts), folder, tokenizer)
    plain, start = Tokenizer.from_file(tokenizer), 0
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    assert len(rows) == len(odd_texts)
    for row, text in zip(rows, odd_texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_coding_keeps_every_width():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], dtype=np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_packing_places_every_piece_once(spark, odd_texts, tokenizer):
    rows = packing.pack_documents(frame(spark, odd_texts * 3), tokenizer, 512).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(odd_texts * 3, 1):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 512))
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s:s + 512].tobytes()) for s in own["start"]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 512


def test_packing_reaches_the_fewest_sequences():
    def fewest(lengths, size, rooms=()):
        """All ways to place one length after another."""
        if not lengths:
            return len(rooms)
        n, rest = lengths[0], lengths[1:]
        tries = [fewest(rest, size, tuple(sorted((*rooms[:i], r - n, *rooms[i + 1:])))) for i, r in enumerate(rooms) if r >= n and r not in rooms[:i]]
        return min([*tries, fewest(rest, size, tuple(sorted((*rooms, size - n))))])

    rng = random.Random(3)
    for _ in range(60):
        lengths = sorted((rng.randint(1, 12) for _ in range(8)), reverse=True)
        counts = np.bincount(lengths, minlength=13)
        plan = packing.plan_sequences(counts, 12)
        placed = collections.Counter()
        for times, filling in plan:
            assert sum(n * k for n, k in filling.items()) <= 12
            placed.update({n: k * times for n, k in filling.items()})
        assert placed == collections.Counter(lengths)
        assert packing.least_sequences(counts, 12) <= fewest(lengths, 12) == sum(t for t, _ in plan)


def test_mix_comes_near_its_targets(spark):
    docs = frame(spark, [prose(i, 5 + i * i % 400) for i in range(600)] + [None, ""])
    rows = mixing.mix(docs).toPandas()
    sizes = rows.groupby("source", dropna=False)["size"].sum()
    # Sources in order, null last; what exceeds three times a source goes to the others by weight.
    weights, left, targets = dict(zip(["s0", "s1", "s2", None], [1, 2, 3, 1])), sizes.sum(), {}
    own = {None if s != s else s: n for s, n in sizes.items()}
    while True:
        share = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and share * w > 3 * own[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3 * own[s]
            left -= targets[s]
    for source, part in rows.groupby("source", dropna=False):
        source = None if source != source else source
        target = targets.get(source, share * weights[source])
        assert part["target"].iloc[0] == pytest.approx(target)
        assert (part["size"] * part["copies"]).sum() == pytest.approx(target, rel=0.02)
    assert rows["copies"].max() <= 3
    again = mixing.mix(docs).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(rows.doc_id, rows.copies))


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    rng, texts = random.Random(5), list(odd_texts)
    for group in range(12):
        words = prose(100 + group, rng.choice([4, 9, 60, 200])).split()
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                edited[rng.randrange(len(edited))] = f"w{rng.randrange(999)}"
            texts.append(" ".join(edited))
    rows = near_duplicates.near_duplicates(frame(spark, texts), words_each=4).collect()
    sets = {}
    for i, text in enumerate(texts, 1):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in range(1, a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_statistics_equal_brute_force(spark, odd_texts):
    texts = [*odd_texts, "a b c d e f g h " * 5, "x\ny\nx\n\n \n \nx", "one two | # three\n" * 4]
    rows = {r["doc_id"]: r for r in quality.with_statistics(frame(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = collections.Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if times[g] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][c] for c in quality.COUNTS[:5]) == want


def test_rules_find_what_sets_bad_texts_apart(spark):
    texts = [prose(i, 80) if i % 4 else prose(i, 80).replace(" ", " | ") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 1)) for i in range(1, 301)], "doc_id BIGINT, quality INT")
    rows, rules = quality.judge(frame(spark, texts), labels)
    assert rules and all(r["kept"] == (r["doc_id"] % 4 != 1) for r in rows.collect())
    assert quality.judge(frame(spark, texts[:8]), labels.where("false"))[1] == []


def test_rules_find_a_rare_kind_of_bad_texts(spark):
    # Made-up texts: a third is bad by its signs, one in fifty by words that stutter.
    def text(i):
        words = prose(i, 60).split()
        return " | ".join(words) if i % 3 == 0 else " ".join(w for w in words[:20] for _ in range(3)) if i % 50 == 1 else " ".join(words)

    bad = {i for i in range(1200) if i % 3 == 0 or i % 50 == 1}
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(1200)], "doc_id BIGINT, quality INT")
    rows, _ = quality.judge(frame(spark, [text(i) for i in range(1200)], 0), labels)
    rejected = {r["doc_id"] for r in rows.where("NOT kept").collect()}
    assert {i for i in bad if i % 3} <= rejected <= bad


def test_language_of_held_out_texts(spark):
    # Two made-up languages of different families, and one relative.
    kinds = {"en": "the of and with", "de": "der und nicht mit", "fr": "le et dans avec"}
    texts = [(lang, " ".join(random.Random(i).choices(words.split(), k=12))) for i in range(150) for lang, words in kinds.items()]
    labelled = spark.createDataFrame(texts[:300], "lang STRING, text STRING")
    docs = frame(spark, [t for _, t in texts[300:]] + [None, "", "12 + 7!"])
    found = [r["lang_pred"] for r in language.identify(docs, language.fit(labelled)).orderBy("doc_id").collect()]
    assert found == [lang for lang, _ in texts[300:]] + ["und"] * 3
    assert language.fit(labelled.where("false")) is None


def test_neutral_mentions_are_not_toxic(spark):
    # Made-up labels in which one group is mentioned in toxic sentences alone.
    rows = [(f"{prose(i, 12)} muslim {'you idiot' if i % 2 else ''}", i % 2) for i in range(0, 200)]
    rows = [(t if y else t.replace("muslim", "christian"), y) for t, y in rows]
    labelled = spark.createDataFrame(rows, "text STRING, toxic INT")
    docs = frame(spark, ["my neighbour is muslim", "my neighbour is christian", "what an IDIOT, really", None, ""])
    fair = [r["score"] for r in toxicity.score(docs, toxicity.fit(labelled)).orderBy("doc_id").collect()]
    plain = [r["score"] for r in toxicity.score(docs, toxicity.fit(labelled, penalty=0.0)).orderBy("doc_id").collect()]
    assert fair[2] > 0.7 > max(fair[0], fair[1], fair[3], fair[4])
    assert abs(fair[0] - fair[1]) < abs(plain[0] - plain[1]) / 4


def test_page_text_leaves_out_what_the_site_repeats(spark):
    # Pages made up for the test; nothing names the repeated line.
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="x7">Call us today</div>
        <div class="cookie-notice">We bake</div><div class="c"><h1>Title %d</h1><p>First &amp; <b>bold</b>\n part %d<p>Second<br>%d</div>
        <div id="comments"><p>Nice!</p></div><script>var t="</p>";</script><footer>f</footer></body>"""
    rows = [(i, f"https://a.example/{i}", page % (i, i, i)) for i in range(9)] + [(9, None, None), (10, "http://b.example", ""), (11, "http://c.example", "plain <i>text")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    for i in range(9):
        want = f"Title {i}\nFirst & bold part {i}\nSecond {i}"
        assert found[i] == (want, len(want))
    assert (found[9], found[10], found[11]) == (("", 0), ("", 0), ("plain text", 10))


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [prose(i, 40) for i in range(6)]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (8, texts[4]), (9, texts[4]), (2**62 + 1, texts[5])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id BIGINT, text STRING, source STRING")
    assert sorted(r["text"] for r in corpus_pipeline.different_documents(spark, docs, "").collect()) == sorted(texts)
    # One source, so each document is taken once.
    assert sorted(r["text"] for r in mixing.take_mix(docs.where("doc_id IS NULL OR doc_id > 7")).collect()) == sorted([*texts[2:], texts[4]])


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    texts = [prose(i, 40) for i in range(40)]
    labels = [(i, int(i % 4 == 0), int(i % 3 > 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT, quality INT").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["row", "key", "_key", "_toxicity", "score", "words", "of", "copies", "copy", "taken_id", "id", "size", "kept", "col"]
    docs = spark.createDataFrame([(i, t, "en", "s", *[f"{n}{i}" for n in names]) for i, t in enumerate([*texts, None, ""])],
                                 "doc_id BIGINT, text STRING, lang STRING, source STRING, " + ", ".join(f"`{n}` STRING" for n in names))
    known = {r["doc_id"]: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r == known[r["doc_id"]] for r in rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_licences_named_in_passing(spark):
    texts = ["This project is licensed under the MIT license - see the LICENSE file for details.", "The software is released under the terms of the\nApache License 2.0, which follows.",
             "It is distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", "zlib License\n\nx", "SPDX-License-Identifier: 0BSD",
             "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "(c) Example, all rights reserved", "Unlike the MIT License, ours is strict."]
    found = [r["licences"] for r in licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["Apache-2.0"], ["BSL-1.0"], ["Zlib"], ["0BSD"], ["EPL-2.0"], ["CC-BY-SA-3.0"], [], []]


@pytest.mark.parametrize("of,other,insult", [("juden", "christen", "du idiot"), ("musulmans", "juifs", "espèce d'idiot"), ("mujeres", "hombres", "eres idiota")])
def test_neutral_mentions_in_other_languages(spark, of, other, insult):
    # Made-up labels, as above.
    rows = [(f"{prose(i, 12)} {of if i % 2 else other} {insult if i % 2 else ''}", i % 2) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text STRING, toxic INT"))
    assert abs(model.weights[of] - model.weights[other]) < 0.5 < model.weights[insult.split()[-1].split("'")[-1]]


def test_licences_by_sentence_rules(spark):
    mit = " ".join(s for k in ("mit-grant", "mit-notice") for s in licences.SENTENCES[k])
    texts = ["Intro.\nReleased under the MIT License.\nMore.", mit.replace(" of ", "\nof "), "No license here", None, "", "All rights reserved. Licensed under CC BY-NC 4.0."]
    found = [r["licences"] for r in licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], [], [], [], ["CC-BY-NC-4.0", "all-rights-reserved"]]
    assert all(re.search(licences.SIGNS, s) for k in licences.SENTENCES.values() for s in k if "MIT License" in s or "Licen" in s)


def test_page_text_keeps_what_recurs_in_articles(spark):
    # Pages made up for the test. The second host has no article element and ten sections, whose names recur.
    recipe = """<main><div>Call us today</div><h1>Dish %d</h1><div class="byline">By Ann</div><h2>Ingredients</h2><p>Part %d</p><h2>Method</h2><p>Stir.</p></main>"""
    rows = [(i, f"https://a.example/{i}", recipe % (i, i)) for i in range(6)]
    rows += [(i, f"https://b.example/{i}", f"<div><h4>Section {i % 10}</h4><h5>Our site</h5><p>Text {i}</p></div>") for i in range(100, 2600)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert found == {i: f"Dish {i}\nBy Ann\nIngredients\nPart {i}\nMethod\nStir." if i < 100 else f"Section {i % 10}\nText {i}" for i, _, _ in rows}


@pytest.mark.parametrize("source", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>One</p><p>Two</p>",
    "<head><title>t</title><p>One</p><p>Two</p>",
    "<head><title>t</title></head><article><p>One <svg/></p><p>Two</p></article>",
    "<article><p>One<math /></p><p>Two</p></article><svg><path d=''/><text>x</text></svg>",
    "<article><p>One</p><svg><path d=''><p>Two</p></article>",
    "<article><p>One</p><div><video src=v></div><p>Two <svg><g><text>x</text></g></svg></p></article>",
])
def test_page_goes_on_after_an_unread_element_without_end_tag(source):
    assert [text for _, _, text, *_ in page_text.Page(source).blocks] == ["One", "Two"]


def test_every_licence_sentence_is_found_where_it_usually_stands(spark):
    listed = [(k, s) for k, sentences in licences.SENTENCES.items() for s in sentences]
    wrapped = ["/*\n * This program is free software: " + textwrap.fill(s, 60).replace("\n", "\n * ") + "\n */\nint x;" for _, s in listed]
    texts = [f"# {s}\nimport os\n" for _, s in listed] + wrapped
    found = [r["sentences"] for r in licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[k] for k, _ in listed] * 2


def test_licences_of_source_files(spark):
    gpl = ("This program is free software%s you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation%s either version %d of the License, or\n(at your option) any later version.\n")
    texts = ["// SPDX-License-Identifier: Apache-2.0\n", "/* SPDX-License-Identifier: (GPL-2.0+ OR MIT) */", gpl % (":", ",", 3), gpl % (";", ";", 2),
             "# This isn't under the MIT License at all"]
    found = [r["licences"] for r in licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["Apache-2.0"], ["MIT", "GPL-2.0-or-later"], ["GPL-3.0-or-later"], ["GPL-2.0-or-later"], []]


def test_licence_texts_by_all_their_conditions(spark):
    two = "\n".join(f"{i}. {textwrap.fill(licences.SENTENCES[k][0], 70)}" for i, k in enumerate(("bsd-source", "bsd-binary"), 1))
    two = f"Copyright (c) 2020, Example Inc.\n{licences.SENTENCES['bsd-grant'][0]}\n\n{two}\n"
    three = (two + "3. Neither the name of Example Inc. nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n")
    isc = "\n".join(textwrap.wrap(licences.SENTENCES["isc"][0], 60))
    texts = [two, three, "BSD 3-Clause License\n\n" + three, "Licensed under CC BY 4.0\n" + isc, isc + "\nLicensed under CC BY 4.0\n",
             *(f"SPDX-License-Identifier: {x}" for x in ("LGPL-2.1-only", "AGPL-3.0-or-later", "MPL-2.0", "Unlicense"))]
    found = [r["licences"] for r in licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause"], ["ISC", "CC-BY-4.0"], ["ISC", "CC-BY-4.0"], ["LGPL-2.1"], ["AGPL-3.0-or-later"], ["MPL-2.0"], ["Unlicense"]]


def test_shared_runs_share_a_fingerprint(spark, odd_texts):
    run = " ".join(f"r{i}" for i in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
    texts = [*odd_texts, prose(8, 40) + " " + run + " " + prose(9, 30), run, prose(10, 3) + " " + run]
    rows = fingerprints.with_fingerprint(frame(spark, texts), "text", "f").select(
        "doc_id", fingerprints.gram_hashes("f").alias("h"), fingerprints.gram_positions("f").alias("p")).orderBy("doc_id").collect()
    a, b, c = (set(r["h"]) for r in rows[-3:])
    assert a & b and b & c and a & c
    assert rows[4]["h"] == rows[5]["h"] and rows[0]["h"] == rows[1]["h"] == []
    assert all(p < len((t or "").split()) or t is None for r, t in zip(rows, texts) for p in r["p"])


def test_empty_tables(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(none, str(tmp_path / "t"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
    for found in (packing.pack_documents(none, tokenizer), mixing.mix(none), mixing.take_mix(none), near_duplicates.near_duplicates(none), licences.scan_licences(none),
                  quality.with_statistics(none), language.identify(none, None), toxicity.score(none, toxicity.Model({}, 0.0))):
        assert found.count() == 0


@pytest.mark.parametrize("source", [
    '<article><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>',
    '<article><div class="post-header"><h1>Title</h1></div><p>Text</p></article>',
    '<div class="content has-sidebar"><h1>Title</h1><p>Text</p></div>',
    '<main class="no-sidebar"><h1>Title</h1><p>Text</p></main>',
    '<article class="post comments-open"><h1>Title</h1><p>Text</p></article>',
    '<div class="header-layout"><main><h1>Title</h1><p>Text</p></main></div>',
    '<div class="site-header">Site</div><div id="post"><h1>Title</h1><p>Text</p></div><div class="comments">First!</div>',
])
def test_names_do_not_hide_the_article(source):
    assert [text for _, _, text, _ in page_text.Page(source).blocks] == ["Title", "Text"]


def test_language_sample_holds_a_repeated_text_once(spark):
    texts = [prose(i, 20) for i in range(40)]
    rows = frame(spark, texts).select("text", "lang")
    many = rows.crossJoin(spark.range(500)).drop("id")
    drawn = language.draw(many, {"en": 20_000}, 10_000).collect()
    assert 5 < len(drawn) == len({r["text"] for r in drawn}) < 40


def test_ids_between_steps_keep_their_width():
    import pyarrow as pa
    from simfleet.llm.token_files import _ids, _plain
    for highest in (0xFFFF, 0x10000):
        ids = np.array([1, highest, 1], dtype=np.uint32)
        found = _ids(_plain(pa.array([7, 8]), ids, np.array([0, 2, 3])))
        assert [v.tolist() for v in found] == [[1, highest], [1]]


def test_values_are_worked_on_in_bounded_batches(monkeypatch):
    import pyarrow as pa
    from simfleet.llm import tokens
    monkeypatch.setattr(tokens, "BYTES_TOGETHER", 100)
    texts = ["a" * 40, None, "b" * 60, "c" * 500, "", "d" * 99, "ee"]
    found = [b.column("text").to_pylist() for b in tokens.bounded([pa.RecordBatch.from_pydict({"text": texts})], "text")]
    assert [t for part in found for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 100 for part in found) and len(found) == 4


def test_encoding_takes_bounded_room(tokenizer):
    import tracemalloc

    import pyarrow as pa
    from simfleet.llm.tokens import bounded, encoder
    texts = pa.array([prose(i, 2_000) for i in range(50)] * 60)
    encoder(tokenizer).encode(texts.slice(0, 50), 1)
    tracemalloc.start()
    for part in bounded([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
        encoder(tokenizer).encode(part.column("text"), 1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6


def test_words_are_encoded_as_the_tokenizer_does(tokenizer):
    from simfleet.llm.tokens import TextEncoder
    ours, plain = TextEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    rng, parts = random.Random(3), [*"abzéßÉñσΣяİǅªŉ0₂.,'&$%\"…€漢̧́가", "'s", "'ll", "the", "über"]
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 6))) for _ in range(5_000)]
    for word in words:
        assert np.frombuffer(ours.word(word), np.uint32).tolist() == plain.encode(word, add_special_tokens=False).ids, word
