import re

import pytest

from simfleet.plans import search, search_index
from simfleet.sources.tables import Tables

from .conftest import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(search_index.run_search_phrase_indexed(spark, d), search_index.SEARCH_PHRASE_INDEXED_SQL, d)


def test_index_finds_what_a_scan_finds_in_fewer_files(spark, small_dir, tmp_path):
    copy = search.search_copy(Tables(spark, small_dir)).cache()
    folder = str(tmp_path / "index")
    search_index.build_index(copy, folder, block_rows=20)
    every = len(spark.read.parquet(f"{folder}/rows").inputFiles())
    texts = [r["search_text"] for r in copy.where("search_text IS NOT NULL AND customer_name IS NOT NULL").orderBy("id").limit(3).collect()]
    phrases = [" ACME ", "acm", "8", "ab", "", "no such text", "aaaa", "ü", texts[0], texts[1][:19], texts[2][-12:]]
    for phrase in phrases:
        scan = copy.where(copy["search_text"].contains(phrase.strip().lower())).select("family", "id").collect()
        found = search_index.find_phrase(spark, folder, phrase)
        assert sorted(map(tuple, found.select("family", "id").collect())) == sorted(map(tuple, scan)), phrase
    plan = search_index.find_phrase(spark, folder, texts[0])._jdf.queryExecution().optimizedPlan().toString()
    named = re.search(r"block#\d+L? (?:IN \(([\d,]+)\)|= (\d+))", plan)
    assert named and len((named[1] or named[2]).split(",")) < every / 2
