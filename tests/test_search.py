import pytest

from simfleet.plans import search

from .conftest import assert_same

CASES = [
    (search.run_search_copy_rebuild, search.SEARCH_COPY_REBUILD_SQL),
    (search.run_search_phrase, search.SEARCH_PHRASE_SQL),
    (search.run_search_terms, search.SEARCH_TERMS_SQL),
    (search.run_search_across, search.SEARCH_ACROSS_SQL),
    (search.run_search_dropdown, search.SEARCH_DROPDOWN_SQL),
    (search.run_search_export, search.SEARCH_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_export_file_has_labels(spark, small_dir, tmp_path):
    search.run_search_export(spark, small_dir, out_dir=str(tmp_path))
    files = list((tmp_path / "search_export").glob("*.csv"))
    assert len(files) == 1
    assert files[0].read_text().splitlines()[0] == "ICCID,MSISDN,SIM Status,Customer Name"


def test_page_slices_ranks(spark, small_dir):
    from simfleet.sources.tables import Tables
    ranked = search.search_phrase(Tables(spark, small_dir), "a")
    p = search.page(ranked, 1, 5).collect()
    assert sorted(r["rank"] for r in p) == [6, 7, 8, 9, 10]
