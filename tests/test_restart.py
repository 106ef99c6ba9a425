"""Marks, commits and parsing under edits, concurrent writers and odd lines."""

from __future__ import annotations

import datetime as dt

import pytest

from simfleet.functions.marks import parse_mark
from simfleet.plans.transfer import incremental_copy
from simfleet.sinks.store import JobState, TableStore, read_text, write_text
from simfleet.sources.change_feed import parse_lines


def test_mark_stays_after_an_edit_to_an_old_row(spark, tmp_path):
    schema = "id BIGINT, created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
    day = lambda d: dt.datetime(2024, 1, d)
    store, state = TableStore(spark, str(tmp_path)), JobState(spark, str(tmp_path))
    rows = [(i, day(1), None) for i in range(1, 11)]
    incremental_copy(spark, spark.createDataFrame(rows, schema), "t", store, state, "j", "or", 0, None)
    rows[4] = (5, day(1), day(9))
    for _ in range(2):
        _, after = incremental_copy(spark, spark.createDataFrame(rows, schema), "t", store, state, "j", "or")
        assert after["mark"] == {"id": 10, "time": "2024-01-09 00:00:00"}


@pytest.mark.parametrize("mark, copied", [("7", {8, 9, 10}), ("2024-01-08 00:00:00", {9, 10}), ("2024-01-08T02:00:00+02:00", {9, 10}),
                                          ('[9, "2024-01-08"]', {9, 10}), ("[null, 20240109]", set()), ("[9]", {10})])
def test_copy_resumes_from_each_kind_of_mark(spark, tmp_path, mark, copied):
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, i), None) for i in range(1, 11)], "id BIGINT, created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ")
    store, state = TableStore(spark, str(tmp_path)), JobState(spark, str(tmp_path))
    store.write("t", rows.limit(0))
    state.save("j", {"mark": mark})
    target, _ = incremental_copy(spark, rows, "t", store, state, "j", "or")
    assert {r["id"] for r in target.collect()} == copied


def test_marks_that_say_nothing():
    assert parse_mark(None) is None and parse_mark(" ") is None and parse_mark("[]") == []
    with pytest.raises(ValueError, match="yesterday"):
        parse_mark("yesterday")


def test_text_is_written_whole_and_only_once(spark, tmp_path):
    path = str(tmp_path / "f")
    assert write_text(spark, path, "one", overwrite=False)
    assert not write_text(spark, path, "two", overwrite=False)
    assert read_text(spark, path) == "one"
    assert write_text(spark, path, "two") and read_text(spark, path) == "two"
    assert [p.name for p in tmp_path.iterdir() if "crc" not in p.name] == ["f"]


def test_quotes_and_short_keys_in_the_change_feed(spark):
    # Lines made up for the test.
    lines = [("dms/public/sim_inventory/x.csv", 1, 'I,7,"say ""hi"", ok",Acme'), ("dms/x.csv", 1, "I,7,a,b")]
    rows = parse_lines(spark.createDataFrame(lines, "object_key STRING, line_no INT, line STRING")).collect()
    found = {r["object_key"]: r for r in rows}
    assert found["dms/public/sim_inventory/x.csv"]["iccid"] == 'say "hi", ok'
    assert found["dms/public/sim_inventory/x.csv"]["customer_name"] == "Acme"
    assert not found["dms/x.csv"]["ok"]
