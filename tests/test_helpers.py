import pytest

from simfleet.operators.lists import hierarchy, names_for_id_list
from simfleet.operators.select import select_table
from simfleet.plans import assurance
from simfleet.sources.tables import Tables
from simfleet.sources.uploads import append_sheet, split_upload

from .conftest import assert_same


@pytest.mark.parametrize("job,sql", [
    (assurance.run_revenue_assurance_list, assurance.REVENUE_ASSURANCE_LIST_SQL),
    (assurance.run_revenue_assurance_variance_list, assurance.REVENUE_ASSURANCE_VARIANCE_LIST_SQL),
], ids=["list", "variance"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_assurance_lists(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_discrepancy_map_sums_messages(spark, odd_dir):
    t = Tables(spark, odd_dir)
    maps = {r["service_provider_id"]: r["messages"] for r in assurance.discrepancy_map(t).collect()}
    flat = {}
    for r in assurance.discrepancies(t).collect():
        key = (r["service_provider_id"], r["message"])
        flat[key] = flat.get(key, 0) + r["devices"]
    assert {(p, m): n for p, mm in maps.items() for m, n in mm.items()} == flat


def test_select_table_filters_derives_and_pages(spark, small_dir):
    df = Tables(spark, small_dir).tenant_customer
    page = select_table(df, ["id", "tenant_id"], all_of={"time_zone": "not Null"}, in_lists={"tenant_id": [1, 2]},
                        concat_columns={"label": ["customer_name", "id"]},
                        coalesce_columns={"zone": ["time_zone", "customer_name"]},
                        order=[("id", False)], offset=2, limit=3).collect()
    full = sorted((r for r in df.collect() if r["time_zone"] is not None and r["tenant_id"] in (1, 2)),
                  key=lambda r: r["id"])[2:5]
    assert [r["id"] for r in page] == [r["id"] for r in full]
    assert all(r["label"] == f"{x['customer_name'] or ''} - {x['id']}" for r, x in zip(page, full))


def test_names_for_id_lists(spark):
    # lists and names made up for the test: order kept, blanks, unknown ids and nulls
    rows = [(1, "3,1,2"), (2, ""), (3, None), (4, "9, 2")]
    df = spark.createDataFrame(rows, "k INT, ids STRING")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id INT, name STRING")
    got = {r["k"]: r["names"] for r in names_for_id_list(df, "k", "ids", lookup, "id", "name", "names").collect()}
    assert got == {1: "c, a, b", 2: None, 3: None, 4: "b"}


def test_hierarchy(spark):
    rows = [("P1", "C1", "S1"), ("P1", "C1", "S2"), ("P1", "C2", "None"), ("P2", "None", "None"), ("None", "x", "y")]
    df = spark.createDataFrame(rows, "p STRING, c STRING, s STRING")
    got = {r["p"]: [(c["name"], list(c["children"])) for c in r["children"]] for r in hierarchy(df, ["p", "c", "s"]).collect()}
    assert got == {"P1": [("C1", ["S1", "S2"]), ("C2", [])], "P2": []}


def test_split_upload(spark):
    df = spark.createDataFrame([(1, "A", 10), (1, "A", 11), (2, "B", 12)], "cust INT, name STRING, dev INT")
    parts = split_upload(df, {"customers": (["cust", "name"], ["cust"]), "devices": (["dev", "cust"], [])})
    assert parts["customers"].count() == 2 and parts["devices"].count() == 3


def test_sheet_feeds_three_tables_or_none(spark, tmp_path):
    # Made-up customers.
    rows = [("Ann", "Acme", "A1", 1, 31, 0), ("Ann", "Acme", "A1", 2, None, None), (None, "Bolt", "B1", None, None, None), (None, None, "B2", None, None, None)]
    sheet = spark.createDataFrame(rows, "agent_name STRING, customer_name STRING, rev_customer_id STRING, tenant_id INT, "
                                        "customer_bill_period_end_day INT, customer_bill_period_end_hour INT")
    folder = str(tmp_path / "tables")
    with pytest.raises(ValueError, match=r"missing columns \['agent_name'\], extra columns \['agent'\]"):
        append_sheet(sheet.withColumnRenamed("agent_name", "agent"), folder)
    assert not (tmp_path / "tables").exists()
    for times in (1, 2):
        append_sheet(sheet, folder)
        written = {name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}").collect()] for name in ("revcustomer", "revagent", "customers")}
        assert sorted(written["revagent"], key=str) == sorted([("Ann",), (None,)] * times, key=str)
        assert sorted(written["revcustomer"], key=str) == sorted([(r[1], r[2], r[0]) for r in rows] * times, key=str)
        assert sorted(written["customers"], key=str) == sorted([(r[3], r[1], r[4], r[5]) for r in rows] * times, key=str)
