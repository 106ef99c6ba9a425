import datetime as dt

from simfleet.operators.changes import alive_rows, summarize
from simfleet.plans import change_feed as cf
from simfleet.sources.change_feed import parsed_and_quarantined

KEY = "dms/public/sim_inventory/20240101-000000000-a.csv"
POOL = "dms/public/customer_pool/20240101-000000000-a.csv"


def test_typed_parse_edge_values(spark):
    # change lines made up for the test, one per edge case
    lines = [
        (KEY, 1, 'I,1,8901,"Acme, Inc",Activated,PLAN,100,TRUE,2024-01-02 03:04:05.123456,2024-01-02 03:04:05'),
        (KEY, 2, "I,2,,NULL,null,None,abc,1,2024-01-02,not a time"),
        (KEY, 3, "U,3,x,y,z,w,5,false,,"),
        (KEY, 4, "X,4,unknown op"),
        (KEY, 5, ""),
        (KEY, 6, "I,notanid,a"),
        (KEY, 7, "D,7"),
        (POOL, 1, "I,9,Pool Nine,12,0,2024-05-05 10:00:00"),
        (POOL, 2, "U,9,Pool Nine,notint,yes,2024-05-05 10:00:00.5"),
        ("dms/public/other/x.csv", 1, "I,1,a"),
        (KEY, 1, 'I,1,8901,"Acme, Inc",Activated,PLAN,100,TRUE,2024-01-02 03:04:05.123456,2024-01-02 03:04:05'),
    ]
    df = spark.createDataFrame(lines, "object_key STRING, line_no INT, line STRING")
    parsed, bad = parsed_and_quarantined(df)
    got = {(r["object_key"], r["line_no"]): r for r in parsed.collect()}
    assert len(got) == 6
    r1 = got[(KEY, 1)]
    assert (r1["customer_name"], r1["data_usage"], r1["is_active"]) == ("Acme, Inc", 100, True)
    assert r1["last_usage_date"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    r2 = got[(KEY, 2)]
    assert (r2["iccid"], r2["customer_name"], r2["sim_status"], r2["carrier_rate_plan"]) == (None, None, None, None)
    assert (r2["data_usage"], r2["is_active"], r2["last_usage_date"], r2["modified_date"]) == (None, True, None, None)
    r3 = got[(KEY, 3)]
    assert (r3["is_active"], r3["last_usage_date"]) == (False, None)
    assert got[(KEY, 7)]["op"] == "D" and got[(KEY, 7)]["iccid"] is None
    p1, p2 = got[(POOL, 1)], got[(POOL, 2)]
    assert (p1["pool_name"], p1["tenant_id"], p1["is_active"], p1["iccid"]) == ("Pool Nine", 12, False, None)
    assert (p2["tenant_id"], p2["is_active"], p2["modified_date"]) == (None, False, dt.datetime(2024, 5, 5, 10, 0, 0, 500000))
    reasons = {(r["object_key"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert reasons == {(KEY, 4): "unknown_op", (KEY, 5): "blank_line", (KEY, 6): "bad_id",
                       ("dms/public/other/x.csv", 1): "unknown_index"}


def test_apply_rules(spark):
    # operations made up for the test: update of a missing key, delete then insert, key written twice
    ops = [("a", 1, "U", 1, "u-missing"), ("a", 2, "I", 2, "first"), ("a", 3, "D", 2, None),
           ("b", 1, "I", 2, "again"), ("b", 2, "U", 2, "updated"), ("b", 3, "I", 3, "x"), ("b", 4, "D", 3, None),
           ("c", 1, "U", 3, "after delete")]
    df = spark.createDataFrame(ops, "object_key STRING, line_no INT, op STRING, id BIGINT, v STRING")
    alive = {r["id"]: r["v"] for r in alive_rows(summarize(df, ["id"], ["object_key", "line_no"], ["v"]),
                                                ["id"], ["v"]).collect()}
    assert alive == {2: "updated"}


def test_copy_columns_are_declared(spark):
    assert cf.COPY_COLUMNS == [f.split()[0] for f in cf.COPY_SCHEMA.split(", ")]
