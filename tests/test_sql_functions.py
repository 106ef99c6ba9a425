import datetime as dt

from pyspark.sql import functions as F

from simfleet.functions import periods, units


def test_sql_megabyte_function_matches_column(spark):
    units.register_sql_functions(spark)
    rows = [(v, i) for v in (None, 0, 524287, 524288, 10 ** 12 + 7, 1500000) for i in (12, 4, None)]
    df = spark.createDataFrame(rows, "b BIGINT, i INT")
    df.createOrReplaceTempView("mb_cases")
    got = [tuple(r) for r in spark.sql("SELECT convert_bytes_to_mb(b, i) FROM mb_cases").collect()]
    want = [tuple(r) for r in df.select(units.bytes_to_mb(F.col("b"), F.col("i"))).collect()]
    assert got == want


def test_sql_billing_period_table_function(spark):
    periods.register_sql_functions(spark)
    got = spark.sql("SELECT * FROM billing_period(31, 5, TIMESTAMP_NTZ '2024-02-10 00:00:00')").collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2024, 1, 31, 5), dt.datetime(2024, 2, 29, 5))]
    assert spark.sql("SELECT * FROM billing_period(NULL, 5, TIMESTAMP_NTZ '2024-02-10 00:00:00')").count() == 0
