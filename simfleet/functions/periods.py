"""Billing periods, month arithmetic and report windows as Column expressions.

All times are naive UTC (``TIMESTAMP_NTZ``). "Now" is always an explicit
``as_of`` argument so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def ntz_to_instant(c: Column) -> Column:
    """The naive UTC time as an instant (``TIMESTAMP``), independent of the session zone."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: Column) -> Column:
    """An instant as its naive UTC time, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH).cast("timestamp_ntz"))


def hour_of(c: Column) -> Column:
    """A naive time truncated to its hour, kept naive."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def parse_ts(value: str | dt.datetime | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def period_end_in_month(month_start: Column, end_day: Column, end_hour: Column) -> Column:
    """The instant ``end_day``/``end_hour`` falls on in the month of ``month_start``.

    The day is clamped to the month's length (day 31 ends February on the 28th
    or 29th); a null hour counts as 0.
    """
    day = F.least(end_day, F.dayofmonth(F.last_day(month_start)))
    return F.make_timestamp_ntz(
        F.year(month_start), F.month(month_start), day,
        F.coalesce(end_hour, F.lit(0)), F.lit(0), F.lit(0),
    )


def current_billing_period(end_day: Column, end_hour: Column, as_of: Column) -> Column:
    """Struct ``(start_date, end_date)`` of the period containing ``as_of``.

    ``end`` is this month's end instant when it is not before ``as_of``, else
    next month's; ``start`` is the end instant of the month before ``end``.
    Null ``end_day`` gives a null struct.
    """
    this_month = F.trunc(F.to_date(as_of), "month")
    end_here = period_end_in_month(this_month, end_day, end_hour)
    end_month = F.when(end_here >= as_of, this_month).otherwise(F.add_months(this_month, 1))
    end = period_end_in_month(end_month, end_day, end_hour)
    start = period_end_in_month(F.add_months(end_month, -1), end_day, end_hour)
    return F.when(end_day.isNotNull(),
                  F.struct(start.alias("start_date"), end.alias("end_date")))


def register_sql_functions(spark) -> None:
    """Register ``billing_period(end_day, end_hour, as_of)`` as a SQL table function."""
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION billing_period(d INT, h INT, as_of TIMESTAMP_NTZ)
        RETURNS TABLE (start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ)
        RETURN
          WITH m AS (
            SELECT trunc(to_date(as_of), 'month') AS m0
          ), e AS (
            SELECT m0, make_timestamp_ntz(year(m0), month(m0), least(d, day(last_day(m0))),
                                          coalesce(h, 0), 0, 0) AS end_here
            FROM m
          ), em AS (
            SELECT CASE WHEN end_here >= as_of THEN m0 ELSE add_months(m0, 1) END AS em0 FROM e
          )
          SELECT make_timestamp_ntz(year(add_months(em0, -1)), month(add_months(em0, -1)),
                                    least(d, day(last_day(add_months(em0, -1)))), coalesce(h, 0), 0, 0),
                 make_timestamp_ntz(year(em0), month(em0), least(d, day(last_day(em0))),
                                    coalesce(h, 0), 0, 0)
          FROM em WHERE d IS NOT NULL
        """
    )


def week_of(day: str | dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week holding ``day``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day[:10])
    monday = day - dt.timedelta(days=day.weekday())
    return monday, monday + dt.timedelta(days=6)


_CUSTOM = re.compile(r"^\s*custom\s*date\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def report_window(frequency: str, today: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive ``[start 00:00:00, end 23:59:59]`` of a scheduled report.

    Daily: today. Weekly: today - 7 days to today. Monthly: the previous
    calendar month. ``Custom date(n)``: today - n days to today.
    """
    if isinstance(today, str):
        today = dt.date.fromisoformat(today[:10])
    f = frequency.strip().lower()
    if f == "daily":
        first, last = today, today
    elif f == "weekly":
        first, last = today - dt.timedelta(days=7), today
    elif f == "monthly":
        last = today.replace(day=1) - dt.timedelta(days=1)
        first = last.replace(day=1)
    else:
        m = _CUSTOM.match(frequency)
        if not m:
            raise ValueError(f"unknown report frequency: {frequency!r}")
        first, last = today - dt.timedelta(days=int(m.group(1))), today
    start = dt.datetime.combine(first, dt.time(0, 0, 0))
    end = dt.datetime.combine(last, dt.time(23, 59, 59))
    return start, end


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """``[first instant, first instant of next month)`` of a calendar month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end
