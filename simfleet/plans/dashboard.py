"""Dashboard: newest portal session per user within a date range.

Sessions are rebuilt from user activity events with a session window (a new
session starts after a gap of inactivity); a session's login is its first
event, logout its window end, and last request its last event. The newest
session per user is a struct maximum, combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import instant_to_ntz, ntz_to_instant, ts_ntz
from ..operators.joins import top1
from ..sources.tables import Tables

SESSION_GAP = "30 minutes"


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """One row per user session: ``user_id, login, logout, last_request, requests``."""
    e = events.select("user_id", ntz_to_instant(F.col("ts")).alias("t"))
    s = e.groupBy("user_id", F.session_window("t", gap).alias("w")).agg(
        F.min("t").alias("login"), F.max("t").alias("last_request"), F.count(F.lit(1)).alias("requests"))
    return s.select("user_id", instant_to_ntz(F.col("login")).alias("login"),
                    instant_to_ntz(F.col("w.end")).alias("logout"),
                    instant_to_ntz(F.col("last_request")).alias("last_request"), "requests")


def live_sessions(events: DataFrame, start: str, end: str, gap: str = SESSION_GAP) -> DataFrame:
    """Newest session per user among sessions whose login falls in ``[start, end]`` (whole days)."""
    lo = dt.datetime.fromisoformat(start[:10])
    hi = dt.datetime.fromisoformat(end[:10]) + dt.timedelta(days=1)
    # Sessions are built from all events: cutting events at the range edges could
    # make a session that began earlier look as if it logged in inside the range.
    s = sessions(events, gap).where((F.col("login") >= ts_ntz(lo)) & (F.col("login") < ts_ntz(hi)))
    newest = top1(s, ["user_id"], ["login"], ["logout", "last_request", "requests"], largest=True)
    return newest.select(F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("username"),
                         "user_id", F.col("_o0").alias("login"), "logout", "last_request", "requests")


def run_live_sessions(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                      end: str = "2024-01-31") -> DataFrame:
    events = Tables(spark, data_dir).events
    return live_sessions(events, start, end)
