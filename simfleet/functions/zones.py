"""Rendering naive UTC times in a customer's time zone.

Zones are stored either as IANA names (``Asia/Kolkata``) or as display text
(``(UTC +05:30:00) Asia / Kolkata``); the display form is reduced to the name
after the parenthesis with blanks removed. Missing zones mean UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_name(zone_text: Column) -> Column:
    """IANA zone name from stored zone text; null or blank gives ``UTC``."""
    after_paren = F.regexp_extract(zone_text, r"^\s*\([^)]*\)\s*(.*)$", 1)
    name = F.when(F.trim(zone_text).startswith("("), after_paren).otherwise(zone_text)
    cleaned = F.regexp_replace(name, r"\s+", "")
    return F.when(zone_text.isNull() | (cleaned == ""), F.lit("UTC")).otherwise(cleaned)


def display_text(local: Column) -> Column:
    """A naive time as ``MM-dd-yyyy HH:mm:ss``.

    Its plain text is cut up, since ``date_format`` would read it in the session's
    zone and move times that this zone skips.
    """
    text = local.cast("string")
    return F.concat(F.substring(text, 6, 5), F.lit("-"), F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 8))


def midnight_back(local: Column) -> Column:
    """A naive time of exactly 00:00:00 moves back one second (end of the previous day)."""
    exact_midnight = F.substring(local.cast("string"), 12, 15) == "00:00:00"
    return F.when(exact_midnight, local - F.expr("INTERVAL 1 SECOND")).otherwise(local)


def render_local(utc_ntz: Column, zone_text: Column) -> tuple[Column, Column]:
    """``(zone, text)``: the resolved zone and the local time as display text.

    The naive UTC time is converted to the zone's wall clock (naive to naive,
    so the session's own zone plays no part), and an exact local midnight is
    shown as 23:59:59 of the day before.
    """
    zone = zone_name(zone_text)
    local = F.convert_timezone(F.lit("UTC"), zone, utc_ntz)
    return zone, display_text(midnight_back(local))
