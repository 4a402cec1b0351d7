"""Snapshot times in the movement feeds.

Feeds write the snapshot as 'YYYY-MM-DD HHMM', 'YYYY-MM-DD HH:MM:SS' or
'YYYY-MM-DDTHH:MM:SSZ', all in UTC. Anything else (for example 'n/a') does
not parse. Timestamps are built from their parts with an explicit UTC zone,
so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted snapshot layouts.
COMPACT_FORM = r"^\d{4}-\d{2}-\d{2} \d{4}$"
SECONDS_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_ZULU_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

_MICROS_PER_DAY = 86_400_000_000


def parse_snapshot(s: Column) -> Column:
    """Parse a feed ``date_time`` text into a UTC timestamp, or null."""
    compact = s.rlike(COMPACT_FORM)
    accepted = compact | s.rlike(SECONDS_FORM) | s.rlike(ISO_ZULU_FORM)
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 6, 2).cast("int")
    day = F.substring(s, 9, 2).cast("int")
    hour = F.substring(s, 12, 2).cast("int")
    minute = F.when(compact, F.substring(s, 14, 2)).otherwise(F.substring(s, 15, 2)).cast("int")
    second = F.when(compact, F.lit("0")).otherwise(F.substring(s, 18, 2)).cast("decimal(8,6)")
    return F.when(
        accepted,
        F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HHMM' text of a timestamp in UTC (the feeds' own layout)."""
    minute_of_day = F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(60_000_000))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "),
        F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"),
    )
