"""Event time text -> UTC timestamp.

Accepted text is an ISO-8601 calendar date ``YYYY-MM-DD``, optionally followed
by ``T`` or a space and ``HH:MM[:SS[.fraction or ,fraction]]`` and an optional
zone ``Z``, ``+HH``, ``+HHMM`` or ``+HH:MM`` (or minus). The compact form
``YYYYMMDDTHHMM[SS]`` is also accepted. Dates must exist on the calendar. Text
without a zone is UTC. Anything else (week dates, bare clock times, JSON
numbers, free text) is not an event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ZONE = r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
EXTENDED_FORM = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?" + _ZONE + r"?)?\z"
)
# Compact date and time, rewritten to the extended form before matching.
COMPACT_WITH_SECONDS = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(?=[.,Z+-]|\z)"
COMPACT_WITH_MINUTES = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(?=[Z+-]|\z)"

MISSING = "missing_event_time"
BAD = "bad_event_time"
OK = "ok"


def _extended(text: Column) -> Column:
    """Compact date-times rewritten to the extended form (other text is left as it is)."""
    compact = F.substring(text, 9, 1) == "T"
    rewritten = F.regexp_replace(
        F.regexp_replace(text, COMPACT_WITH_SECONDS, "$1-$2-$3T$4:$5:$6"), COMPACT_WITH_MINUTES, "$1-$2-$3T$4:$5"
    )
    return F.when(compact, rewritten).otherwise(text)


def with_event_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the UTC instant (with microseconds) that column ``text`` denotes, or null when not valid.

    Built in stages of their own projections, so each regular expression runs
    once per row: validate the extended form, then slice the fixed-position
    fields and match only the short tail for fraction and zone.
    """
    t = F.col("_et_norm")
    staged = df.select("*", _extended(F.col(text)).alias("_et_norm"))
    staged = staged.select(
        "*",
        t.rlike(EXTENDED_FORM).alias("_et_ok"),
        F.when(F.substring(t, 17, 1) == ":", F.substring(t, 20, 64))
        .when(F.length(t) > 10, F.substring(t, 17, 64))
        .otherwise(F.lit(""))
        .alias("_et_tail"),
    )
    tail = F.col("_et_tail")
    staged = staged.select(
        "*",
        F.regexp_extract(tail, r"^[.,](\d+)", 1).alias("_et_fraction"),
        F.regexp_extract(tail, r"(Z|[+-][0-9:]+)$", 1).alias("_et_zone"),
    )
    has_time = F.length(t) > 10
    hour = F.when(has_time, F.substring(t, 12, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(t, 15, 2).cast("int")).otherwise(F.lit(0))
    second = F.when(F.substring(t, 17, 1) == ":", F.substring(t, 18, 2)).otherwise(F.lit("00"))
    fraction = F.substring(F.concat(F.col("_et_fraction"), F.lit("000000")), 1, 6)
    seconds = F.concat(second, F.lit("."), fraction).cast("decimal(8,6)")
    wall = F.try_make_timestamp(
        F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.substring(t, 9, 2).cast("int"),
        hour, minute, seconds, F.lit("UTC"),
    )
    zone = F.col("_et_zone")
    digits = F.regexp_replace(zone, ":", "")
    offset_minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (
            F.substring(digits, 2, 2).cast("int") * 60
            + F.when(F.length(digits) > 3, F.substring(digits, 4, 2).cast("int")).otherwise(F.lit(0))
        )
    )
    utc = F.timestamp_micros(F.unix_micros(wall) - offset_minutes.cast("long") * F.lit(60_000_000))
    # A one-row generator, so that later uses of the time don't each repeat its computation.
    return staged.select("*", F.explode(F.array(F.when(F.col("_et_ok"), utc))).alias(out)).drop(
        "_et_norm", "_et_ok", "_et_tail", "_et_fraction", "_et_zone"
    )


def event_time_status(text: Column, parsed: Column) -> Column:
    """``ok``, ``missing_event_time`` (absent, null or empty) or ``bad_event_time``."""
    return (
        F.when(text.isNull() | (text == ""), F.lit(MISSING))
        .when(parsed.isNull(), F.lit(BAD))
        .otherwise(F.lit(OK))
    )


def whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)
