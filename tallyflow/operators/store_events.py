"""Events re-read from stored raw rows, and reports over the raw event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions import money
from tallyflow.functions.json_body import body_fields, field
from tallyflow.tables.layout import month_of

EVENT_KEY = ["event_id", "event_time"]


def newest_copies(events: DataFrame, order: list[Column]) -> DataFrame:
    """One row for each non-null (event_id, event_time), the last in ``order``; rows without an id are all kept.

    Those rows stay out of the shuffle, and copies that are superseded within a task are dropped before it.
    """
    last = Window.partitionBy(*EVENT_KEY).orderBy(*[c.desc() for c in order])
    keyed = events.where(F.col("event_id").isNotNull()).withColumn("_copy", F.row_number().over(last)).where("_copy = 1")
    return keyed.drop("_copy").unionByName(events.where(F.col("event_id").isNull()))


def events_from_store(rows: DataFrame) -> DataFrame:
    """Stored raw rows as events for the rollups.

    The table has no amount column: amount, source and event type are re-read
    from ``payload_json``. An amount that GMV or a refund would need but that is
    null counts as 0. ``topic`` is the stored ``event_source``.
    """
    parsed = rows.select("*", body_fields(F.col("payload_json")).alias("_fields"))
    f = F.col("_fields")
    with_amount = parsed.select(
        "*",
        money.amount_from(f).alias("amount"),
        field(f, "event_type").alias("_type"),
        field(f, "source").alias("_source"),
    )
    t, src, amount = F.col("_type"), F.col("_source"), F.coalesce(F.col("amount"), F.lit(0.0))
    return with_amount.select(
        F.col("event_source").alias("topic"),
        "event_id",
        "event_time",
        "event_type",
        "dimension_channel",
        "order_id",
        "user_id",
        "ingest_time",
        "payload_json",
        F.col("amount"),
        t.alias("payload_type"),
        money.gmv(t, src, amount).alias("gmv"),
        money.refund_amount(t, amount).alias("refund_amount"),
    )


def deduped_count(rows: DataFrame) -> DataFrame:
    """Rows left after keeping one row per non-null event key: distinct keys plus null-id rows."""
    return rows.agg(
        (F.count_distinct(*EVENT_KEY) + F.count_if(F.col("event_id").isNull())).alias("total_count")
    )


def duplicate_versions(rows: DataFrame) -> DataFrame:
    """Event keys stored more than once, with their version history.

    Payloads are compared exactly.
    """
    return (
        rows.where(F.col("event_id").isNotNull())
        .groupBy(*EVENT_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("ingest_time").alias("version_count"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
            F.count_distinct("payload_json").alias("payload_variants"),
        )
        .where(F.col("row_count") >= 2)
    )


def month_counts(rows: DataFrame) -> DataFrame:
    """Stored and deduplicated rows per month of event time."""
    return (
        rows.groupBy(month_of("event_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            (F.count_distinct(*EVENT_KEY) + F.count_if(F.col("event_id").isNull())).alias("deduped_rows"),
        )
    )


def restamped_ids(rows: DataFrame) -> DataFrame:
    """Event ids stored with more than one event time."""
    return (
        rows.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count_distinct("event_time").alias("time_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .where(F.col("time_count") >= 2)
        .withColumn("spread_seconds", F.unix_seconds("last_time") - F.unix_seconds("first_time"))
    )
