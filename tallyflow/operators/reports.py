"""Data-quality, attribution and delivery reports over topic records and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions import money
from tallyflow.functions.channels import KNOWN_CHANNELS, close_to_known, is_known
from tallyflow.functions.json_body import field, nested_text
from tallyflow.operators.rollup import minute, rollup_with
from tallyflow.tables.layout import month_of


def ingest_progress(classified: DataFrame) -> DataFrame:
    """Records read, accepted and rejected per topic, plus an ``ALL`` row (one rollup aggregation)."""
    out = classified.rollup("topic").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.grouping("topic").alias("_total"),
    )
    return out.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("topic")).alias("topic"),
        "records_read",
        "accepted",
        "rejected",
    )


def stored_progress(raw_events: DataFrame, rejects: DataFrame) -> DataFrame:
    """Records read, accepted and rejected per topic plus ``ALL``, from the stored events and quarantine."""
    outcomes = raw_events.select("topic", F.lit(True).alias("ok")).unionByName(
        rejects.select("topic", F.lit(False).alias("ok"))
    )
    out = outcomes.rollup("topic").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("ok")).alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
        F.grouping("topic").alias("_total"),
    )
    return out.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("topic")).alias("topic"),
        "records_read",
        "accepted",
        "rejected",
    )


def reject_reasons_hourly(classified: DataFrame) -> DataFrame:
    """Rejected records per publish hour, topic and reason, with their share of that hour's records."""
    hour = F.date_trunc("hour", F.col("publish_time"))
    per_reason = classified.groupBy(hour.alias("hour_window"), "topic", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    hour_total = F.sum("rejected").over(Window.partitionBy("hour_window", "topic"))
    return (
        per_reason.withColumn("_records", hour_total)
        .where(F.col("reason").isNotNull())
        .select("hour_window", "topic", "reason", "rejected", (F.col("rejected") / F.col("_records")).alias("share"))
    )


def redelivery_audit(classified: DataFrame) -> DataFrame:
    """Per topic: records, distinct bodies, repeats, accepted events, distinct event keys, null-id events.

    Bodies are compared by SHA-256, which keeps the distinct count's shuffle
    at 32 bytes per record instead of the whole body.
    """
    accepted = F.col("reason").isNull()
    body_hash = F.unhex(F.sha2(F.col("value"), 256))
    keyed_id = F.when(accepted, F.col("event_id"))
    return (
        classified.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(body_hash).alias("distinct_bodies"),
            F.count_if(accepted).alias("accepted"),
            F.count_distinct(keyed_id, F.col("event_time")).alias("distinct_event_keys"),
            F.count_if(accepted & F.col("event_id").isNull()).alias("null_id_events"),
        )
        .select(
            "topic",
            "records",
            "distinct_bodies",
            (F.col("records") - F.col("distinct_bodies")).alias("repeated_records"),
            "accepted",
            "distinct_event_keys",
            "null_id_events",
        )
    )


def delay_band(delay: Column) -> Column:
    return (
        F.when(delay < 0, F.lit("future"))
        .when(delay < 60, F.lit("under_1m"))
        .when(delay < 3600, F.lit("under_1h"))
        .when(delay < 86400, F.lit("under_1d"))
        .otherwise(F.lit("over_1d"))
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Events per topic and delay band (publish time - event time), with month crossings and the worst delay."""
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        events.select("topic", "event_time", "publish_time", delay.alias("delay"))
        .groupBy("topic", delay_band(F.col("delay")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(month_of("event_time") != month_of("publish_time")).alias("other_month"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def partition_offset_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, offsets missing inside it, and the last publish time."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.max("publish_time").alias("last_publish_time"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "last_publish_time",
        )
    )


def replay_inflation_audit(events: DataFrame) -> DataFrame:
    """Per minute and channel: how many events and how much GMV redelivered copies add.

    First each event key (or, for a null id, each record) is reduced to one
    row holding its copy count, its summed GMV and the GMV of its first copy
    by (topic, partition, offset); then the minute and channel add those up.
    Two aggregations and no join.
    """
    position = F.struct("topic", "partition", "offset")
    record_key = F.when(F.col("event_id").isNull(), position)
    per_event = events.groupBy(
        minute().alias("time_window"), "dimension_channel", "event_id", "event_time", record_key.alias("_record")
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("gmv").alias("gmv_all"),
        F.min_by("gmv", position).alias("gmv_first"),
    )
    per_minute = per_event.groupBy("time_window", "dimension_channel").agg(
        F.sum("copies").alias("total_events_count"),
        F.count(F.lit(1)).alias("distinct_events"),
        money.cents(F.sum("gmv_all")).alias("total_gmv_sum"),
        money.cents(F.sum("gmv_first")).alias("gmv_deduped"),
    )
    return per_minute.select(
        "time_window",
        "dimension_channel",
        "total_events_count",
        "distinct_events",
        (F.col("total_events_count") - F.col("distinct_events")).alias("extra_events"),
        "gmv_deduped",
        F.round(F.col("total_gmv_sum") - F.col("gmv_deduped"), 2).alias("extra_gmv"),
    ).where(F.col("extra_events") > 0)


def order_amount_by_source(events: DataFrame) -> DataFrame:
    """Orders per producer source: count, summed amount, whether the source earns GMV, and GMV."""
    orders = events.where(F.col("event_type") == money.ORDER)
    return orders.groupBy("source").agg(
        F.count(F.lit(1)).alias("orders"),
        money.cents(F.sum("amount")).alias("amount_sum"),
        F.coalesce(F.col("source").isin(*money.GMV_SOURCES), F.lit(False)).alias("earns_gmv"),
        money.cents(F.sum("gmv")).alias("gmv_sum"),
    )


def channel_value_variants(events: DataFrame) -> DataFrame:
    """Channel texts other than the four known channels, with their event count and the channel they resemble."""
    return (
        events.where(~is_known(F.col("dimension_channel")))
        .groupBy("dimension_channel")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("close_to", close_to_known(F.col("dimension_channel")))
    )


def payment_status_counts(events: DataFrame) -> DataFrame:
    """Payments per UTC day and ``data.status``: count, distinct users and mean ``data.duration_ms``.

    Only a JSON number counts as a duration (the typed read leaves text such as ``"105"`` null).
    """
    payments = events.where(F.col("event_type") == "payment").select(
        F.to_date("event_time").alias("day"),
        F.coalesce(nested_text(F.col("body"), "data", "$.status"), F.lit("unknown")).alias("status"),
        "user_id",
        F.from_json(field(F.col("body"), "data"), "struct<duration_ms: double>", {"mode": "PERMISSIVE"})
        .getField("duration_ms").alias("duration_ms"),
    )
    return payments.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("users"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def custom_dimension_rollup(events: DataFrame) -> DataFrame:
    """Per-minute totals with an extra dimension (``region``) and an extra summed measure (``shipping_fee``)."""
    body = F.col("body")
    return rollup_with(
        events,
        dimensions={"region": F.coalesce(field(body, "region"), F.lit("N/A"))},
        measures={"total_shipping_fee": F.coalesce(money.amount_from(body, "shipping_fee"), F.lit(0.0))},
    )


def top_gmv_minutes(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` minute-and-channel rows with the highest GMV, ranked 1..n.

    Ties go to the later minute, then to the channel in ascending binary order.
    ``orderBy().limit()`` is planned as a per-partition top-n followed by one
    small merge.
    """
    order = [F.col("total_gmv_sum").desc(), F.col("time_window").desc(), F.col("dimension_channel").asc()]
    top = kpis.select("time_window", "dimension_channel", "total_gmv_sum", "total_events_count").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def refund_heavy(kpis: DataFrame) -> DataFrame:
    """KPI rows where refunds exceed GMV, or refunds occur without GMV."""
    return kpis.where(
        (F.col("gmv_refund_rate_ratio") > 1)
        | ((F.col("total_gmv_sum") <= 0) & (F.col("total_refunded_order_count") > 0))
    )


def silent_spells(events: DataFrame, records: DataFrame, min_minutes: int = 10, channels: Sequence[str] = KNOWN_CHANNELS) -> DataFrame:
    """Longest runs of at least ``min_minutes`` minutes in which a channel sent no event.

    Looks at the minutes from the first to the last publish time of ``records``. Each channel gets a mark just
    before and just after them, so one without events is a single run. The minutes with events are
    sorted within days; each day's first minute continues from the last one of an earlier day. So a run may span
    days, and no task gets all minutes of a channel.
    """
    span = records.agg(F.unix_seconds(F.min("publish_time")).alias("a"), F.unix_seconds(F.max("publish_time")).alias("b")).where("a IS NOT NULL")
    span = span.select((F.floor(F.col("a") / 60) - 1).alias("before"), (F.floor(F.col("b") / 60) + 1).alias("after"))
    at = F.floor(F.unix_seconds("event_time") / 60).alias("at")
    known = events.where(F.col("dimension_channel").isin(*channels)).select("dimension_channel", at).distinct()
    marks = span.select(F.explode(F.array(*map(F.lit, channels))).alias("dimension_channel"), F.explode(F.array("before", "after")).alias("at"))
    active = known.join(F.broadcast(span), F.col("at").between(F.col("before") + 1, F.col("after") - 1)).select(*marks.columns)
    active = active.unionByName(marks).withColumn("day", F.floor(F.col("at") / 1440))
    within = Window.partitionBy("dimension_channel", "day").orderBy("at")
    days = active.groupBy("dimension_channel", "day").agg(F.max("at").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("dimension_channel").orderBy("day")).alias("earlier")
    runs = active.withColumn("previous", F.lag("at").over(within)).join(days.select("dimension_channel", "day", earlier), ["dimension_channel", "day"])
    runs = runs.withColumn("since", F.coalesce("previous", "earlier") + 1).withColumn("minutes", F.col("at") - F.col("since"))
    return runs.where(F.col("minutes") >= max(min_minutes, 1)).select(
        "dimension_channel", F.timestamp_seconds(F.col("since") * 60).alias("silent_from"), F.timestamp_seconds(F.col("at") * 60).alias("silent_until"), "minutes",
    )
