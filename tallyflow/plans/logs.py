"""Jobs over the order and payment topic logs: decoding, cleaning, KPIs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import body_fields, customers, ingest, reports, rollup
from tallyflow.session import use_utc
from tallyflow.sources.topics import log_paths, read_topic_logs


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic_logs(spark, log_paths(tables_dir))


def classified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify(topic_records(spark, tables_dir))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events of both logs, redeliveries included, with publish time, source and body."""
    return ingest.accepted(classified_records(spark, tables_dir))


def union_topic_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics, each with its own topic."""
    return topic_records(spark, tables_dir)


def decode_message_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level body fields as text, with a flag for bodies that do not decode."""
    return ingest.decoded_fields(topic_records(spark, tables_dir))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the message bodies with its JSON types, share of records and first and last sighting."""
    return body_fields.field_profile(topic_records(spark, tables_dir))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC event time (microseconds) and parse status of each decodable record."""
    return ingest.parsed_event_times(topic_records(spark, tables_dir))


def accepted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean event per accepted record, with GMV and refund attribution."""
    return ingest.accepted_events(topic_records(spark, tables_dir))


def state_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact finalized per-minute states per (minute, topic, event type, channel)."""
    return rollup.state_totals(events(spark, tables_dir))


def kpi_view_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI view from exact per-key totals (maximum of subgroup distinct counts)."""
    return rollup.channel_view(rollup.state_totals(events(spark, tables_dir)))


def channel_minute_kpis_true_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI view with true distinct users and orders per minute and channel."""
    return rollup.distinct_kpis(events(spark, tables_dir), rollup.minute(), "time_window")


def unique_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per minute over all topics, types and channels."""
    return rollup.distinct_per_window(events(spark, tables_dir), rollup.minute(), "minute_window", "user_id", "unique_users_count")


def unique_orders_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct orders per minute over all topics, types and channels."""
    return rollup.distinct_per_window(events(spark, tables_dir), rollup.minute(), "minute_window", "order_id", "unique_orders_count")


def latest_unique_users(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Distinct users of the newest ``limit`` minutes that have events, newest first."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return unique_users_per_minute(spark, tables_dir).orderBy(F.col("minute_window").desc()).limit(limit)


def top_gmv_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten minute-and-channel pairs with the highest GMV."""
    sums = (
        events(spark, tables_dir)
        .groupBy(rollup.minute().alias("time_window"), "dimension_channel")
        .agg(F.count(F.lit(1)).alias("total_events_count"), F.round(F.sum("gmv"), 2).alias("total_gmv_sum"))
    )
    return reports.top_gmv_minutes(sums)


def refund_heavy_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows where refunds exceed GMV, or refunds occur with no GMV."""
    return reports.refund_heavy(kpi_view_exact(spark, tables_dir))


def order_amount_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts per producer source, and whether that source earns GMV."""
    return reports.order_amount_by_source(events(spark, tables_dir))


def channel_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel texts other than the four known channels."""
    return reports.channel_value_variants(events(spark, tables_dir))


def custom_dimension_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute totals split by region, with summed shipping fees."""
    return reports.custom_dimension_rollup(events(spark, tables_dir))


def payment_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per day and payment status, with distinct users and mean duration."""
    return reports.payment_status_counts(events(spark, tables_dir))


def reject_reasons_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per publish hour, topic and reason, with their share."""
    return reports.reject_reasons_hourly(classified_records(spark, tables_dir))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each topic is redelivered, by body and by event key."""
    return reports.redelivery_audit(classified_records(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per topic and delay band between event time and publish time."""
    return reports.late_arrival_profile(events(spark, tables_dir))


def partition_offset_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps and last publish time."""
    return reports.partition_offset_progress(topic_records(spark, tables_dir))


def replay_inflation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where redelivered events inflate the KPI view's counts and GMV."""
    return reports.replay_inflation_audit(events(spark, tables_dir))


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, accepted and rejected per topic and in total."""
    return reports.ingest_progress(classified_records(spark, tables_dir))


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its successful payments and its refunds, and what is left unpaid."""
    return customers.reconciled_orders(events(spark, tables_dir))


def refund_rate_by_order_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rates by the day and channel of the refunded order."""
    return customers.refund_rates(order_payment_reconciliation(spark, tables_dir))


def silent_channel_spells(spark: SparkSession, tables_dir: str, min_minutes: int = 10) -> DataFrame:
    """Stretches of minutes in which a sales channel sent no events."""
    return reports.silent_spells(events(spark, tables_dir), topic_records(spark, tables_dir), min_minutes)
