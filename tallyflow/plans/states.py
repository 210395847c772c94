"""Jobs that store the ingest tables and read KPIs back from the stored metric states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import ingest, reports, rollup
from tallyflow.plans.logs import classified_records, events
from tallyflow.schemas import INGESTED_EVENT_COLUMNS, STATE_KEY
from tallyflow.session import new_run_dir
from tallyflow.tables import stores
from tallyflow.tables.layout import month_of, months_between_bounds, read_table, write_partitions

KPI_VIEW = "metrics_aggregated_minutely"
STATES_VIEW = "metric_states"
RAW_VIEW = "raw_events"

EXAMPLE_RANGE = ("2025-10-31 22:00:00", "2025-11-01 02:00:00")


def register_views(spark: SparkSession, states: DataFrame, raw: DataFrame | None = None) -> None:
    """Register the stored states, the KPI view over them, and optionally the raw events, for SQL."""
    states.createOrReplaceTempView(STATES_VIEW)
    rollup.channel_view(rollup.finalize_states(states)).createOrReplaceTempView(KPI_VIEW)
    if raw is not None:
        raw.createOrReplaceTempView(RAW_VIEW)


def ingest_backlog(spark: SparkSession, tables_dir: str, tables: stores.IngestTables) -> dict:
    """Load both topic logs as a backlog, one batch per publish day, into the ingest tables.

    Each batch's counts are stored in the progress table and logged with the running totals.
    """
    now = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    counts = stores.write_batch(tables, classified_records(spark, tables_dir), stores.backlog_batch(), F.lit(now))
    stores.record_progress(spark, tables, counts["batches"], now)
    return counts


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the logs, then report records read, accepted and rejected per topic and in total from what was stored."""
    tables = stores.IngestTables(new_run_dir(spark, "ingest-progress"))
    ingest_backlog(spark, tables_dir, tables)
    return reports.stored_progress(stores.read_raw_events(spark, tables), stores.read_rejects(spark, tables))


def batch_ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog load of both logs into raw events, metric states and quarantine; returns the stored raw events.

    Running it again to the same destination replaces each batch's partitions.
    """
    tables = stores.IngestTables(new_run_dir(spark, "batch-ingest"))
    ingest_backlog(spark, tables_dir, tables)
    return stores.read_raw_events(spark, tables).select(*INGESTED_EVENT_COLUMNS)


def stored_states(spark: SparkSession, tables_dir: str) -> stores.IngestTables:
    """Write per-batch metric states of both logs (one batch per publish day) to a fresh folder."""
    tables = stores.IngestTables(new_run_dir(spark, "states"))
    stores.write_states(tables, events(spark, tables_dir), stores.backlog_batch())
    return tables


def channel_minute_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI view, registered over the stored per-minute metric states."""
    states = stores.current_states(spark, stored_states(spark, tables_dir))
    register_views(spark, states)
    return spark.table(KPI_VIEW)


def hourly_channel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per hour and channel from the stored per-minute states."""
    states = stores.current_states(spark, stored_states(spark, tables_dir))
    return rollup.window_kpis(states, F.date_trunc("hour", "time_window"), "hour_window")


def daily_channel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per UTC day and channel from the stored per-minute states."""
    states = stores.current_states(spark, stored_states(spark, tables_dir))
    return rollup.window_kpis(states, F.to_date("time_window"), "day")


def channel_kpis_for_range(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_RANGE[0],
                           end: str = EXAMPLE_RANGE[1]) -> DataFrame:
    """KPI rows of minutes in [start, end), reading only the monthly partitions the range touches."""
    if start >= end:
        raise ValueError("start must be before end")
    states = stores.current_states(spark, stored_states(spark, tables_dir))
    return kpis_for_range(states, start, end)


def kpis_for_range(states: DataFrame, start: str, end: str) -> DataFrame:
    in_range = states.where(months_between_bounds(start, end)).where(
        (F.col("time_window") >= F.lit(start).cast("timestamp")) & (F.col("time_window") < F.lit(end).cast("timestamp"))
    )
    return rollup.channel_view(rollup.finalize_states(in_range))


def sketched_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sketched states of both logs, one batch per publish day, and read them back."""
    folder = new_run_dir(spark, "sketched-states")
    states = rollup.build_sketches(events(spark, tables_dir), batch=stores.backlog_batch())
    write_partitions(states.withColumn("month", month_of("time_window")), folder, ("month", "batch_id"), STATE_KEY)
    return read_table(spark, folder)


def channel_minute_kpis_sketched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI view from merged sketch states: exact sums, estimated distinct counts."""
    return rollup.channel_view(rollup.finalize_sketches(sketched_states(spark, tables_dir)))


def approx_unique_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per minute, merged from per-batch states."""
    return rollup.estimated_distinct(
        sketched_states(spark, tables_dir), F.col("time_window"), "minute_window", "unique_users_state",
        "unique_users_count", by_channel=False,
    )


def approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day and channel, merged from per-minute states."""
    return rollup.estimated_distinct(
        sketched_states(spark, tables_dir), F.to_date("time_window"), "day", "unique_users_state",
        "unique_users_count", by_channel=True,
    )


def approx_unique_orders_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per hour and channel, merged from per-minute states."""
    return rollup.estimated_distinct(
        sketched_states(spark, tables_dir), F.date_trunc("hour", "time_window"), "hour_window",
        "unique_orders_state", "unique_orders_count", by_channel=True,
    )


def metric_state_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the per-batch states to one mergeable row per key; returns the compacted states finalized."""
    tables = stored_states(spark, tables_dir)
    return rollup.finalize_states(stores.compact_states(spark, tables).drop("month"))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become events, quarantined with their reason and read back."""
    folder = new_run_dir(spark, "quarantine")
    rejects = ingest.rejected(classified_records(spark, tables_dir))
    rejects.write.mode("errorifexists").partitionBy("reason").parquet(folder)
    return read_table(spark, folder).select(*ingest.REJECTED_COLUMNS)


def ingest_tables_and_views(spark: SparkSession, tables_dir: str) -> stores.IngestTables:
    """Load the logs and register raw events, states and the KPI view for SQL."""
    tables = stores.IngestTables(new_run_dir(spark, "ingest"))
    ingest_backlog(spark, tables_dir, tables)
    register_views(spark, stores.current_states(spark, tables), stores.read_raw_events(spark, tables))
    return tables
