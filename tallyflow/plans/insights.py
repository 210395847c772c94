"""Anomaly flags, forecasts, ingest latency, table provisioning and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import insights
from tallyflow.plans import states as state_plans
from tallyflow.plans.logs import events, kpi_view_exact
from tallyflow.plans.store import event_store, write_store_states
from tallyflow.plans.streams import ingest_live
from tallyflow.operators.store_events import events_from_store
from tallyflow.session import new_run_dir
from tallyflow.tables.layout import read_table, table_exists
from tallyflow.tables.stores import provision_event_store

LATENCY_TARGET_SECONDS = 5.0
# Seconds over which the latency check publishes the logs.
LATENCY_REPLAY_SECONDS = 20.0

DEFAULT_AD_HOC_SQL = """
SELECT k.dimension_channel,
       count(*)                     AS minutes,
       sum(k.total_events_count)    AS events,
       round(sum(k.total_gmv_sum), 2) AS gmv,
       max(k.unique_users_count)    AS busiest_minute_users
FROM metrics_aggregated_minutely k
GROUP BY k.dimension_channel
ORDER BY events DESC
"""


def kpi_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and channels whose events, GMV or refund rate depart from the channel's usual values."""
    return insights.anomaly_flags(kpi_view_exact(spark, tables_dir))


def event_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and GMV per channel for the next six hours, from the hourly history."""
    return insights.seasonal_forecast(insights.hourly_series(events(spark, tables_dir)))


def ingest_latency_check(spark: SparkSession, tables_dir: str, replay_seconds: float = LATENCY_REPLAY_SECONDS) -> DataFrame:
    """Per ingest batch: seconds from its first record being published to its states being stored and queryable.

    The logs are published anew over ``replay_seconds`` while they are ingested.
    """
    tables, published = ingest_live(spark, tables_dir, new_run_dir(spark, "latency"), replay_seconds)
    times = spark.createDataFrame([*published.items()], "file string, published double")
    files = read_table(spark, tables.progress).select("*", F.explode("input_files").alias("_path"))
    files = files.withColumn("file", F.element_at(F.split("_path", "/"), -1)).join(F.broadcast(times), "file")
    progress = files.groupBy("batch_id", "accepted", "rejected", "written_at").agg(F.min("published").alias("published"))
    seconds = F.unix_micros("written_at") / F.lit(1_000_000.0) - F.col("published")
    return progress.select(
        "batch_id",
        (F.col("accepted") + F.col("rejected")).alias("records"),
        seconds.alias("seconds_to_queryable"),
        F.lit(LATENCY_TARGET_SECONDS).alias("target_seconds"),
        (seconds < LATENCY_TARGET_SECONDS).alias("within_target"),
    )


def provision_tables_and_views(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Create the raw event table and the metric state table (split by month, sorted by key) and the KPI view.

    Tables that ``folder`` already has are kept as they are; without a folder, a new one is made. Returns one row
    per table or view: its name, kind, folder, partition columns and row count.
    """
    folder = folder or new_run_dir(spark, "provisioned")
    store_path, states_path = f"{folder}/{state_plans.RAW_VIEW}", f"{folder}/{state_plans.STATES_VIEW}"
    if not table_exists(spark, store_path):
        provision_event_store(spark, event_store(spark, tables_dir), store_path)
    if not table_exists(spark, states_path):
        write_store_states(events_from_store(read_table(spark, store_path)), states_path)
    raw, states = read_table(spark, store_path), read_table(spark, states_path)
    state_plans.register_views(spark, states.drop("month"), raw)
    listing = [
        (state_plans.RAW_VIEW, "table", store_path, "month", raw.count()),
        (state_plans.STATES_VIEW, "table", states_path, "month", states.count()),
        (state_plans.KPI_VIEW, "view", None, None, spark.table(state_plans.KPI_VIEW).count()),
    ]
    return spark.createDataFrame(listing, "name string, kind string, location string, partitioned_by string, rows bigint")


def ad_hoc_event_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Run SQL over ``raw_events``, ``metric_states`` and ``metrics_aggregated_minutely`` built from the store."""
    provision_tables_and_views(spark, tables_dir)
    return spark.sql(sql)
