"""Streaming jobs over both topics, run to completion over a replay of the logs.

Each job replays the topic logs into Parquet files that each hold a range
of publish time, and reads them as one stream of several micro-batches, with
its progress in a checkpoint folder of its own. No result depends on the
order in which the batches arrive.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.plans.logs import topic_records
from tallyflow.plans.states import EXAMPLE_RANGE
from tallyflow.plans.store import compacted_store
from tallyflow.schemas import INGESTED_EVENT_COLUMNS, RAW_EVENT_COLUMNS
from tallyflow.session import new_run_dir
from tallyflow.sources.topics import TOPICS, land_in_publish_order, read_topic_stream
from tallyflow.streaming import ingest as stream_ingest
from tallyflow.streaming import live
from tallyflow.streaming.unpaid import ALERT, unpaid_orders
from tallyflow.tables import stores
from tallyflow.tables.layout import data_files, move_files, read_table

REPLAY_FILES = 8
FILES_PER_BATCH = 2
# A task reads a landed file as a whole, so larger slices are landed as several files.
RECORDS_PER_FILE = 50_000
# Slices of a replay that publishes the logs bit by bit while they are ingested, and the most that a batch takes.
LIVE_SLICES, LIVE_SLICES_PER_BATCH = 40, 10
RESUME_COLUMNS = ["topic", "partition", "offset", "event_id", "event_time", "event_type", "dimension_channel",
                  "order_id", "user_id"]

# State in RocksDB; a batch saves the changes it made, not the files of the whole state, and a join keeps one store a partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def with_rocksdb_state(spark: SparkSession, start):
    """Start a stateful query whose state (open windows, seen keys) lives in RocksDB on local disk, not the JVM heap.

    The session's settings are changed only while the query starts, which keeps them.
    """
    previous = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def replayed_stream(spark: SparkSession, tables_dir: str, run: str, slices: int = REPLAY_FILES,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Both logs replayed into ``run/landing`` as ``slices`` ranges of publish time and read back as one stream.

    A slice is one file, or as many as keep each near ``RECORDS_PER_FILE``. A batch takes ``files_per_batch`` slices.
    """
    files = land_slices(spark, tables_dir, f"{run}/landing", slices)
    return read_topic_stream(spark, f"{run}/landing", "*.parquet", files_per_batch * files)


def land_slices(spark: SparkSession, tables_dir: str, folder: str, slices: int) -> int:
    """Write both logs to a folder as ``slices`` ranges of publish time; returns the number of files a slice has."""
    records = topic_records(spark, tables_dir)
    files = max(1, -(-records.count() // (slices * RECORDS_PER_FILE)))
    land_in_publish_order(records, folder, slices * files)
    return files


def ingest_live(spark: SparkSession, tables_dir: str, run: str, seconds: float) -> tuple[stores.IngestTables, dict[str, float]]:
    """Ingest both logs while they are published at an even rate over ``seconds``.

    As on a live topic, a batch takes what was published while the one before was ingested. The rate follows
    the size of the logs, and so do the batches if the ingest can't keep up. Returns the
    tables, and for each landed file the time at which it was published.
    """
    tables, waiting, landing = stores.IngestTables(f"{run}/tables"), f"{run}/waiting", f"{run}/landing"
    most = LIVE_SLICES_PER_BATCH * land_slices(spark, tables_dir, waiting, LIVE_SLICES)
    names, began = data_files(spark, waiting), time.time()
    published = {name: began + seconds * i / len(names) for i, name in enumerate(names)}
    while names:
        time.sleep(max(0.0, published[names[0]] - time.time()))
        due = [name for name in names[:most] if published[name] <= time.time()]
        move_files(spark, due, waiting, landing)
        names = names[len(due):]
        stream = read_topic_stream(spark, landing, "*.parquet", most)
        stream_ingest.start_ingest(stream, tables, f"{run}/checkpoint", record_input_files=True).awaitTermination()
    return tables, published


def run_ingest(spark: SparkSession, tables_dir: str, run: str, stop_hook=None) -> stores.IngestTables:
    """Ingest a replay of both logs to completion."""
    tables = stores.IngestTables(f"{run}/tables")
    stream = replayed_stream(spark, tables_dir, run)
    q = stream_ingest.start_ingest(stream, tables, f"{run}/checkpoint",
                                   stop_hook=stop_hook, record_input_files=True)
    q.awaitTermination()
    return tables


def stream_ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both topics as a stream; returns the stored raw event table."""
    tables = run_ingest(spark, tables_dir, new_run_dir(spark, "stream-ingest"))
    return stores.read_raw_events(spark, tables).select(*INGESTED_EVENT_COLUMNS)


def repair_live_metrics(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_RANGE[0], end: str = EXAMPLE_RANGE[1]) -> DataFrame:
    """Ingest both topics, take redelivered events of [start, end) out of events and metrics; returns the KPI view."""
    tables = run_ingest(spark, tables_dir, new_run_dir(spark, "live-repair"))
    stores.repair_range(spark, tables, start, end)
    return rollup.channel_view(rollup.finalize_states(stores.current_states(spark, tables)))


def stream_resume_after_stop(spark: SparkSession, tables_dir: str, stop_batch: int = 1,
                             stop_step: str = "raw_events") -> DataFrame:
    """Stop the ingest part way (after one write of a batch), restart from its checkpoint, return raw events."""
    run = new_run_dir(spark, "stream-resume")

    def stop(batch_id: int, step: str) -> None:
        if batch_id == stop_batch and step == stop_step:
            raise stream_ingest.StopRequested(f"stopped after {step} of batch {batch_id}")

    tables = stores.IngestTables(f"{run}/tables")
    stream = replayed_stream(spark, tables_dir, run)
    first = stream_ingest.start_ingest(stream, tables, f"{run}/checkpoint", stop_hook=stop, record_input_files=True)
    try:
        first.awaitTermination()
    except StreamingQueryException as error:
        if stream_ingest.StopRequested.__name__ not in str(error):
            raise
    stream_ingest.start_ingest(stream, tables, f"{run}/checkpoint", record_input_files=True).awaitTermination()
    return stores.read_raw_events(spark, tables).select(*RESUME_COLUMNS)


def idempotent_batch_retry(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Run the ingest, then process one of its batches again with the same id; returns the raw events."""
    run = new_run_dir(spark, "stream-retry")
    tables = run_ingest(spark, tables_dir, run)
    retry = stream_ingest.ingest_batch(tables, record_input_files=True)
    retry(stream_ingest.batch_input(spark, tables, batch_id), batch_id)
    return stores.read_raw_events(spark, tables).select(*RESUME_COLUMNS)


def stream_minute_kpis_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live one-minute KPI windows per channel; returns the last emitted value of every window."""
    run = new_run_dir(spark, "stream-kpis")
    events = live.accepted_stream(replayed_stream(spark, tables_dir, run))
    query = with_rocksdb_state(spark, lambda: live.start(
        live.minute_channel_totals(events), live.record_updates(f"{run}/updates"), f"{run}/checkpoint"))
    query.awaitTermination()
    latest = live.latest_updates(spark, f"{run}/updates", ["time_window", "dimension_channel"])
    return live.finish_minute_kpis(latest)


def stream_late_event_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and channels that received events at least a minute after they ended."""
    run = new_run_dir(spark, "stream-late")
    events = live.accepted_stream(replayed_stream(spark, tables_dir, run))
    query = with_rocksdb_state(spark, lambda: live.start(
        live.late_revisions(events), live.record_updates(f"{run}/updates"), f"{run}/checkpoint"))
    query.awaitTermination()
    latest = live.latest_updates(spark, f"{run}/updates", ["time_window", "dimension_channel"])
    return latest.where(F.col("late_events") > 0)


def stream_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rejected-record counts per topic and reason, with the rejects quarantined as they arrive."""
    run = new_run_dir(spark, "stream-rejects")
    stream = replayed_stream(spark, tables_dir, run)
    from tallyflow.operators import ingest

    quarantine = (
        ingest.rejected(ingest.classify(stream)).writeStream.format("parquet")
        .option("path", f"{run}/quarantine").option("checkpointLocation", f"{run}/checkpoint-quarantine")
        .trigger(availableNow=True).start()
    )
    counts = with_rocksdb_state(spark, lambda: live.start(
        live.reject_counts(stream), live.record_updates(f"{run}/updates"), f"{run}/checkpoint"))
    quarantine.awaitTermination()
    counts.awaitTermination()
    return live.latest_updates(spark, f"{run}/updates", ["topic", "reason"])


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events deduplicated by (event_id, event_time) across all batches of the stream."""
    run = new_run_dir(spark, "stream-dedupe")
    events = live.accepted_stream(replayed_stream(spark, tables_dir, run))
    writer = (
        live.deduped_events(events).writeStream.format("parquet").outputMode("append")
        .option("path", f"{run}/deduped").option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
    )
    with_rocksdb_state(spark, writer.start).awaitTermination()
    return read_table(spark, f"{run}/deduped").select(*live.DEDUPED_COLUMNS)


def stream_event_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each micro-batch of accepted events into the stored event table; returns the table."""
    run = new_run_dir(spark, "stream-upsert")
    store_path = compacted_store(spark, tables_dir)
    stream = replayed_stream(spark, tables_dir, run)
    live.start(stream, live.upsert_store_batch(store_path, f"{run}/clock"), f"{run}/checkpoint",
               output_mode="append").awaitTermination()
    return stores.read_event_store(spark, store_path).select(*RAW_EVENT_COLUMNS)


def stream_unpaid_order_alerts(spark: SparkSession, tables_dir: str, wait_minutes: int = 15, slices: int = REPLAY_FILES) -> DataFrame:
    """Alerts for orders without a successful payment ``wait_minutes`` after they came in, each written once."""
    run = new_run_dir(spark, "stream-unpaid")
    replayed = replayed_stream(spark, tables_dir, run, slices)
    alerts = unpaid_orders([replayed.where(F.col("topic") == topic) for topic in TOPICS], timedelta(minutes=wait_minutes))
    writer = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{run}/alerts").option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
    )
    with_rocksdb_state(spark, writer.start).awaitTermination()
    return spark.read.schema(ALERT).parquet(f"{run}/alerts")


def stream_unique_users_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-minute distinct-user estimates from sketch states appended per batch."""
    run = new_run_dir(spark, "stream-sketch")
    stream = replayed_stream(spark, tables_dir, run)
    live.start(stream, live.sketch_batch(f"{run}/sketches"), f"{run}/checkpoint", output_mode="append").awaitTermination()
    return live.minute_user_estimates(spark, f"{run}/sketches")


def incremental_kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored KPI table revised after each batch for the minutes it touched; returns the table."""
    run = new_run_dir(spark, "kpi-refresh")
    tables = stores.IngestTables(f"{run}/tables")
    stream = replayed_stream(spark, tables_dir, run)
    kpi_path = f"{run}/kpis"
    live.start(stream, live.refresh_kpis_batch(tables, kpi_path), f"{run}/checkpoint", output_mode="append").awaitTermination()
    return read_table(spark, kpi_path).drop("hour").select("time_window", "dimension_channel", *rollup.KPI_VIEW_ORDER)
