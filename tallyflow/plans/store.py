"""Jobs over the stored raw event table: counts, deduplication, compaction, upserts and state rebuilds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import customers, ingest, rollup, store_events
from tallyflow.plans.logs import events as log_events
from tallyflow.schemas import RAW_EVENT, RAW_EVENT_COLUMNS, STATE_KEY
from tallyflow.session import new_run_dir, use_utc
from tallyflow.tables import erasure, stores
from tallyflow.tables.layout import month_of, months_between_bounds, read_table, write_partitions

EXAMPLE_BACKFILL = ("2025-10-20 00:00:00", "2025-10-22 00:00:00")
EXAMPLE_USERS = ("4242",)


def event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(RAW_EVENT).parquet(f"{tables_dir}/event_store.parquet")


def raw_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, every version and exact repeat included."""
    return event_store(spark, tables_dir).agg(F.count(F.lit(1)).alias("total_count"))


def raw_event_count_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events after keeping one row per event key."""
    return store_events.deduped_count(event_store(spark, tables_dir))


def raw_event_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and topic of any five stored rows (the first rows the scan yields)."""
    return event_store(spark, tables_dir).select("dimension_channel", "event_source").limit(5)


def dedupe_latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored version of each event; null-id rows kept as they are."""
    return stores.dedupe_latest(event_store(spark, tables_dir))


def duplicate_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event keys with more than one stored row, with their version history."""
    return store_events.duplicate_versions(event_store(spark, tables_dir))


def month_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and deduplicated rows per month of event time."""
    return store_events.month_counts(event_store(spark, tables_dir))


def event_id_restamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored with more than one event time."""
    return store_events.restamped_ids(event_store(spark, tables_dir))


def provisioned_store(spark: SparkSession, tables_dir: str) -> str:
    """Copy the event store into a month-partitioned table of its own; returns its folder."""
    path = new_run_dir(spark, "event-store")
    stores.provision_event_store(spark, event_store(spark, tables_dir), path)
    return path


def event_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the months holding duplicate versions so that each event keeps only its newest."""
    path = provisioned_store(spark, tables_dir)
    return stores.compact_event_store(spark, path).select(*RAW_EVENT_COLUMNS)


def new_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log events as raw rows stamped with this run's time."""
    return ingest.raw_rows(log_events(spark, tables_dir), F.current_timestamp())


def compacted_store(spark: SparkSession, tables_dir: str) -> str:
    """A month-partitioned copy of the store with every event at its newest version; returns its folder."""
    path = provisioned_store(spark, tables_dir)
    stores.compact_event_store(spark, path)
    return path


def event_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accepted log events into the stored table; the newest version of every event wins.

    Months holding duplicate versions are rewritten in the same pass as the
    months the new rows touch, so the merged table keeps one version of
    every event in every month.
    """
    path = provisioned_store(spark, tables_dir)
    merged = stores.upsert_event_store(spark, path, new_raw_rows(spark, tables_dir), compact=True)
    return merged.select(*RAW_EVENT_COLUMNS)


def _deduped_events(rows: DataFrame) -> DataFrame:
    return store_events.events_from_store(stores.dedupe_latest(rows))


def write_store_states(rows: DataFrame, path: str) -> None:
    """Per-minute states of stored rows, replacing the months present (a month holds one row per key)."""
    states = rollup.build_states(rows).withColumn("month", month_of("time_window"))
    write_partitions(states, path, ("month",), STATE_KEY)


def rebuild_states_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every per-minute state from the deduplicated store; returns the rebuilt states finalized."""
    target = new_run_dir(spark, "rebuilt-states")
    write_store_states(_deduped_events(event_store(spark, tables_dir)), target)
    return rollup.finalize_states(read_table(spark, target).drop("month"))


def backfill_range(spark: SparkSession, store_path: str, states_path: str, start: str, end: str) -> None:
    """Replace the states of minutes in [start, end) with states rebuilt from deduplicated stored events.

    Reads only the months the range overlaps, from both tables. Each such
    month is rewritten whole: its states outside the range are kept, its
    states inside are replaced, so running it again changes nothing.
    """
    months = months_between_bounds(start, end)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    store = read_table(spark, store_path).where(months)
    in_range = (F.col("event_time") >= s) & (F.col("event_time") < e)
    rebuilt = rollup.build_states(_deduped_events(store.where(in_range))).withColumn("month", month_of("time_window"))
    old = read_table(spark, states_path).where(months)
    kept = old.where((F.col("time_window") < s) | (F.col("time_window") >= e))
    write_partitions(kept.unionByName(rebuilt), states_path, ("month",), STATE_KEY)


def stored_with_states(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """A month-partitioned copy of the store and the states its rows give as stored (replays included)."""
    store_path = provisioned_store(spark, tables_dir)
    states_path = new_run_dir(spark, "store-states")
    rows = read_table(spark, store_path)
    write_store_states(store_events.events_from_store(rows), states_path)
    return store_path, states_path


def backfill_minute_range(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_BACKFILL[0],
                          end: str = EXAMPLE_BACKFILL[1]) -> DataFrame:
    """Repair the states of [start, end) from the deduplicated store; returns that range's KPI rows."""
    store_path, states_path = stored_with_states(spark, tables_dir)
    backfill_range(spark, store_path, states_path, start, end)
    states = read_table(spark, states_path).where(months_between_bounds(start, end))
    in_range = states.where(
        (F.col("time_window") >= F.lit(start).cast("timestamp")) & (F.col("time_window") < F.lit(end).cast("timestamp"))
    )
    return rollup.channel_view(rollup.finalize_states(in_range.drop("month")))


def month_bounds(month: int) -> tuple[str, str]:
    y, m = divmod(month, 100)
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"


def sweep_months(spark: SparkSession, store_path: str, states_path: str, done: set[int] | None = None) -> list[int]:
    """Backfill every month of the store, oldest first; months in ``done`` are skipped.

    Each month's replacement is idempotent, so a sweep stopped part way can
    be started again with or without the list of finished months.
    """
    months = stores.months_in(read_table(spark, store_path))
    finished = []
    for month in months:
        if done and month in done:
            continue
        backfill_range(spark, store_path, states_path, *month_bounds(month))
        finished.append(month)
    return finished


def monthly_backfill_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild each month's states from the deduplicated store, month by month; returns the states finalized."""
    store_path, states_path = stored_with_states(spark, tables_dir)
    sweep_months(spark, store_path, states_path)
    return rollup.finalize_states(read_table(spark, states_path).drop("month"))


def erase_user_events(spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = EXAMPLE_USERS) -> DataFrame:
    """Erase users from a copy of the store and its metric states; returns the whole event table afterwards."""
    store_path, states_path = stored_with_states(spark, tables_dir)
    erasure.erase_users(spark, store_path, states_path, user_ids)
    return read_table(spark, store_path).select(*RAW_EVENT_COLUMNS)


def user_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on a day and their return on later days, over stored and new events."""
    seen = ["user_id", "event_time"]
    return customers.retention(event_store(spark, tables_dir).select(*seen).unionByName(log_events(spark, tables_dir).select(*seen)))


def user_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user has ordered and returned, over stored and new events, each counted once."""
    return customers.lifetime_value(event_store(spark, tables_dir), log_events(spark, tables_dir))
