"""The stored tables of the pipeline and the jobs that maintain them.

* raw events (``raw_events``): accepted events per ingest batch, partitioned
  by ``month`` of event time and ``batch_id``;
* metric states (``metric_states``): partial per-minute states per batch,
  partitioned the same way;
* both tables' folded months (``raw_events_compacted``, ``metric_states_compacted``): months that compaction has
  rewritten and time ranges that a repair has, each with the batches that it holds. Readers take them and the rest of
  all batches;
* rejects (``rejects``): quarantined records with their reason, partitioned by
  ``batch_id``;
* the event store: raw event rows partitioned by ``month`` only, rewritten
  month by month by compaction, upserts and backfills.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.operators.ingest import classify
from tallyflow.operators.store_events import EVENT_KEY, newest_copies
from tallyflow.schemas import RAW_EVENT_COLUMNS, STATE_KEY
from tallyflow.tables.layout import add_rows, cut_lineage, month_of, months_between_bounds, read_table, table_exists, write_partitions

log = logging.getLogger(__name__)

# Columns of classified records that the ingest writes read.
BATCH_COLUMNS = [
    "topic", "partition", "offset", "publish_time", "reason", "raw_value", "event_id", "event_time", "event_type",
    "dimension_channel", "order_id", "user_id", "amount", "gmv", "refund_amount", "payload_json",
]


# Runs of batch ids, from first to last, that a folded month holds: of all its rows, or of those from start to before
# end, in microseconds.
FOLDED = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
Run = tuple[int, int, int | None, int | None]


@dataclass(frozen=True)
class IngestTables:
    """Folders of one ingest destination."""

    root: str

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw_events"

    @property
    def metric_states(self) -> str:
        return f"{self.root}/metric_states"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def compacted_events(self) -> str:
        return f"{self.root}/raw_events_compacted"

    @property
    def compacted_states(self) -> str:
        return f"{self.root}/metric_states_compacted"


def raw_event_rows(events: DataFrame, ingest_time: Column, *more: Column) -> DataFrame:
    """Accepted events as rows of the stored event table, with ``more`` columns after them."""
    return events.select(
        "topic", "partition", "offset", "publish_time", F.col("topic").alias("event_source"), "event_id", "event_time", "event_type",
        "dimension_channel", "order_id", "user_id", "amount", "gmv", "refund_amount", "payload_json",
        ingest_time.cast("timestamp").alias("ingest_time"), F.lit(0).cast("tinyint").alias("is_deleted"), month_of("event_time").alias("month"), *more,
    )


def write_batch(
    tables: IngestTables,
    classified: DataFrame,
    batch_id: Column | int,
    ingest_time: Column,
    after_step: Callable[[str], None] | None = None,
) -> dict:
    """Write one batch of classified records to the three tables; returns the batch's counts.

    Each table's partitions for this batch are replaced, so running the same
    batch again (same ``batch_id``, same records) changes nothing. The
    classified records are persisted while they feed the three writes.
    ``after_step`` is called with ``"raw_events"``, ``"metric_states"`` and
    ``"rejects"`` after each write (a hook for stopping a run part way).

    ``batch_id`` is a number for one micro-batch, or a column that splits a
    backlog into several batches in one run.
    """
    single = None if isinstance(batch_id, Column) else int(batch_id)
    batch_id = F.lit(single) if single is not None else batch_id
    after_step = after_step or (lambda step: None)
    spark = classified.sparkSession
    # Only what the three writes read is kept: the body is cached once, as text.
    classified = classified.select(*BATCH_COLUMNS, batch_id.cast("long").alias("_batch")).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    batch_id = F.col("_batch")
    try:
        events = classified.where(F.col("reason").isNull())
        # Both counts are observed while the raw-event write scans every classified row.
        outcome = Observation("outcome")
        observed = classified.observe(
            outcome,
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        raw = raw_event_rows(observed.where(F.col("reason").isNull()), ingest_time, batch_id.cast("long").alias("batch_id"))
        write_partitions(raw, tables.raw_events, ("month", "batch_id"), ("topic", "partition", "offset"))
        after_step("raw_events")
        seen = observed_row(outcome, classified.agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ))
        state_rows = write_states(tables, events, batch_id) if seen["accepted"] else 0
        after_step("metric_states")
        rejects = classified.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "publish_time", "reason", "raw_value", batch_id.cast("long").alias("batch_id")
        )
        write_partitions(rejects, tables.rejects, ("batch_id",), ("topic", "partition", "offset"))
        after_step("rejects")
        if single is not None:
            per_batch = [{"batch_id": single, "accepted": seen["accepted"], "rejected": seen["rejected"]}]
        else:
            per_batch = classified.groupBy(batch_id.cast("long").alias("batch_id")).agg(
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            ).collect()
    finally:
        classified.unpersist()
    states_by_batch = {per_batch[0]["batch_id"]: state_rows} if len(per_batch) == 1 else state_rows_by_batch(
        spark, tables, [b["batch_id"] for b in per_batch]
    )
    batches = [
        {"batch_id": b["batch_id"], "accepted": b["accepted"], "rejected": b["rejected"],
         "state_rows": states_by_batch.get(b["batch_id"], 0)}
        for b in sorted(per_batch, key=lambda b: b["batch_id"])
    ]
    return {
        "accepted": sum(b["accepted"] for b in batches),
        "rejected": sum(b["rejected"] for b in batches),
        "state_rows": state_rows,
        "batches": batches,
    }


def observed_row(observation: Observation, fallback: DataFrame) -> dict:
    """The metrics an observation collected, or the fallback aggregate when no task reported any."""
    try:
        return observation.get
    except Exception:  # an empty input can finish without reporting metrics
        return fallback.first().asDict()


def state_rows_by_batch(spark: SparkSession, tables: IngestTables, batch_ids: list[int]) -> dict[int, int]:
    """State keys stored per batch, read from the batch partitions only."""
    stored = read_table(spark, tables.metric_states).where(F.col("batch_id").isin(batch_ids))
    rows = stored.where(F.col("kind") == rollup.TOTALS).groupBy("batch_id").count()
    return {r["batch_id"]: r["count"] for r in rows.collect()}


def progress_totals(spark: SparkSession, tables: IngestTables) -> dict:
    """Accepted and rejected records over all recorded batches (read once when an ingest starts)."""
    if not table_exists(spark, tables.progress):
        return {"accepted": 0, "rejected": 0}
    row = read_table(spark, tables.progress).agg(
        F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"),
    ).first()
    return {"accepted": row["accepted"], "rejected": row["rejected"]}


def batch_progress(spark: SparkSession, tables: IngestTables, batch_id: int):
    """The recorded progress row of one batch, read from its own partition folder, or None."""
    folder = f"{tables.progress}/batch_id={batch_id}"
    return read_table(spark, folder).first() if table_exists(spark, folder) else None


def record_progress(spark: SparkSession, tables: IngestTables, batches: list[dict], ingest_time,
                    input_files: list[str] | None = None, totals: dict | None = None) -> dict:
    """Store one progress row per batch with running totals, log it, and return the new totals.

    ``totals`` are the running totals before these batches; when not given
    they are read from the progress table. A batch recorded again (a retry)
    replaces its row and is not added twice.
    """
    if totals is None:
        totals = progress_totals(spark, tables)
    if len(batches) == 1:
        known = [batch_progress(spark, tables, batches[0]["batch_id"])]
    elif table_exists(spark, tables.progress):
        known = read_table(spark, tables.progress).where(F.col("batch_id").isin([b["batch_id"] for b in batches])).collect()
    else:
        known = []
    for before in filter(None, known):
        totals = {"accepted": totals["accepted"] - before["accepted"], "rejected": totals["rejected"] - before["rejected"]}
    rows = []
    for b in batches:
        totals = {"accepted": totals["accepted"] + b["accepted"], "rejected": totals["rejected"] + b["rejected"]}
        rows.append((b["batch_id"], ingest_time, b["accepted"], b["rejected"], b["state_rows"], input_files or [],
                     totals["accepted"], totals["rejected"]))
        log.info("batch %s: %s accepted, %s rejected, %s state rows; totals %s accepted, %s rejected",
                 b["batch_id"], b["accepted"], b["rejected"], b["state_rows"], totals["accepted"], totals["rejected"])
    progress = spark.createDataFrame(
        rows, "batch_id bigint, ingest_time timestamp, accepted bigint, rejected bigint, state_rows bigint, "
              "input_files array<string>, accepted_total bigint, rejected_total bigint"
    ).withColumn("written_at", F.current_timestamp())
    write_partitions(progress, tables.progress, ("batch_id",))
    return totals


def read_raw_events(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The stored event table: every event that the ingest stored, without the copies that repairs removed."""
    return _current(spark, tables.raw_events, tables.compacted_events)


def read_rejects(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return read_table(spark, tables.rejects)


def dedupe_latest(raw: DataFrame) -> DataFrame:
    """The newest version (greatest ``ingest_time``) of each non-null (event_id, event_time).

    Rows with a null event_id are kept as they are and never shuffled by the
    window. Ties on ``ingest_time`` keep the greatest payload text, so reruns
    pick the same row. ``row_number() == 1`` is planned with a group limit
    that drops superseded versions before the shuffle.
    """
    return newest_copies(raw, [F.col("ingest_time"), F.col("payload_json"), F.col("event_source")])


def provision_event_store(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Store raw event rows partitioned by month of event time, sorted by key within a month."""
    write_partitions(rows.select(*RAW_EVENT_COLUMNS, month_of("event_time").alias("month")), path, ("month",), EVENT_KEY)
    return read_table(spark, path)


def months_with_duplicates(store: DataFrame) -> list[int]:
    """Months holding at least one non-null event key stored more than once.

    The result is a list of calendar months, so its size is bounded by the
    table's time span whatever the data volume.
    """
    dupes = (
        store.where(F.col("event_id").isNotNull())
        .groupBy("month", *EVENT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    return months_in(dupes)


def months_in(df: DataFrame) -> list[int]:
    """Distinct values of the ``month`` column (a short, calendar-bounded list)."""
    return sorted(r["month"] for r in df.select("month").distinct().collect())


def compact_event_store(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite each month that holds duplicate versions so every event keeps only its newest.

    Months without duplicates are not rewritten. Each rewritten month is
    committed as a whole. Running it again finds no duplicates and writes nothing.
    """
    store = read_table(spark, path)
    dirty = months_with_duplicates(store)
    if dirty:
        write_partitions(dedupe_latest(store.where(F.col("month").isin(dirty))), path, ("month",), EVENT_KEY)
    return read_table(spark, path)


def upsert_event_store(spark: SparkSession, path: str, new_rows: DataFrame, compact: bool = False) -> DataFrame:
    """Merge new raw rows into the store: per touched month, the newest version of each event wins.

    Only the months the new rows touch are read and rewritten; rows with a
    null event_id are appended to their month as they are. With ``compact``,
    months holding duplicate versions are rewritten in the same pass, so the
    whole table ends with one version per event (this scans the table's keys).
    """
    new_rows = new_rows.select(*RAW_EVENT_COLUMNS, month_of("event_time").alias("month"))
    new_rows = cut_lineage(new_rows)
    touched = months_in(new_rows)
    if compact:
        touched = sorted(set(touched) | set(months_with_duplicates(read_table(spark, path))))
    store = read_table(spark, path).where(F.col("month").isin(touched))
    write_partitions(dedupe_latest(store.unionByName(new_rows)), path, ("month",), EVENT_KEY)
    return read_table(spark, path)


def add_event_versions(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Add new raw rows to the store next to the versions that it has.

    Only the new rows are written, whatever the table's size. :func:`read_event_store` picks the newest version of
    each event, and :func:`compact_event_store` removes the others when it is due.
    """
    add_rows(new_rows.select(*RAW_EVENT_COLUMNS, month_of("event_time").alias("month")), path)


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The store with the newest version of every event; rows without an event id are all kept."""
    return dedupe_latest(read_table(spark, path))


def backlog_batch(publish_time: str = "publish_time") -> Column:
    """Batch id of a record in a backlog run: its publish date as ``yyyyMMdd``.

    A backlog is loaded as one batch per publish day, the same slices on every
    run, so a rerun replaces exactly what the earlier run wrote.
    """
    return F.date_format(F.col(publish_time), "yyyyMMdd").cast("long")


def write_states(tables: IngestTables, events: DataFrame, batch_id: Column) -> int:
    """Partial states per batch (each batch's partitions replaced); returns the number of state keys written."""
    states = rollup.build_states(events, batch=batch_id.cast("long")).withColumn("month", month_of("time_window"))
    observed = Observation("state_rows")
    keys = F.count_if(F.col("kind") == rollup.TOTALS).alias("rows")
    rows = states.observe(observed, keys)
    write_partitions(rows, tables.metric_states, ("month", "batch_id"), STATE_KEY)
    return int(observed_row(observed, states.agg(keys))["rows"])


def _without_marks(spark: SparkSession, path: str) -> tuple[DataFrame | None, dict[int, list[Run]]]:
    """A table's folded months, and for each the runs of batches that it holds."""
    if not table_exists(spark, path):
        return None, {}
    table = read_table(spark, path)
    marks = table.where(F.col("folded").isNotNull()).select("month", "folded").collect()
    return table.where(F.col("folded").isNull()).drop("folded"), {r["month"]: [(*run, None, None)[:4] for run in r["folded"]] for r in marks}


def _between(rows: DataFrame, start: int, end: int) -> Column:
    """Filter for events, or states of minutes, from ``start`` to before ``end``, in microseconds."""
    at = F.col("event_time" if "event_time" in rows.columns else "time_window")
    return (at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(end)))


def _in_runs(batches: DataFrame, folded: dict[int, list[Run]]) -> Column:
    """Filter for the rows of batches that the folded months hold."""
    held = F.lit(False)
    for month, runs in folded.items():
        for first, last, start, end in runs:
            run = (F.col("month") == month) & F.col("batch_id").between(first, last)
            held = held | (run if start is None else run & _between(batches, start, end))
    return held


def _current(spark: SparkSession, batches_path: str, folded_path: str) -> DataFrame:
    """The folded months plus what they don't hold of the batches, whatever their ids, such as an older day of a backlog."""
    table, folded = _without_marks(spark, folded_path)
    batches = read_table(spark, batches_path)
    if table is None:
        return batches
    return table.unionByName(batches.where(~_in_runs(batches, folded)).drop("batch_id"), allowMissingColumns=True)


def _finished_batches(spark: SparkSession, tables: IngestTables) -> list[Run]:
    """Ids of the batches that are stored in all tables, as runs of consecutive ids.

    A batch that is still being written is not among them, so folding never takes its events without its states.
    """
    recorded = table_exists(spark, tables.progress)
    ids = read_table(spark, tables.progress if recorded else tables.metric_states).select("batch_id").distinct()
    run = F.col("batch_id") - F.row_number().over(Window.orderBy("batch_id"))  # the same within a run; one row a batch
    runs = ids.withColumn("run", run).groupBy("run").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    return [(r["first"], r["last"], None, None) for r in runs.orderBy("first").collect()]


def _fold(rows: DataFrame, folded: dict[int, list[Run]], path: str, sort_by: list[str]) -> None:
    """Replace the folded months by ``rows`` and note in each which batches it holds, in one switch."""
    marks = rows.sparkSession.createDataFrame([*folded.items()], f"month int, folded {FOLDED}")
    write_partitions(rows.unionByName(marks, allowMissingColumns=True), path, ("month",), sort_by)


def _fold_range(rows: DataFrame, months: Sequence[int], finished: list[Run], start: int, end: int, path: str, sort_by: list[str]) -> None:
    """Replace what these months have from ``start`` to before ``end`` by ``rows``, in one switch.

    Only rows that were folded before are written again with them. All others stay in their batches.
    """
    table, folded = _without_marks(rows.sparkSession, path)
    if table is not None:
        rows = table.where(F.col("month").isin(list(months)) & ~_between(table, start, end)).unionByName(rows, allowMissingColumns=True)
    held = [(first, last, start, end) for first, last, *_ in finished]
    others = {m: [run for run in folded.get(m, []) if run[2] is None or run[2] < start or run[3] > end] for m in months}
    _fold(rows, {m: runs + held for m, runs in others.items()}, path, sort_by)


def current_states(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The metric states readers should use: folded months plus the batches that they don't hold."""
    return _current(spark, tables.metric_states, tables.compacted_states)


def compact_states(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Fold the states of months with new batches into one still-mergeable state per key; returns the current states.

    A month and the list of batches it holds are switched together, so a batch that arrives meanwhile is still
    read. Months without new batches are left alone. The results of every query stay the same.
    """
    finished = _finished_batches(spark, tables)
    _, folded = _without_marks(spark, tables.compacted_states)
    batches = read_table(spark, tables.metric_states)
    done = _in_runs(batches, dict.fromkeys(months_in(batches), finished))
    months = months_in(batches.where(done & ~_in_runs(batches, folded)))
    if months:
        states = _finished_rows(spark, tables.metric_states, tables.compacted_states, months, finished)
        _fold(rollup.merge_states(states, ["month", *STATE_KEY]), dict.fromkeys(months, finished), tables.compacted_states, STATE_KEY)
    return current_states(spark, tables)


def _finished_rows(spark: SparkSession, batches_path: str, folded_path: str, months: Sequence[int], finished: list[Run]) -> DataFrame:
    """The current rows of some months without those of unfinished batches."""
    table, folded = _without_marks(spark, folded_path)
    batches = read_table(spark, batches_path)
    batches = batches.where(_in_runs(batches, dict.fromkeys(months, finished)) & ~_in_runs(batches, folded)).drop("batch_id")
    return batches if table is None else table.where(F.col("month").isin(list(months))).unionByName(batches, allowMissingColumns=True)


def repair_range(spark: SparkSession, tables: IngestTables, start: str, end: str) -> None:
    """Take redelivered events of [start, end) out of the stored events and the live metrics.

    Of each event, the copy published last stays. The range's metric states are replaced by states of what is left.
    In both tables the range is written anew and switched when it is complete, so a repair costs as much as its range
    has, however much is stored around it. Batches that arrive later are added as ever. Repairing again changes nothing.
    """
    finished = _finished_batches(spark, tables)
    months = months_in(read_raw_events(spark, tables).where(months_between_bounds(start, end)))
    if not months:
        return
    bounds = spark.range(1).select(*[F.unix_micros(F.lit(t).cast("timestamp")).alias(n) for n, t in (("start", start), ("end", end))]).first()

    def stored() -> DataFrame:
        events = _finished_rows(spark, tables.raw_events, tables.compacted_events, months, finished)
        return events.where(_between(events, *bounds))

    newest = newest_copies(stored(), [F.col(c) for c in ("publish_time", "topic", "partition", "offset")])
    _fold_range(newest, months, finished, *bounds, tables.compacted_events, ["topic", "partition", "offset"])
    states = rollup.build_states(stored()).withColumn("month", month_of("time_window"))
    _fold_range(states, months, finished, *bounds, tables.compacted_states, STATE_KEY)


def rebuild_states(
    spark: SparkSession, tables: IngestTables, months: Sequence[int], finished: list[Run], select: Callable[[DataFrame, str, bool], DataFrame],
) -> None:
    """Replace the states of some minutes by states of the stored events.

    ``select(rows, time column, inside)`` gives the rows in these minutes, or the others.
    """
    states = _finished_rows(spark, tables.metric_states, tables.compacted_states, months, finished)
    stored = _finished_rows(spark, tables.raw_events, tables.compacted_events, months, finished)
    fresh = rollup.build_states(select(stored, "event_time", True)).withColumn("month", month_of("time_window"))
    kept = rollup.merge_states(select(states, "time_window", False), ["month", *STATE_KEY])
    _fold(kept.unionByName(fresh), dict.fromkeys(months, finished), tables.compacted_states, STATE_KEY)


def restore_events(spark: SparkSession, tables: IngestTables, records: DataFrame) -> None:
    """Add what the live tables have lost of ``records``, topic records that were read before.

    Events that the stored table lacks by topic, partition and offset are added to their month, whose other rows stay
    where they are. Then the
    minutes of the lost and of all other events read get new states from the stored events, as states can't tell which events
    they hold. Where nothing is missing, this gives the states they had. Late events go to their own minute, however
    old. Running it again changes nothing.
    """
    place = ["topic", "partition", "offset"]
    finished = _finished_batches(spark, tables)
    read = cut_lineage(raw_event_rows(classify(records).where(F.col("reason").isNull()), F.current_timestamp()))
    months = months_in(read)
    if not months:
        return
    known = read_raw_events(spark, tables).where(F.col("month").isin(months)).select(*place)
    lost = cut_lineage(read.join(known, place, "left_anti"))
    if not lost.isEmpty():
        add_rows(lost.withColumn("folded", F.lit(None).cast(FOLDED)), tables.compacted_events)
    minutes = cut_lineage(read.select(rollup.minute().alias("_minute")).distinct())
    at = lambda column: F.date_trunc("minute", F.col(column)) == F.col("_minute")
    rebuild_states(spark, tables, months, finished, lambda rows, column, inside: rows.join(minutes, at(column), "left_semi" if inside else "left_anti"))
