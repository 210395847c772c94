"""The ingest stream: both topics -> raw events, metric states, quarantine and progress.

Each micro-batch is classified once (persisted), then written to the three
tables with per-batch partition overwrite. The batch's processing time is
recorded in the progress table once all are written, and reused if the batch is
processed again. A batch that failed before that is written anew with a new time. There is no watermark: an
event of any age updates its own minute, and no state outlives a batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators import ingest
from tallyflow.tables import stores
from tallyflow.schemas import TOPIC_RECORD

class StopRequested(RuntimeError):
    """Raised by a stop hook to end a stream part way, as a crash would."""


def batch_clock(spark: SparkSession, tables: stores.IngestTables, batch_id: int) -> dt.datetime:
    """The ingest time of a batch: now, or as recorded if the batch was completed before."""
    done = stores.batch_progress(spark, tables, batch_id)
    if done is not None:
        return done["ingest_time"]
    return dt.datetime.now(dt.timezone.utc)


def input_files(records: DataFrame) -> list[str]:
    """Files a file-fed micro-batch read (at most ``maxFilesPerTrigger``); empty for other sources."""
    files = records.inputFiles()
    if not files:
        files = [r[0] for r in records.select(F.input_file_name()).distinct().collect() if r[0]]
    return sorted(files)


def ingest_batch(
    tables: stores.IngestTables,
    stop_hook: Callable[[int, str], None] | None = None,
    record_input_files: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the ingest stream.

    With ``record_input_files`` (file-fed streams), the batch's input files are
    stored with its progress, so the batch can be re-read and processed again.
    """

    totals: dict = {}

    def write(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        if records.isEmpty():
            return
        if not totals:
            totals.update(stores.progress_totals(spark, tables))
        clock = batch_clock(spark, tables, batch_id)
        hook = (lambda step: stop_hook(batch_id, step)) if stop_hook else None
        counts = stores.write_batch(tables, ingest.classify(records), batch_id, F.lit(clock), after_step=hook)
        files = input_files(records) if record_input_files else []
        totals.update(stores.record_progress(spark, tables, counts["batches"], clock, files, dict(totals)))

    return write


def start_ingest(
    records: DataFrame,
    tables: stores.IngestTables,
    checkpoint: str,
    trigger: dict | None = None,
    stop_hook: Callable[[int, str], None] | None = None,
    record_input_files: bool = False,
) -> StreamingQuery:
    """Start the ingest of a record stream; progress is saved in ``checkpoint`` after each committed batch."""
    return (
        records.writeStream.foreachBatch(ingest_batch(tables, stop_hook, record_input_files))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def batch_input(spark: SparkSession, tables: stores.IngestTables, batch_id: int) -> DataFrame:
    """The records of a committed batch of a file-fed ingest, re-read from its recorded input files."""
    row = stores.batch_progress(spark, tables, batch_id)
    if row is None or not row["input_files"]:
        raise ValueError(f"batch {batch_id} has no recorded input")
    return spark.read.schema(TOPIC_RECORD).parquet(*row["input_files"])
