"""Erasure of what is stored about given users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.operators.store_events import EVENT_KEY, events_from_store
from tallyflow.schemas import STATE_KEY
from tallyflow.tables.layout import cut_lineage, drop_superseded, month_of, read_table, write_partitions
from tallyflow.tables.stores import dedupe_latest, months_in

# Values that the ingest stores for events without a user.
NO_USER = ("", "None")


def erase_users(spark: SparkSession, store_path: str, states_path: str, user_ids: Sequence[str]) -> list[str]:
    """Blank the ids and bodies of the users' stored events, mark these deleted, and rebuild the states of their minutes.

    Only months that hold such events are read and rewritten. The rebuilt minutes count the rows that aren't marked
    deleted, each event once; other minutes keep their states. The events are switched last: if the job fails
    before that, a second call finds them again and does all of it.

    Months replaced here would still hold the users' data. Those that this process wrote are removed; the folders of all
    others are returned, for whoever keeps the table to delete.
    """
    store = read_table(spark, store_path)
    theirs = F.col("user_id").isin([u for u in user_ids if u not in NO_USER])
    minutes = cut_lineage(store.where(theirs).select("month", rollup.minute().alias("_minute")).distinct())
    months = months_in(minutes)
    if months:
        blank = {"user_id": F.lit(""), "order_id": F.lit(""), "payload_json": F.lit("{}"), "is_deleted": F.lit(1).cast("tinyint")}
        erased = store.where(F.col("month").isin(months)).withColumns(
            {c: F.when(theirs, value).otherwise(F.col(c)) for c, value in blank.items()}
        )
        touched = minutes.select("_minute")
        left = erased.where("is_deleted = 0").join(touched, rollup.minute() == F.col("_minute"), "left_semi")
        fresh = rollup.build_states(events_from_store(dedupe_latest(left))).withColumn("month", month_of("time_window"))
        old = read_table(spark, states_path).where(F.col("month").isin(months))
        kept = old.join(touched, F.col("time_window") == F.col("_minute"), "left_anti")
        write_partitions(kept.unionByName(fresh), states_path, ("month",), STATE_KEY)
        write_partitions(erased, store_path, ("month",), EVENT_KEY)
    return drop_superseded(spark, store_path) + drop_superseded(spark, states_path)
