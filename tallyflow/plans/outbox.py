"""Jobs over the outbox of events waiting to be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import ingest
from tallyflow.operators import outbox as ob
from tallyflow.session import new_run_dir, use_utc
from tallyflow.tables.layout import cut_lineage, read_table


def read_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir}/outbox_events.parquet")


def outbox_encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the outbox to JSON messages, write them to one folder per topic, and read them back."""
    folder = new_run_dir(spark, "outbox-messages")
    ob.encode_messages(read_outbox(spark, tables_dir)).write.mode("errorifexists").partitionBy("topic").parquet(folder)
    return read_table(spark, folder).select("topic", "event_id", "value")


def outbox_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the outbox and decode it with the ingest rules; lists every field that does not survive."""
    positioned = cut_lineage(read_outbox(spark, tables_dir).withColumn("offset", F.monotonically_increasing_id()))
    messages = positioned.select(
        "offset", ob.topic_for(F.col("event_type")).alias("topic"), ob.message_body(positioned).alias("value")
    )
    records = ob.as_records(messages, "offset", F.current_timestamp())
    decoded = ingest.accepted_events(records)
    return ob.roundtrip_differences(positioned, decoded)
