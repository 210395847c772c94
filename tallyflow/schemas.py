"""Declared schemas of the topic records, the stored tables and the outbox."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_TOPIC = "order_topic"
PAYMENT_TOPIC = "payment_topic"

# A record as a topic reader yields it.
TOPIC_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# The stored raw event table: one row per accepted event and ingest.
RAW_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("ingest_time", TimestampType()),
        StructField("event_source", StringType()),
        StructField("event_type", StringType()),
        StructField("order_id", StringType()),
        StructField("user_id", StringType()),
        StructField("dimension_channel", StringType()),
        StructField("payload_json", StringType()),
        StructField("is_deleted", ByteType()),
    ]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT.fields]

# Columns of accepted events as the ingest stores them, keyed by record position.
INGESTED_EVENT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "event_id",
    "event_time",
    "event_type",
    "dimension_channel",
    "order_id",
    "user_id",
    "amount",
    "payload_json",
    "ingest_time",
    "is_deleted",
]

# The state key of the per-minute metric states.
STATE_KEY = ["time_window", "event_source", "event_type", "dimension_channel"]
