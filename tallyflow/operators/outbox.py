"""Producer side: outbox rows -> topic messages, and the round-trip check against the ingest rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.schemas import ORDER_TOPIC, PAYMENT_TOPIC

ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# Fields compared by the round trip, with the value an absent outbox field decodes to.
ROUNDTRIP_DEFAULTS = {
    "event_id": None,
    "event_type": None,
    "dimension_channel": "Unknown",
    "user_id": "",
    "order_id": "",
    "amount": 0.0,
}


def topic_for(event_type: Column) -> Column:
    return F.when(event_type == "order", F.lit(ORDER_TOPIC)).otherwise(F.lit(PAYMENT_TOPIC))


def message_body(outbox: DataFrame) -> Column:
    """The JSON text of one outbox row; null columns and an empty ``data`` leave their key out.

    ``to_json`` omits null fields (nested ones included), and the event time
    is written in UTC with microseconds and ``Z``.
    """
    data = F.col("data")
    has_data = data.isNotNull() & (F.to_json(data) != "{}")
    return F.to_json(
        F.struct(
            F.col("event_id"),
            F.date_format("event_time", ISO_UTC_MICROS).alias("event_time"),
            F.col("user_id"),
            F.col("event_type"),
            F.col("dimension_channel"),
            F.col("order_id"),
            F.col("amount"),
            F.col("source"),
            F.when(has_data, data).alias("data"),
        )
    )


def encode_messages(outbox: DataFrame) -> DataFrame:
    """One message per outbox row (repeats included): its topic, event id and JSON value."""
    return outbox.select(topic_for(F.col("event_type")).alias("topic"), "event_id", message_body(outbox).alias("value"))


def as_records(messages: DataFrame, position: str, publish_time: Column) -> DataFrame:
    """Messages as topic records (one partition, offsets from ``position``), ready for the ingest rules."""
    return messages.select(
        "topic",
        F.lit(0).alias("partition"),
        F.col(position).cast("long").alias("offset"),
        publish_time.cast("timestamp").alias("publish_time"),
        F.col("value").cast("binary").alias("value"),
    )


def roundtrip_differences(outbox: DataFrame, decoded: DataFrame) -> DataFrame:
    """(event_id, field) for every outbox row and field whose re-decoded event differs.

    ``outbox`` and ``decoded`` share the column ``offset`` (the row's message
    position). A message that the ingest rejects differs in field ``accepted``.
    """
    expected = outbox.select(
        "offset",
        "event_id",
        F.col("event_type").alias("x_event_type"),
        F.coalesce("dimension_channel", F.lit("Unknown")).alias("x_dimension_channel"),
        F.coalesce(F.col("user_id").cast("string"), F.lit("")).alias("x_user_id"),
        F.coalesce("order_id", F.lit("")).alias("x_order_id"),
        F.coalesce("amount", F.lit(0.0)).alias("x_amount"),
        F.date_trunc("second", "event_time").alias("x_event_time"),
        F.col("event_id").alias("x_event_id"),
    )
    got = decoded.select(
        "offset",
        F.col("event_id").alias("d_event_id"),
        F.col("event_type").alias("d_event_type"),
        F.col("dimension_channel").alias("d_dimension_channel"),
        F.col("user_id").alias("d_user_id"),
        F.col("order_id").alias("d_order_id"),
        F.col("amount").alias("d_amount"),
        F.col("event_time").alias("d_event_time"),
        F.lit(True).alias("d_accepted"),
    )
    joined = expected.join(got, "offset", "left")
    fields = ["event_id", "event_type", "dimension_channel", "user_id", "order_id", "amount", "event_time"]
    differs = [
        F.when(~F.col(f"x_{f}").eqNullSafe(F.col(f"d_{f}")) & F.col("d_accepted").isNotNull(), F.lit(f)) for f in fields
    ] + [F.when(F.col("d_accepted").isNull(), F.lit("accepted"))]
    return joined.select("event_id", F.explode(F.array_compact(F.array(*differs))).alias("field"))
