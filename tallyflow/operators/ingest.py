"""Decode, validate and normalize topic records into events.

Every record gets exactly one outcome: an accepted event, or a reject reason
(the first that applies):

* ``malformed_json``: the value is not UTF-8, not JSON, or not a JSON object;
* ``missing_event_time``: ``event_time`` is absent, JSON null or empty text;
* ``bad_event_time``: any other ``event_time`` that is not valid event time text;
* ``bad_amount``: the event earns GMV or is a refund and its amount is null or not numeric.

The body is parsed once per record. Accepted events carry their GMV and refund
attribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import event_time as et
from tallyflow.functions import money
from tallyflow.functions.json_body import as_written, body_fields, body_text, field, has_key, readable_text, text_or_default

MALFORMED_JSON = "malformed_json"
BAD_AMOUNT = "bad_amount"

RECORD_KEY = ["topic", "partition", "offset"]

# Decoded top-level fields, as text.
BODY_FIELDS = ["event_id", "event_time", "event_type", "dimension_channel", "user_id", "order_id", "amount", "source"]

ACCEPTED_COLUMNS = [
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
    "gmv",
    "refund_amount",
    "payload_json",
]

REJECTED_COLUMNS = ["topic", "partition", "offset", "publish_time", "reason", "raw_value"]


def spread(records: DataFrame) -> DataFrame:
    """Records spread over the session's cores when the scan yields fewer splits than that.

    Decoding is CPU-bound. A large input already arrives in many splits and
    is left as it is (no shuffle); only an input of a few small files is
    redistributed, which is cheap because it is small.
    """
    if records.isStreaming:
        return records
    try:
        cores = records.sparkSession.sparkContext.defaultParallelism
        splits = records.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (Spark Connect) keep the scan's splits
        return records
    return records if splits >= cores else records.repartition(cores)


def decode(records: DataFrame) -> DataFrame:
    """Records with ``_text`` (UTF-8 body or null) and ``_fields`` (top-level key -> text, or null).

    The parsed map comes out of a one-row generator: Catalyst pushes no
    filter on ``_fields`` below a Generate, so the parse runs once per record
    instead of once per use in later filters.
    """
    with_text = records.select("*", body_text(F.col("value")).alias("_text"))
    return with_text.select("*", F.explode(F.array(body_fields(F.col("_text")))).alias("_fields"))


def decoded_fields(records: DataFrame) -> DataFrame:
    """Each record's top-level fields as text; ``decoded`` false and fields null for bad bodies."""
    d = decode(spread(records))
    f = F.col("_fields")
    return d.select(
        *RECORD_KEY,
        f.isNotNull().alias("decoded"),
        field(f, "event_id").alias("event_id"),
        field(f, "event_time").alias("event_time"),
        F.when(f.isNotNull(), has_key(f, "event_time")).alias("has_event_time"),
        *[as_written(F.col("_text"), k, field(f, k)).alias(k) for k in BODY_FIELDS if k not in ("event_id", "event_time")],
    ).select(
        *RECORD_KEY,
        "decoded",
        "event_id",
        "event_time",
        "has_event_time",
        "event_type",
        "dimension_channel",
        "user_id",
        "order_id",
        "amount",
        "source",
    )


def classify(records: DataFrame) -> DataFrame:
    """Every record with its normalized event fields and ``reason`` (null when accepted).

    Columns: the record's topic, partition, offset and publish_time; ``reason``;
    ``raw_value`` (body text, invalid bytes replaced); ``event_time_utc``
    (microseconds); the event columns of :data:`ACCEPTED_COLUMNS`; ``source``;
    ``body``, the decoded top-level fields, for reports on other keys; and the
    record's ``value``.

    The reason comes out of a one-row generator as well, so a filter on it
    (accepted or rejected) runs after the parse instead of repeating it.
    """
    d = decode(spread(records))
    f = F.col("_fields")
    d = d.select(
        "*",
        field(f, "event_time").alias("_time_text"),
        money.amount_from(f).alias("amount"),
        field(f, "event_type").alias("_type"),
        field(f, "source").alias("source"),
    )
    d = et.with_event_time(d, "_time_text", "event_time_utc")
    t, src, amount = F.col("_type"), F.col("source"), F.col("amount")
    time_status = et.event_time_status(F.col("_time_text"), F.col("event_time_utc"))
    reason = (
        F.when(f.isNull(), F.lit(MALFORMED_JSON))
        .when(time_status != et.OK, time_status)
        .when(money.needs_amount(t, src) & amount.isNull(), F.lit(BAD_AMOUNT))
    )
    d = d.select("*", F.explode(F.array(reason)).alias("reason"))
    return d.select(
        *RECORD_KEY,
        "publish_time",
        "reason",
        F.when(F.col("reason").isNotNull(), readable_text(F.col("value"))).alias("raw_value"),
        "event_time_utc",
        field(f, "event_id").alias("event_id"),
        et.whole_seconds(F.col("event_time_utc")).alias("event_time"),
        F.coalesce(t, F.lit("None")).alias("event_type"),
        text_or_default(f, "dimension_channel", "Unknown", "None").alias("dimension_channel"),
        text_or_default(f, "order_id", "", "None").alias("order_id"),
        text_or_default(f, "user_id", "", "None").alias("user_id"),
        amount,
        money.gmv(t, src, amount).alias("gmv"),
        money.refund_amount(t, amount).alias("refund_amount"),
        F.col("_text").alias("payload_json"),
        src,
        f.alias("body"),
        "value",
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted events, keeping ``publish_time`` and ``source`` for reports."""
    return classified.where(F.col("reason").isNull()).drop("reason", "raw_value", "event_time_utc", "value")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def accepted_events(records: DataFrame) -> DataFrame:
    """Clean events, one per accepted record, with GMV and refund attribution."""
    return accepted(classify(records)).select(*ACCEPTED_COLUMNS)


def rejected_messages(records: DataFrame) -> DataFrame:
    """Records that cannot become events, each with one reason."""
    return rejected(classify(records))


def parsed_event_times(records: DataFrame) -> DataFrame:
    """For records whose body is a JSON object: the UTC event time (microseconds) and its status."""
    d = decode(spread(records)).where(F.col("_fields").isNotNull())
    d = d.select("*", field(F.col("_fields"), "event_time").alias("_time_text"))
    parsed = et.with_event_time(d, "_time_text", "event_time_utc")
    return parsed.select(
        *RECORD_KEY,
        "event_time_utc",
        et.event_time_status(F.col("_time_text"), F.col("event_time_utc")).alias("status"),
    )


def raw_rows(events: DataFrame, ingest_time: Column) -> DataFrame:
    """Accepted events as rows of the raw event table (``event_source`` is the topic)."""
    return events.select(
        "event_id",
        "event_time",
        ingest_time.cast("timestamp").alias("ingest_time"),
        F.col("topic").alias("event_source"),
        "event_type",
        "order_id",
        "user_id",
        "dimension_channel",
        "payload_json",
        F.lit(0).cast("tinyint").alias("is_deleted"),
    )
