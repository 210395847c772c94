"""Hand-derived fixtures: two ingest batches with known KPI rows, and single-value cases.

All bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import ingest, rollup
from tallyflow.tables import stores
from tallyflow.tables.layout import read_table

SCHEMA = "topic string, partition int, offset bigint, publish_time timestamp, value binary"
PUBLISHED = dt.datetime(2025, 10, 15, 12, 0, 0)


def body(**fields):
    return json.dumps(fields).encode()


def rec(offset, event_type, body_bytes):
    topic = "order_topic" if event_type == "order" else "payment_topic"
    return (topic, 0, offset, PUBLISHED, body_bytes)


BATCH_1 = [
    rec(1, "order", body(event_id="e1", event_time="2025-10-15T10:05:01Z", event_type="order", dimension_channel="Web",
                         user_id=1, order_id="O1", amount=100, source="HighLoadTest")),
    rec(2, "order", body(event_id="e2", event_time="2025-10-15T18:05:20+08:00", event_type="order",
                         dimension_channel="Web", user_id=2, order_id="O2", amount=300, source="LowLoadTest")),
    rec(3, "order", body(event_id="e3", event_time="2025-10-15T10:05:59.999Z", event_type="order",
                         dimension_channel="Web", user_id=2, order_id="O3", amount=50, source="Other")),
    rec(4, "payment", body(event_id="e4", event_time="2025-10-15T10:05:30Z", event_type="payment",
                           dimension_channel="Web", user_id=3, order_id="O1", amount=100, source="HighLoadTest")),
    rec(5, "payment_refund", body(event_id="e5", event_time="2025-10-15T10:05:40Z", event_type="payment_refund",
                                  dimension_channel="Web", user_id=4, order_id="O2", amount=80)),
    rec(6, "payment_refund", body(event_id="e6", event_time="2025-10-15T10:06:00Z", event_type="payment_refund",
                                  amount=20)),
    rec(7, "order", body(event_id="e7", event_type="order", dimension_channel="Web", user_id=6, order_id="O7",
                         amount=5, source="HighLoadTest")),
    rec(8, "order", body(event_id="e8", event_time="10:05:30", event_type="order", dimension_channel="Web", user_id=7,
                         order_id="O8", amount=5, source="HighLoadTest")),
]
BATCH_2 = [
    rec(9, "order", BATCH_1[0][4]),
    rec(10, "order", body(event_id="e9", event_time="2025-09-30T23:59:59Z", event_type="order",
                          dimension_channel="Mobile_App", user_id=5, order_id="O4", amount=10, source="HighLoadTest")),
]

KPI = ["total_events_count", "total_gmv_sum", "total_refund_sum", "total_refunded_order_count",
       "unique_orders_count", "unique_users_count", "gmv_refund_rate_ratio", "order_refund_rate_ratio"]

AFTER_BATCH_1 = {
    (dt.datetime(2025, 10, 15, 10, 6), "Unknown"): (1, 0.0, 20.0, 1, 1, 1, 0.0, 1.0),
    (dt.datetime(2025, 10, 15, 10, 5), "Web"): (5, 400.0, 80.0, 1, 3, 2, 0.2, 0.2),
}
AFTER_BATCH_2 = {
    (dt.datetime(2025, 10, 15, 10, 6), "Unknown"): (1, 0.0, 20.0, 1, 1, 1, 0.0, 1.0),
    (dt.datetime(2025, 10, 15, 10, 5), "Web"): (6, 500.0, 80.0, 1, 3, 2, 0.16, 1 / 6),
    (dt.datetime(2025, 9, 30, 23, 59), "Mobile_App"): (1, 10.0, 0.0, 0, 1, 1, 0.0, 0.0),
}


def kpis_of(df):
    return {(r.time_window, r.dimension_channel): tuple(r[c] for c in KPI) for r in df.collect()}


def approx_equal(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k]), k


def test_two_batches_through_stored_states(spark, scratch):
    tables = stores.IngestTables(f"{scratch}/golden")
    for batch_id, rows, want in ((1, BATCH_1, AFTER_BATCH_1), (2, BATCH_2, AFTER_BATCH_2)):
        records = spark.createDataFrame(rows, SCHEMA)
        counts = stores.write_batch(tables, ingest.classify(records), batch_id, F.current_timestamp())
        states = read_table(spark, tables.metric_states).drop("month", "batch_id")
        approx_equal(kpis_of(rollup.channel_view(rollup.finalize_states(states))), want)
    assert (counts["accepted"], counts["rejected"], counts["state_rows"]) == (2, 0, 2)
    assert counts["batches"] == [{"batch_id": 2, "accepted": 2, "rejected": 0, "state_rows": 2}]
    assert stores.read_raw_events(spark, tables).count() == 8
    rejects = {(r.offset, r.reason) for r in stores.read_rejects(spark, tables).collect()}
    assert rejects == {(7, "missing_event_time"), (8, "bad_event_time")}
    users = rollup.distinct_per_window(
        ingest.accepted(ingest.classify(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA))),
        rollup.minute(), "minute_window", "user_id", "unique_users_count")
    assert {r.minute_window: r.unique_users_count for r in users.collect()}[dt.datetime(2025, 10, 15, 10, 5)] == 4


def test_event_fields_and_defaults(spark):
    rows = [
        rec(1, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", user_id=100)),
        rec(2, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", user_id="100")),
        rec(3, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order")),
        rec(4, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", user_id=None,
                             dimension_channel=None, order_id=None)),
        rec(5, "order", b"{bad"),
        rec(6, "order", b"[1]"),
        rec(7, "order", b"null"),
        rec(8, "payment_refund", body(event_time="2025-10-15T10:05:30Z", event_type="payment_refund", amount=None)),
        rec(9, "payment", body(event_time="2025-10-15T10:05:30Z", event_type="payment", amount=None)),
        rec(10, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", dimension_channel="O'Hare")),
        rec(11, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", amount="12.50",
                              source="LowLoadTest")),
        rec(12, "order", body(event_time="2025-10-15T10:05:30Z", event_type="order", amount="N/A", source="Other")),
        rec(13, "order", body(event_time="", event_type="order")),
        rec(14, "order", body(event_time=None, event_type="order")),
        rec(15, "order", b'{"event_time": "2025-10-15T10:05:30Z"} trailing'),
        rec(16, "order", b'{"event_time": "2025-10-15T10:05:30Z", "event_type": "order"}\n'),
        rec(17, "order", b"\xff\xfe{}"),
    ]
    got = {r.offset: r for r in ingest.classify(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].user_id == got[2].user_id == "100"
    assert (got[3].user_id, got[3].order_id, got[3].dimension_channel) == ("", "", "Unknown")
    assert (got[4].user_id, got[4].order_id, got[4].dimension_channel) == ("None", "None", "None")
    assert got[3].event_type == "order" and got[3].event_id is None
    assert {got[i].reason for i in (5, 6, 7, 15, 17)} == {"malformed_json"}
    assert got[8].reason == "bad_amount" and got[9].reason is None and got[9].amount is None
    assert got[10].dimension_channel == "O'Hare"
    assert (got[11].amount, got[11].gmv) == (12.5, 12.5)
    assert got[12].reason is None and got[12].amount is None and got[12].gmv == 0.0
    assert got[13].reason == got[14].reason == "missing_event_time"
    assert got[16].reason is None
    assert got[17].raw_value == "��{}"
    assert got[1].event_time == dt.datetime(2025, 10, 15, 10, 5, 30)


def test_batch_of_rejects_only(spark, scratch):
    tables = stores.IngestTables(f"{scratch}/rejects-only")
    records = spark.createDataFrame([BATCH_1[6], BATCH_1[7]], SCHEMA)
    counts = stores.write_batch(tables, ingest.classify(records), 5, F.current_timestamp())
    assert (counts["accepted"], counts["rejected"], counts["state_rows"]) == (0, 2, 0)
    assert stores.read_rejects(spark, tables).count() == 2


def test_kafka_rows_become_topic_records(spark):
    from tallyflow.sources.topics import from_kafka, kafka_options

    # Made-up rows with the columns the Kafka source yields.
    kafka_rows = spark.createDataFrame(
        [(None, BATCH_1[0][4], "order_topic", 3, 41, PUBLISHED, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    events = ingest.accepted_events(from_kafka(kafka_rows)).collect()
    assert [(e.topic, e.partition, e.offset, e.event_id, e.gmv) for e in events] == [("order_topic", 3, 41, "e1", 100.0)]
    options = kafka_options("broker:9092")
    assert options["subscribe"] == "order_topic,payment_topic" and options["kafka.bootstrap.servers"] == "broker:9092"
