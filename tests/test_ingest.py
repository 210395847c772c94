import datetime as dt

import pyarrow.parquet as pq
import pytest

from tallyflow.operators import ingest
from tallyflow.sources.topics import log_paths, read_topic_logs
from tests import brute


def _records(folder):
    rows = []
    for path in log_paths(folder):
        rows.extend(pq.read_table(path).to_pylist())
    return rows


def _utc(t):
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_classify_matches_record_by_record_decoding(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = {(r["topic"], r["partition"], r["offset"]): brute.classify(r) for r in _records(folder)}
    got = ingest.classify(read_topic_logs(spark, log_paths(folder))).collect()
    assert len(got) == len(expected)
    cols = ["event_id", "event_type", "dimension_channel", "order_id", "user_id", "payload_json"]
    for row in got:
        want = expected[(row.topic, row.partition, row.offset)]
        assert row.reason == want["reason"], (row, want)
        if want["reason"] is None:
            for c in cols:
                assert getattr(row, c) == want[c], (c, row, want)
            assert _utc(row.event_time) == _utc(want["event_time"])
            assert _utc(row.event_time_utc) == _utc(want["event_time_utc"])
            for c in ("amount", "gmv", "refund_amount"):
                assert getattr(row, c) == pytest.approx(want[c]), (c, row, want)


def test_accepted_plus_rejected_is_every_record(spark, sf_dir):
    records = read_topic_logs(spark, log_paths(sf_dir))
    acc = ingest.accepted_events(records).groupBy("topic").count()
    rej = ingest.rejected_messages(records).groupBy("topic").count()
    total = records.groupBy("topic").count()
    a = {r.topic: r["count"] for r in acc.collect()}
    r = {x.topic: x["count"] for x in rej.collect()}
    for row in total.collect():
        assert a.get(row.topic, 0) + r.get(row.topic, 0) == row["count"]


def test_event_time_forms(spark):
    # Made-up bodies covering each accepted and rejected time form.
    cases = {
        "2025-10-30T18:05:30+08:00": "2025-10-30 10:05:30",
        "2025-10-30T18:05:30+0800": "2025-10-30 10:05:30",
        "2025-10-30T18:05:30+08": "2025-10-30 10:05:30",
        "2025-10-30T05:05:30-05": "2025-10-30 10:05:30",
        "2025-10-30 10:05:30": "2025-10-30 10:05:30",
        "2025-10-30T10:05:30.987654Z": "2025-10-30 10:05:30.987654",
        "2025-10-30T10:05:30,5Z": "2025-10-30 10:05:30.500000",
        "2025-10-30T10:05Z": "2025-10-30 10:05:00",
        "20251030T100530": "2025-10-30 10:05:30",
        "2025-10-30": "2025-10-30 00:00:00",
        "2025-W44-4": None,
        "2025-02-30T00:00:00": None,
        "2025-10-3": None,
        "14:28:19": None,
        "2025": None,
        "not-a-time": None,
        "2025-10-30T24:00:00": None,
    }
    import json

    rows = [("order_topic", 0, i, dt.datetime(2025, 11, 1), json.dumps({"event_time": k}).encode()) for i, k in enumerate(cases)]
    rows.append(("order_topic", 0, 100, dt.datetime(2025, 11, 1), b'{"event_time": 1761647631}'))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, publish_time timestamp, value binary")
    got = {r.offset: r for r in ingest.parsed_event_times(df).collect()}
    for i, (text, want) in enumerate(cases.items()):
        r = got[i]
        if want is None:
            assert r.status == "bad_event_time" and r.event_time_utc is None, text
        else:
            assert r.status == "ok", text
            assert r.event_time_utc.strftime("%Y-%m-%d %H:%M:%S.%f").startswith(want if "." in want else want + "."), (text, r)
    assert got[100].status == "bad_event_time"
