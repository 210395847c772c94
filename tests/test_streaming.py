"""Streaming jobs run to completion equal their batch counterparts; restarts and retries change nothing."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.plans import logs, states, store, streams
from tallyflow.schemas import RAW_EVENT_COLUMNS
from tallyflow.tables import stores
from tallyflow.tables.layout import read_table
from tests import brute

KPI_KEY = ["time_window", "dimension_channel"]
STATE_KEY = ["time_window", "event_source", "event_type", "dimension_channel"]
RECORD = ["topic", "partition", "offset"]


def keyed(df, key, cols=None):
    return {tuple(r[k] for k in key): (r.asDict() if cols is None else tuple(r[c] for c in cols)) for r in df.collect()}


@pytest.fixture(scope="module")
def accepted(spark, sf_dir):
    return keyed(logs.accepted_events(spark, sf_dir), RECORD, streams.RESUME_COLUMNS)


@pytest.fixture(scope="module")
def totals(spark, sf_dir):
    return keyed(logs.state_key_totals(spark, sf_dir), STATE_KEY)


def finalized_states(spark, tables):
    return keyed(rollup.finalize_states(read_table(spark, tables.metric_states).drop("month", "batch_id")), STATE_KEY)


def test_stream_ingest_equals_batch(spark, sf_dir, scratch, accepted, totals):
    tables = streams.run_ingest(spark, sf_dir, f"{scratch}/run")
    raw = stores.read_raw_events(spark, tables)
    assert keyed(raw, RECORD, streams.RESUME_COLUMNS) == accepted
    assert raw.count() == len(accepted)
    assert finalized_states(spark, tables) == totals
    progress = read_table(spark, tables.progress).collect()
    assert len(progress) > 1, "several micro-batches"
    assert sum(p.accepted for p in progress) == len(accepted)
    assert max(p.accepted_total for p in progress) == len(accepted)


@pytest.mark.parametrize("step", ["raw_events", "metric_states"])
def test_resume_after_stop_equals_uninterrupted(spark, sf_dir, accepted, step):
    got = streams.stream_resume_after_stop(spark, sf_dir, stop_batch=1, stop_step=step)
    assert got.count() == len(accepted)
    assert keyed(got, RECORD, streams.RESUME_COLUMNS) == accepted


def test_retried_batch_changes_nothing(spark, sf_dir, scratch, accepted, totals):
    run = f"{scratch}/retry"
    tables = streams.run_ingest(spark, sf_dir, run)
    before = sorted(tuple(r) for r in stores.read_raw_events(spark, tables).collect())
    from tallyflow.streaming import ingest as stream_ingest

    stream_ingest.ingest_batch(tables, record_input_files=True)(stream_ingest.batch_input(spark, tables, 1), 1)
    after = sorted(tuple(r) for r in stores.read_raw_events(spark, tables).collect())
    assert after == before
    assert finalized_states(spark, tables) == totals


def test_live_minute_kpis_equal_the_view(spark, sf_dir):
    view = keyed(logs.kpi_view_exact(spark, sf_dir), KPI_KEY)
    live = keyed(streams.stream_minute_kpis_update(spark, sf_dir), KPI_KEY)
    assert set(live) == set(view)
    for k, row in live.items():
        for c, v in row.items():
            assert view[k][c] == v, (k, c)


def test_incremental_refresh_equals_the_view(spark, sf_dir):
    view = keyed(logs.kpi_view_exact(spark, sf_dir), KPI_KEY)
    assert keyed(streams.incremental_kpi_refresh(spark, sf_dir), KPI_KEY) == view


def test_reject_monitor_counts_rejects(spark, sf_dir):
    want = Counter((r.topic, r.reason) for r in states.rejected_messages(spark, sf_dir).collect())
    got = {(r.topic, r.reason): r.rejected for r in streams.stream_reject_monitor(spark, sf_dir).collect()}
    assert got == dict(want)


def test_late_event_revisions(spark, sf_dir):
    import datetime as dt

    want = {}
    for e in logs.events(spark, sf_dir).select("event_time", "dimension_channel", "publish_time").collect():
        k = (e.event_time.replace(second=0, microsecond=0), e.dimension_channel)
        n, late, latest = want.get(k, (0, 0, None))
        is_late = e.publish_time >= k[0] + dt.timedelta(seconds=120)
        want[k] = (n + 1, late + is_late, max(filter(None, [latest, e.publish_time if is_late else None]), default=None))
    want = {k: v for k, v in want.items() if v[1] > 0}
    got = keyed(streams.stream_late_event_revisions(spark, sf_dir), KPI_KEY,
                ["total_events_count", "late_events", "latest_publish_time"])
    assert got == want


def test_stream_dedupe_keeps_each_key_once(spark, sf_dir):
    acc = logs.accepted_events(spark, sf_dir).collect()
    got = streams.stream_dedupe_events(spark, sf_dir).collect()
    keys = Counter((r.event_id, r.event_time) for r in got if r.event_id is not None)
    assert set(keys) == {(r.event_id, r.event_time) for r in acc if r.event_id is not None}
    assert max(keys.values()) == 1
    assert sum(r.event_id is None for r in got) == sum(r.event_id is None for r in acc)


def test_stream_upsert_equals_batch_upsert(spark, sf_dir):
    def content(rows):
        return Counter(tuple(r[c] for c in RAW_EVENT_COLUMNS if c != "ingest_time") for r in rows)

    batch = store.event_store_upsert(spark, sf_dir).collect()
    live = streams.stream_event_store_upsert(spark, sf_dir).collect()
    assert len(live) == len(batch)
    # Copies of one event may come from either topic, so compare keys and the stored rows' event fields.
    assert Counter((r.event_id, r.event_time) for r in live) == Counter((r.event_id, r.event_time) for r in batch)
    assert content(r for r in live if r.ingest_time.year <= 2025) == content(r for r in batch if r.ingest_time.year <= 2025)


def test_stream_sketch_estimates(spark, sf_dir):
    exact = keyed(logs.unique_users_per_minute(spark, sf_dir), ["minute_window"])
    got = keyed(streams.stream_unique_users_sketch(spark, sf_dir), ["minute_window"])
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k]["unique_users_count"] - v["unique_users_count"]) <= max(1, 0.02 * v["unique_users_count"])


def test_batches_come_in_publish_order(spark, sf_dir, scratch):
    tables = streams.run_ingest(spark, sf_dir, scratch)
    batches = read_table(spark, tables.progress).orderBy("batch_id").collect()
    spans = [spark.read.parquet(*b.input_files).agg(F.min("publish_time"), F.max("publish_time")).first() for b in batches]
    assert len(spans) > 2 and all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))


def unpaid(records, wait):
    """Alerts by a plain loop over all records."""
    found = [e for e in map(brute.classify, records) if e["reason"] is None and e["order_id"] not in ("", "None")]
    first, paid = {}, {}
    for e in sorted(found, key=lambda e: (e["publish_time"], e["topic"], e["partition"], e["offset"])):
        data = e["obj"].get("data")
        if e["event_type"] == "order":
            first.setdefault(e["order_id"], e)
        elif e["event_type"] == "payment" and isinstance(data, dict) and data.get("status") == "success":
            paid.setdefault(e["order_id"], e["publish_time"])
    end = min(max(r["publish_time"] for r in records if r["topic"] == t) for t in ("order_topic", "payment_topic"))
    for order_id, e in first.items():
        deadline = e["publish_time"] + wait
        if deadline < end and not paid.get(order_id, end) <= deadline:
            yield order_id, e["publish_time"], deadline, e["dimension_channel"], e["user_id"], e["amount"]


@pytest.mark.parametrize("folder, slices", [("sf_dir", 8), ("sf_dir", 3), ("odd_dir", 8)])
def test_unpaid_orders_are_reported_once(spark, folder, slices, request):
    folder = request.getfixturevalue(folder)
    want = sorted(unpaid([r.asDict() for r in logs.topic_records(spark, folder).collect()], dt.timedelta(minutes=15)), key=str)
    got = sorted(map(tuple, streams.stream_unpaid_order_alerts(spark, folder, slices=slices).collect()), key=str)
    assert got == want and want


def test_a_larger_log_is_landed_in_more_files_not_larger_ones(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(streams, "RECORDS_PER_FILE", 300)
    tables = streams.run_ingest(spark, sf_dir, scratch)
    rows = spark.read.parquet(f"{scratch}/landing").groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert rows[0] <= 600 and rows[1] == logs.topic_records(spark, sf_dir).count()
    batches = read_table(spark, tables.progress).collect()
    assert len(batches) == streams.REPLAY_FILES // streams.FILES_PER_BATCH and all(len(b.input_files) > 2 for b in batches)
