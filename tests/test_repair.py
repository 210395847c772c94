"""Repair of live tables, and switches that readers never see half done."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import ingest, rollup
from tallyflow.plans import logs, streams
from tallyflow.schemas import RAW_EVENT, STATE_KEY
from tallyflow.tables import layout, stores

START, END = "2025-10-31 22:00:00", "2025-11-01 02:00:00"
KPI_KEY = ["time_window", "dimension_channel"]


def keyed(df, key):
    return {tuple(r[k] for k in key): tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def without_older_copies(events):
    """The events without those that the repair has to remove, found by a plain loop."""
    last, older = {}, []
    start, end = dt.datetime.fromisoformat(START), dt.datetime.fromisoformat(END)
    for r in sorted(events.select("event_id", "event_time", "publish_time", "topic", "partition", "offset").collect(), key=lambda r: r[2:]):
        if r.event_id is not None and start <= r.event_time < end:
            if r[:2] in last:
                older.append(last[r[:2]])
            last[r[:2]] = (r.topic, r.partition, r.offset)
    assert older
    gone = events.sparkSession.createDataFrame(older, "topic string, partition int, offset long")
    return events.join(gone, ["topic", "partition", "offset"], "left_anti")


def add_batch(tables, records, batch_id):
    counts = stores.write_batch(tables, ingest.classify(records), batch_id, F.current_timestamp())
    stores.record_progress(records.sparkSession, tables, counts["batches"], dt.datetime(2025, 11, 5))


def test_repair_then_ingest_then_repair(spark, sf_dir, scratch):
    tables = stores.IngestTables(f"{scratch}/live")
    records = logs.topic_records(spark, sf_dir)
    early, late = records.where("publish_time < '2025-11-02'"), records.where("publish_time >= '2025-11-02'")
    add_batch(tables, early, 0)

    def check(events):
        assert keyed(rollup.finalize_states(stores.current_states(spark, tables)), STATE_KEY) == keyed(rollup.state_totals(events), STATE_KEY)
        assert stores.read_raw_events(spark, tables).count() == events.count()

    repaired = without_older_copies(ingest.accepted(ingest.classify(early)))
    for _ in range(2):
        stores.repair_range(spark, tables, START, END)
        check(repaired)
    # The same records again at later offsets, as a redelivery: they count until the next repair.
    again = early.where("publish_time >= '2025-10-31 22:00:00' AND publish_time < '2025-11-01 02:00:00'").withColumn("offset", F.col("offset") + 10**9)
    again = again.withColumn("publish_time", F.col("publish_time") + F.expr("INTERVAL 3 DAYS")).unionByName(late)
    add_batch(tables, again, 1)
    both = repaired.unionByName(ingest.accepted(ingest.classify(again)))
    check(both)
    stores.repair_range(spark, tables, START, END)
    check(without_older_copies(both))
    stores.compact_states(spark, tables)
    check(without_older_copies(both))


def test_repaired_view_keeps_other_minutes(spark, sf_dir):
    got, whole = keyed(streams.repair_live_metrics(spark, sf_dir), KPI_KEY), keyed(logs.kpi_view_exact(spark, sf_dir), KPI_KEY)
    want = keyed(rollup.channel_view(rollup.state_totals(without_older_copies(logs.events(spark, sf_dir)))), KPI_KEY)
    assert got == want and got != whole


def test_a_repair_writes_its_range_only(spark, sf_dir, scratch):
    tables = stores.IngestTables(f"{scratch}/live")
    add_batch(tables, logs.topic_records(spark, sf_dir), 0)
    for start, end in ((START, END), ("2025-10-31 20:00:00", "2025-10-31 23:00:00"), (START, END)):
        stores.repair_range(spark, tables, start, end)
    for path, at in ((tables.compacted_events, "event_time"), (tables.compacted_states, "time_window")):
        rows = layout.read_table(spark, path).where("folded IS NULL")
        low, high = rows.agg(F.min(at), F.max(at)).first()
        assert dt.datetime(2025, 10, 31, 20) <= low and high < dt.datetime.fromisoformat(END)
    want = logs.events(spark, sf_dir)
    inside = (F.col("event_time") >= "2025-10-31 20:00:00") & (F.col("event_time") < END)
    keys = want.where(inside & F.col("event_id").isNotNull()).select("event_id", "event_time").distinct().count()
    left = keys + want.where(inside & F.col("event_id").isNull()).count() + want.where(~inside).count()
    assert stores.read_raw_events(spark, tables).count() == left < want.count()
    assert keyed(rollup.finalize_states(stores.current_states(spark, tables)), STATE_KEY) == keyed(rollup.state_totals(stores.read_raw_events(spark, tables)), STATE_KEY)


def test_deduplication_and_counts_run_on_ingested_events(spark, sf_dir, scratch):
    tables = stores.IngestTables(f"{scratch}/live")
    add_batch(tables, logs.topic_records(spark, sf_dir), 0)
    rows = stores.read_raw_events(spark, tables)
    keys = rows.where("event_id IS NOT NULL").select("event_id", "event_time").distinct().count()
    assert stores.dedupe_latest(rows).count() == keys + rows.where("event_id IS NULL").count() < rows.count()


@pytest.mark.parametrize("states_written", [False, True])
def test_lost_events_are_restored_once(spark, sf_dir, scratch, states_written):
    tables = stores.IngestTables(f"{scratch}/live")
    records = logs.topic_records(spark, sf_dir)
    gone = "publish_time >= '2025-10-31 22:00:00' AND publish_time < '2025-11-01 02:00:00'"
    add_batch(tables, records.where(f"NOT ({gone})"), 0)
    if states_written:
        stores.write_states(tables, logs.events(spark, sf_dir), F.lit(0))
    exact = keyed(logs.state_key_totals(spark, sf_dir), STATE_KEY)
    again = records.where("publish_time >= '2025-10-31 12:00:00' AND publish_time < '2025-11-01 12:00:00'")
    for _ in range(2):
        stores.restore_events(spark, tables, again)
        assert keyed(rollup.finalize_states(stores.current_states(spark, tables)), STATE_KEY) == exact
        assert stores.read_raw_events(spark, tables).count() == logs.events(spark, sf_dir).count()


def store_row(event_id, day, amount, month=10):
    # A stored event made up for this test.
    at = dt.datetime(2025, month, day)
    return (event_id, at, at, "order_topic", "order", "O1", "1", "Web", f'{{"amount": {amount}}}', 0)


def test_a_job_that_fails_before_the_switch_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    path = f"{scratch}/store"
    stores.provision_event_store(spark, spark.createDataFrame([store_row("a", 5, 1), store_row("b", 5, 2, 11)], RAW_EVENT), path)
    reader = layout.read_table(spark, path)
    new = spark.createDataFrame([store_row("a", 5, 7), store_row("c", 6, 3, 11)], RAW_EVENT)

    def fail(*args):
        raise RuntimeError("stopped")

    amounts = lambda df: sorted(r.payload_json for r in df.collect())
    before = amounts(reader)
    with monkeypatch.context() as m:
        m.setattr(layout, "_switch_months", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            stores.upsert_event_store(spark, path, new)
    assert amounts(layout.read_table(spark, path)) == before == ['{"amount": 1}', '{"amount": 2}']
    stores.upsert_event_store(spark, path, new)
    assert amounts(layout.read_table(spark, path)) == ['{"amount": 2}', '{"amount": 3}', '{"amount": 7}']
    assert amounts(reader) == before, "a reader that started earlier still has its version"


def test_two_jobs_that_change_one_month_do_not_lose_rows(spark, scratch):
    path = f"{scratch}/store"
    stores.provision_event_store(spark, spark.createDataFrame([store_row("a", 5, 1)], RAW_EVENT), path)
    _, before = layout._current_months(spark, path)
    stores.upsert_event_store(spark, path, spark.createDataFrame([store_row("b", 5, 2)], RAW_EVENT))
    version = next(iter(before["months"].values()))
    with pytest.raises(RuntimeError, match="another job"):
        layout._switch_months(spark, path, version, RAW_EVENT, before)


def test_added_rows_leave_the_stored_ones_where_they_are(spark, scratch):
    path = f"{scratch}/store"
    stores.provision_event_store(spark, spark.createDataFrame([store_row("a", 5, 1), store_row("b", 5, 2, 11)], RAW_EVENT), path)
    before, (_, old) = set(layout.read_table(spark, path).inputFiles()), layout._current_months(spark, path)
    newer = spark.createDataFrame([store_row("a", 5, 7), store_row(None, 6, 3)], RAW_EVENT).withColumn("ingest_time", F.col("ingest_time") + F.expr("INTERVAL 1 DAY"))
    stores.add_event_versions(spark, path, newer)
    amounts = lambda df: sorted(r.payload_json for r in df.collect())
    assert before < set(layout.read_table(spark, path).inputFiles())
    assert amounts(stores.read_event_store(spark, path)) == ['{"amount": 2}', '{"amount": 3}', '{"amount": 7}']
    with pytest.raises(RuntimeError, match="another job"):
        layout._switch_months(spark, path, old["months"]["202510"], RAW_EVENT, old)
    assert amounts(stores.compact_event_store(spark, path)) == ['{"amount": 2}', '{"amount": 3}', '{"amount": 7}']


def test_restored_events_are_added_without_rewriting_months(spark, sf_dir, scratch):
    tables = stores.IngestTables(f"{scratch}/live")
    records = logs.topic_records(spark, sf_dir)
    add_batch(tables, records.where("offset % 50 > 0"), 0)
    stores.restore_events(spark, tables, records)
    assert stores.read_raw_events(spark, tables).count() == logs.events(spark, sf_dir).count()
    assert 0 < layout.read_table(spark, tables.compacted_events).count() == logs.events(spark, sf_dir).where("offset % 50 = 0").count()
