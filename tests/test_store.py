"""Jobs over the stored raw event table, and the laws of compaction, upserts and backfills."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.operators.store_events import events_from_store
from tallyflow.plans import logs, states, store
from tallyflow.schemas import RAW_EVENT_COLUMNS
from tallyflow.tables import stores
from tallyflow.tables.layout import read_table
from tests.plans import plan_text

KPI_KEY = ["time_window", "dimension_channel"]
STATE_KEY = ["time_window", "event_source", "event_type", "dimension_channel"]


def keyed(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def versions(rows):
    """Rows keyed by event key (null-id rows by their whole content) -> multiset of rows."""
    return Counter(tuple(r[c] for c in RAW_EVENT_COLUMNS) for r in rows)


def check_is_dedupe_of(result_rows, source_rows):
    """Each non-null key once, at its greatest ingest_time; every null-id row kept."""
    newest = {}
    for r in source_rows:
        if r.event_id is not None:
            k = (r.event_id, r.event_time)
            newest[k] = max(newest.get(k, r.ingest_time), r.ingest_time)
    keys = Counter((r.event_id, r.event_time) for r in result_rows if r.event_id is not None)
    assert set(keys) == set(newest) and max(keys.values()) == 1
    allowed = versions(source_rows)
    for r in result_rows:
        if r.event_id is not None:
            assert r.ingest_time == newest[(r.event_id, r.event_time)]
        assert allowed[tuple(r[c] for c in RAW_EVENT_COLUMNS)] > 0
    assert sum(r.event_id is None for r in result_rows) == sum(r.event_id is None for r in source_rows)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_dedupe_latest_keeps_newest_version(spark, folder, request):
    folder = request.getfixturevalue(folder)
    source = store.event_store(spark, folder).collect()
    result = store.dedupe_latest_events(spark, folder).collect()
    check_is_dedupe_of(result, source)
    again = stores.dedupe_latest(store.dedupe_latest_events(spark, folder)).collect()
    assert versions(again) == versions(result)
    count = store.raw_event_count_deduped(spark, folder).first().total_count
    assert count == len(result) <= store.raw_event_count(spark, folder).first().total_count


def test_raw_event_sample_rows_exist_in_the_store(spark, sf_dir):
    stored = Counter((r.dimension_channel, r.event_source) for r in store.event_store(spark, sf_dir).collect())
    got = Counter((r.dimension_channel, r.event_source) for r in store.raw_event_sample(spark, sf_dir).collect())
    assert sum(got.values()) == 5
    assert all(stored[k] >= n for k, n in got.items())


def test_compaction_equals_dedupe_and_is_idempotent(spark, odd_dir):
    source = store.event_store(spark, odd_dir).collect()
    path = store.provisioned_store(spark, odd_dir)
    once = stores.compact_event_store(spark, path).select(*RAW_EVENT_COLUMNS).collect()
    check_is_dedupe_of(once, source)
    twice = stores.compact_event_store(spark, path).select(*RAW_EVENT_COLUMNS).collect()
    assert versions(twice) == versions(once)
    assert {r.month for r in read_table(spark, path).select("month").distinct().collect()} == {
        t.year * 100 + t.month for t in {r.event_time for r in source}
    }


def test_upsert_equals_dedupe_of_store_plus_new_rows(spark, odd_dir):
    source = store.event_store(spark, odd_dir).collect()
    result = store.event_store_upsert(spark, odd_dir).collect()
    new = [r for r in result if r.ingest_time.year > 2025]
    assert new, "the run's rows carry a later ingest time"
    accepted = logs.accepted_events(spark, odd_dir).collect()
    new_keys = {(r.event_id, r.event_time) for r in accepted if r.event_id is not None}
    for r in result:
        if r.event_id is not None and (r.event_id, r.event_time) in new_keys:
            assert r.ingest_time.year > 2025
    assert Counter((r.event_id, r.event_time) for r in result if r.event_id is not None).most_common(1)[0][1] == 1
    old_nulls = sum(r.event_id is None for r in source)
    new_nulls = sum(r.event_id is None for r in accepted)
    assert sum(r.event_id is None for r in result) == old_nulls + new_nulls


def test_rebuild_and_sweep_agree_with_exact_totals_of_deduped_store(spark, sf_dir):
    deduped = events_from_store(stores.dedupe_latest(store.event_store(spark, sf_dir)))
    exact = keyed(rollup.state_totals(deduped), STATE_KEY)
    rebuilt = keyed(store.rebuild_states_from_store(spark, sf_dir), STATE_KEY)
    swept = keyed(store.monthly_backfill_sweep(spark, sf_dir), STATE_KEY)
    assert rebuilt == exact
    assert swept == exact


def test_backfill_replaces_only_the_range(spark, sf_dir):
    start, end = "2025-10-20 00:00:00", "2025-10-22 00:00:00"
    store_path, states_path = store.stored_with_states(spark, sf_dir)
    before = keyed(rollup.finalize_states(read_table(spark, states_path).drop("month")), STATE_KEY)
    store.backfill_range(spark, store_path, states_path, start, end)
    store.backfill_range(spark, store_path, states_path, start, end)
    after = keyed(rollup.finalize_states(read_table(spark, states_path).drop("month")), STATE_KEY)
    s, e = dt.datetime(2025, 10, 20), dt.datetime(2025, 10, 22)
    assert {k: v for k, v in after.items() if not s <= k[0] < e} == {k: v for k, v in before.items() if not s <= k[0] < e}
    deduped = events_from_store(stores.dedupe_latest(store.event_store(spark, sf_dir)))
    exact = keyed(rollup.state_totals(deduped.where((F.col("event_time") >= s) & (F.col("event_time") < e))), STATE_KEY)
    assert {k: v for k, v in after.items() if s <= k[0] < e} == exact
    kpis = keyed(store.backfill_minute_range(spark, sf_dir, start, end), KPI_KEY)
    assert kpis == keyed(rollup.channel_view(rollup.state_totals(
        deduped.where((F.col("event_time") >= s) & (F.col("event_time") < e)))), KPI_KEY)


def test_backfill_reads_only_overlapping_months(spark, sf_dir):
    _, states_path = store.stored_with_states(spark, sf_dir)
    from tallyflow.tables.layout import months_between_bounds

    plan = plan_text(read_table(spark, states_path).where(
        months_between_bounds("2025-10-31 22:00:00", "2025-11-01 02:00:00")))
    assert "PartitionFilters: [isnotnull(month" in plan and "202510" in plan and "202511" in plan


def test_state_compaction_keeps_results_and_is_idempotent(spark, sf_dir):
    exact = keyed(logs.state_key_totals(spark, sf_dir), STATE_KEY)
    tables = states.stored_states(spark, sf_dir)
    assert read_table(spark, tables.metric_states).where("kind = 'totals'").count() > len(exact), "partial states to compact"
    once = stores.compact_states(spark, tables)
    compacted = read_table(spark, tables.compacted_states).where("folded IS NULL")
    assert compacted.where("kind = 'totals'").count() == len(exact)
    assert compacted.count() == compacted.select(*STATE_KEY, "kind", "id").distinct().count(), "each id once for its key"
    assert keyed(rollup.finalize_states(once), STATE_KEY) == exact
    twice = stores.compact_states(spark, tables)
    compacted = read_table(spark, tables.compacted_states).where("folded IS NULL")
    assert compacted.where("kind = 'totals'").count() == len(exact)
    assert compacted.count() == compacted.select(*STATE_KEY, "kind", "id").distinct().count(), "each id once for its key"
    assert keyed(rollup.finalize_states(twice), STATE_KEY) == exact
    assert keyed(states.metric_state_compaction(spark, sf_dir), STATE_KEY) == exact


@pytest.mark.parametrize("batch", [-7, 99_999_999])
def test_batches_after_compaction_are_still_counted(spark, sf_dir, batch):
    events = logs.events(spark, sf_dir)
    tables = states.stored_states(spark, sf_dir)
    stores.compact_states(spark, tables)
    late = events.where(F.col("dimension_channel") == "Web")
    stores.write_states(tables, late, F.lit(batch).cast("long"))
    want = keyed(rollup.state_totals(events.unionByName(late)), STATE_KEY)
    got = keyed(rollup.finalize_states(stores.current_states(spark, tables)), STATE_KEY)
    assert got == want
    stores.compact_states(spark, tables)
    assert keyed(rollup.finalize_states(stores.current_states(spark, tables)), STATE_KEY) == want


def test_range_kpis_read_only_the_months_touched(spark, sf_dir):
    start, end = states.EXAMPLE_RANGE
    full = keyed(logs.kpi_view_exact(spark, sf_dir), KPI_KEY)
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    got = states.channel_kpis_for_range(spark, sf_dir, start, end)
    assert keyed(got, KPI_KEY) == {k: v for k, v in full.items() if s <= k[0] < e}
    plan = plan_text(got)
    assert "PartitionFilters" in plan and "202510" in plan and "202511" in plan


def test_batch_ingest_is_replaceable(spark, sf_dir, scratch):
    tables = stores.IngestTables(f"{scratch}/ingest")
    first = states.ingest_backlog(spark, sf_dir, tables)
    raw_once = stores.read_raw_events(spark, tables).count()
    totals = lambda: read_table(spark, tables.progress).select("batch_id", "accepted_total", "rejected_total").orderBy("batch_id").collect()
    before = totals()
    states.ingest_backlog(spark, sf_dir, tables)
    assert totals() == before
    assert stores.read_raw_events(spark, tables).count() == raw_once == first["accepted"]
    assert stores.read_rejects(spark, tables).count() == first["rejected"]
    last = read_table(spark, tables.progress).orderBy("batch_id").collect()[-1]
    assert (last.accepted_total, last.rejected_total) == (first["accepted"], first["rejected"])
    exact = keyed(logs.state_key_totals(spark, sf_dir), STATE_KEY)
    finalized = rollup.finalize_states(read_table(spark, tables.metric_states).drop("month", "batch_id"))
    assert keyed(finalized, STATE_KEY) == exact


def test_compaction_leaves_clean_months_untouched(spark, scratch):
    # Made-up store rows: October holds two versions of one event, November none.
    t = dt.datetime
    rows = [
        ("a", t(2025, 10, 5, 1), t(2025, 10, 5, 2), "order_topic", "order", "O1", "1", "Web", '{"amount": 1}', 0),
        ("a", t(2025, 10, 5, 1), t(2025, 10, 6, 2), "order_topic", "order", "O1", "1", "Web", '{"amount": 2}', 0),
        ("b", t(2025, 11, 5, 1), t(2025, 11, 5, 2), "order_topic", "order", "O2", "2", "Web", '{"amount": 3}', 0),
        (None, t(2025, 11, 6, 1), t(2025, 11, 6, 2), "order_topic", "order", "O3", "3", "Web", '{"amount": 4}', 0),
    ]
    from tallyflow.schemas import RAW_EVENT

    path = f"{scratch}/store"
    stores.provision_event_store(spark, spark.createDataFrame(rows, RAW_EVENT), path)
    def november_files():
        return sorted(f for f in read_table(spark, path).inputFiles() if "month=202511" in f)

    before = november_files()
    compacted = stores.compact_event_store(spark, path)
    assert before and november_files() == before
    assert sorted((r.event_id, r.payload_json) for r in compacted.collect() if r.event_id) == [
        ("a", '{"amount": 2}'), ("b", '{"amount": 3}')]
    assert compacted.count() == 3
