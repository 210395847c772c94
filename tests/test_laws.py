"""Laws that hold whatever the batching, and plan properties of the jobs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.plans import logs, states, store
from tests.plans import plan_text

STATE_KEY = ["time_window", "event_source", "event_type", "dimension_channel"]


@pytest.fixture(scope="module")
def events(spark, sf_dir):
    cached = logs.events(spark, sf_dir).cache()
    yield cached
    cached.unpersist()


@pytest.fixture(scope="module")
def exact(events):
    return {tuple(r[k] for k in STATE_KEY): r.asDict() for r in rollup.state_totals(events).collect()}


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(logs.unique_users_per_minute(spark, sf_dir))
    assert "ReadSchema: struct<value:binary>" in plan


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.integers(min_value=1, max_value=50), seed=st.integers(min_value=0, max_value=10_000))
def test_any_split_into_batches_finalizes_to_the_same_states(events, exact, batches, seed):
    batch = (F.abs(F.xxhash64("topic", "partition", "offset", F.lit(seed))) % batches).cast("long")
    merged = rollup.finalize_states(rollup.build_states(events, batch=batch))
    assert {tuple(r[k] for k in STATE_KEY): r.asDict() for r in merged.collect()} == exact


def test_distinct_counts_of_a_busy_minute_are_exact(spark):
    busy = spark.range(200_000).selectExpr(
        "timestamp'2025-10-15 10:05:00' AS event_time", "'order_topic' AS topic", "'order' AS event_type", "'Web' AS dimension_channel",
        "cast(id AS string) AS user_id", "cast(id % 70000 AS string) AS order_id", "1.0D AS gmv", "0.0D AS refund_amount",
    )
    batches = rollup.build_states(busy, batch=F.col("user_id").cast("long") % 3)
    row = rollup.finalize_states(batches).first()
    assert (row.total_events_count, row.total_gmv_sum, row.unique_users_count, row.unique_orders_count) == (200_000, 200_000.0, 200_000, 70_000)


def test_no_python_in_any_plan(spark, sf_dir):
    jobs = [logs.state_key_totals, logs.channel_minute_kpis_true_distinct, logs.replay_inflation_audit,
            logs.payment_status_counts, logs.custom_dimension_rollup, states.channel_minute_kpis_sketched,
            store.dedupe_latest_events, store.duplicate_event_versions]
    for job in jobs:
        plan = plan_text(job(spark, sf_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_latest_minutes_plan_a_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(logs.latest_unique_users(spark, sf_dir))


def test_dedupe_drops_old_versions_before_the_shuffle(spark, sf_dir):
    plan = plan_text(store.dedupe_latest_events(spark, sf_dir))
    assert plan.index("WindowGroupLimit") < plan.rindex("WindowGroupLimit")
