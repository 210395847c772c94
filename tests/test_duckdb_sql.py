import pytest

from tallyflow.plans import duckdb_sql, insights, logs, states, store, streams
from tests.compare import assert_same, duck

JOBS = {
    "accepted_events": logs.accepted_events,
    "state_key_totals": logs.state_key_totals,
    "channel_minute_kpis": states.channel_minute_kpis,
    "channel_minute_kpis_true_distinct": logs.channel_minute_kpis_true_distinct,
    "hourly_channel_kpis": states.hourly_channel_kpis,
    "daily_channel_kpis": states.daily_channel_kpis,
    "unique_users_per_minute": logs.unique_users_per_minute,
    "unique_orders_per_minute": logs.unique_orders_per_minute,
    "top_gmv_minutes": logs.top_gmv_minutes,
    "ingest_progress": states.ingest_progress,
    "partition_offset_progress": logs.partition_offset_progress,
    "raw_event_count": store.raw_event_count,
    "raw_event_count_deduped": store.raw_event_count_deduped,
    "duplicate_event_versions": store.duplicate_event_versions,
    "month_partition_counts": store.month_partition_counts,
    "event_id_restamps": store.event_id_restamps,
    "union_topic_logs": logs.union_topic_logs,
    "order_amount_by_source": logs.order_amount_by_source,
    "payment_status_counts": logs.payment_status_counts,
    "reject_reasons_hourly": logs.reject_reasons_hourly,
    "redelivery_audit": logs.redelivery_audit,
    "late_arrival_profile": logs.late_arrival_profile,
    "refund_heavy_minutes": logs.refund_heavy_minutes,
    "custom_dimension_rollup": logs.custom_dimension_rollup,
    "replay_inflation_audit": logs.replay_inflation_audit,
    "channel_minute_kpis_sketched": states.channel_minute_kpis_sketched,
    "metric_state_compaction": states.metric_state_compaction,
    "stream_minute_kpis_update": streams.stream_minute_kpis_update,
    "incremental_kpi_refresh": streams.incremental_kpi_refresh,
    "rebuild_states_from_store": store.rebuild_states_from_store,
    "monthly_backfill_sweep": store.monthly_backfill_sweep,
    "backfill_minute_range": store.backfill_minute_range,
    "channel_kpis_for_range": states.channel_kpis_for_range,
    "latest_unique_users": logs.latest_unique_users,
    "stream_reject_monitor": streams.stream_reject_monitor,
    "stream_resume_after_stop": streams.stream_resume_after_stop,
    "idempotent_batch_retry": streams.idempotent_batch_retry,
    "stream_late_event_revisions": streams.stream_late_event_revisions,
    "parse_event_times": logs.parse_event_times,
    "decode_message_bodies": logs.decode_message_bodies,
    "event_volume_forecast": insights.event_volume_forecast,
    "channel_value_variants": logs.channel_value_variants,
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql(spark, name, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, folder), duck(folder), duckdb_sql.statements()[name])


def test_every_statement_has_a_job():
    assert set(duckdb_sql.statements()) == set(JOBS)
