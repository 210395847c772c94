"""Outbox encoding, anomaly flags, forecasts, latency, provisioning and ad hoc SQL."""

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyflow.operators import insights
from tallyflow.plans import insights as insight_plans
from tallyflow.plans import logs, outbox, store

UTC = dt.timezone.utc


def test_encoded_messages_carry_every_non_null_field(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/outbox_events.parquet").to_pylist()
    got = outbox.outbox_encode_messages(spark, odd_dir).collect()
    assert len(got) == len(rows)
    by_id = defaultdict(list)
    for m in got:
        by_id[m.event_id].append(m)
    for r in rows:
        m = by_id[r["event_id"]][0]
        body = json.loads(m.value)
        assert m.topic == ("order_topic" if r["event_type"] == "order" else "payment_topic")
        t = r["event_time"].astimezone(UTC)
        assert body["event_time"] == t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        for k in ("event_id", "user_id", "event_type", "dimension_channel", "order_id", "amount", "source"):
            if r[k] is None:
                assert k not in body
            else:
                assert body[k] == r[k]
        data = {k: v for k, v in (r["data"] or {}).items() if v is not None}
        assert body.get("data") == (data or None)


def test_round_trip_has_no_differences(spark, odd_dir, sf_dir):
    assert outbox.outbox_roundtrip_check(spark, odd_dir).count() == 0
    assert outbox.outbox_roundtrip_check(spark, sf_dir).count() == 0


def test_anomaly_flags_find_a_spike(spark):
    # Made-up KPI rows: a steady channel with one burst minute.
    base = dt.datetime(2025, 10, 1)
    rows = [(base + dt.timedelta(minutes=i), "Web", 10 + (i % 3), 100.0 + (i % 5), 0.0) for i in range(200)]
    rows.append((base + dt.timedelta(minutes=500), "Web", 400, 9000.0, 0.0))
    kpis = spark.createDataFrame(
        rows, "time_window timestamp, dimension_channel string, total_events_count bigint, total_gmv_sum double, "
              "gmv_refund_rate_ratio double")
    flagged = insights.anomaly_flags(kpis).collect()
    assert [r.time_window for r in flagged] == [base + dt.timedelta(minutes=500)]
    assert set(flagged[0].flags) == {"events", "gmv"}


def test_forecast_is_the_same_hour_mean_of_the_last_week(spark, sf_dir):
    events = logs.events(spark, sf_dir).select("event_time", "dimension_channel", "gmv").collect()
    series = defaultdict(lambda: [0, 0.0])
    for e in events:
        h = e.event_time.replace(minute=0, second=0, microsecond=0)
        series[(e.dimension_channel, h)][0] += 1
        series[(e.dimension_channel, h)][1] += e.gmv
    newest = max(h for _, h in series)
    last = {c: newest for c, _ in series}
    got = {(r.dimension_channel, r.hour_window): r for r in insight_plans.event_volume_forecast(spark, sf_dir).collect()}
    assert len(got) == 6 * len(last)
    for c, lh in last.items():
        for step in range(1, 7):
            target = lh + dt.timedelta(hours=step)
            past = [(ch, h) for (ch, h) in series if ch == c and h > lh - dt.timedelta(days=7) and h.hour == target.hour]
            events_mean = sum(series[k][0] for k in past) / 7
            gmv_mean = sum(series[k][1] for k in past) / 7
            row = got[(c, target)]
            assert row.forecast_events == pytest.approx(events_mean)
            assert row.forecast_gmv == pytest.approx(round(gmv_mean, 2), abs=0.011)


def test_latency_check_covers_every_record(spark, sf_dir):
    rows = insight_plans.ingest_latency_check(spark, sf_dir).collect()
    total = pq.read_metadata(f"{sf_dir}/order_topic_log.parquet").num_rows + pq.read_metadata(
        f"{sf_dir}/payment_topic_log.parquet").num_rows
    assert sum(r.records for r in rows) == total
    assert all(r.seconds_to_queryable > 0 and not math.isnan(r.seconds_to_queryable) for r in rows)


def test_latency_counts_from_publishing_and_batches_take_what_has_arrived(spark, scratch):
    # Made-up records, published all at once: later batches have waited for those before them.
    records = spark.range(60_000).selectExpr(
        "'order_topic' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(1761900000 + id) AS publish_time", "CAST('{}' AS BINARY) AS value")
    records.write.parquet(f"{scratch}/order_topic_log.parquet")
    records.limit(0).write.parquet(f"{scratch}/payment_topic_log.parquet")
    rows = sorted(insight_plans.ingest_latency_check(spark, scratch, replay_seconds=0).collect(), key=lambda r: r.batch_id)
    assert len(rows) == 4 and sum(r.records for r in rows) == 60_000
    waits = [r.seconds_to_queryable for r in rows]
    assert 0 < waits[0] and waits == sorted(waits)


def test_silent_channels_are_forecast_from_the_newest_hour(spark):
    rows = [("live", dt.datetime(2025, 10, d, 5), 7, 70.0) for d in range(1, 15)] + [("dead", dt.datetime(2025, 10, 1, 6), 9, 9.0)]
    series = spark.createDataFrame(rows, "dimension_channel string, hour_window timestamp, events long, gmv double")
    got = {(r.dimension_channel, r.hour_window): r.forecast_events for r in insights.seasonal_forecast(series, horizon_hours=24).collect()}
    assert min(h for _, h in got) == dt.datetime(2025, 10, 14, 6)
    assert got["live", dt.datetime(2025, 10, 15, 5)] == 7 and {n for (c, _), n in got.items() if c == "dead"} == {0}


def test_tables_that_exist_are_kept(spark, odd_dir, sf_dir, scratch):
    first = sorted(insight_plans.provision_tables_and_views(spark, odd_dir, scratch).collect())
    assert sorted(insight_plans.provision_tables_and_views(spark, sf_dir, scratch).collect()) == first


def test_provisioned_tables_and_ad_hoc_sql(spark, sf_dir):
    listing = {r.name: r for r in insight_plans.provision_tables_and_views(spark, sf_dir).collect()}
    assert listing["raw_events"].rows == store.raw_event_count(spark, sf_dir).first().total_count
    assert listing["raw_events"].partitioned_by == "month"
    sql = "SELECT sum(total_events_count) AS n FROM metrics_aggregated_minutely"
    assert insight_plans.ad_hoc_event_sql(spark, sf_dir, sql).first().n == listing["raw_events"].rows
