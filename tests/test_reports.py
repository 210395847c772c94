"""Report jobs against plain-Python versions computed record by record."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyflow.functions.channels import KNOWN_CHANNELS
from tallyflow.plans import logs, states
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def outcomes(sf_dir):
    rows = []
    for t in ("order_topic_log", "payment_topic_log"):
        rows.extend(pq.read_table(f"{sf_dir}/{t}.parquet").to_pylist())
    return [brute.classify(r) for r in rows]


@pytest.fixture(scope="module")
def accepted(outcomes):
    return [o for o in outcomes if o["reason"] is None]


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def minute(t):
    return naive(t).replace(second=0, microsecond=0)


def collect(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_order_amount_by_source(spark, sf_dir, accepted):
    want = defaultdict(lambda: {"orders": 0, "amount": 0.0, "gmv": 0.0})
    for e in accepted:
        if e["event_type"] == "order":
            w = want[e["source"]]
            w["orders"] += 1
            w["amount"] += e["amount"] or 0.0
            w["gmv"] += e["gmv"]
    got = collect(logs.order_amount_by_source(spark, sf_dir), ["source"])
    assert set(got) == {(k,) for k in want}
    for k, w in want.items():
        g = got[(k,)]
        assert g["orders"] == w["orders"]
        assert g["amount_sum"] == pytest.approx(round(w["amount"], 2))
        assert g["gmv_sum"] == pytest.approx(round(w["gmv"], 2))
        assert g["earns_gmv"] == (k in brute.GMV_SOURCES)


def test_channel_value_variants(spark, sf_dir, accepted):
    counts = Counter(e["dimension_channel"] for e in accepted if e["dimension_channel"] not in KNOWN_CHANNELS)
    got = collect(logs.channel_value_variants(spark, sf_dir), ["dimension_channel"])
    assert {k[0]: v["events"] for k, v in got.items()} == dict(counts)
    by_lower = {c.lower(): c for c in KNOWN_CHANNELS}
    for (channel,), row in got.items():
        trimmed = channel.strip().strip("​‌‍⁠﻿").strip().lower()
        assert row["close_to"] == by_lower.get(trimmed), channel


def test_custom_dimension_rollup_sums_to_state_totals(spark, sf_dir, accepted):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for e in accepted:
        region = e["obj"].get("region")
        fee = brute.amount_of(e["obj"], "shipping_fee") or 0.0
        key = (minute(e["event_time"]), e["topic"], e["event_type"], e["dimension_channel"],
               "N/A" if region is None else brute.as_text(region))
        w = want[key]
        w[0] += 1
        w[1] += e["gmv"]
        w[2] += fee
    got = collect(logs.custom_dimension_rollup(spark, sf_dir),
                  ["time_window", "event_source", "event_type", "dimension_channel", "region"])
    assert set(got) == set(want)
    for k, (n, gmv, fee) in want.items():
        assert got[k]["total_events_count"] == n
        assert got[k]["total_gmv_sum"] == pytest.approx(round(gmv, 2))
        assert got[k]["total_shipping_fee"] == pytest.approx(round(fee, 2))


def test_payment_status_counts(spark, sf_dir, accepted):
    want = defaultdict(lambda: {"n": 0, "users": set(), "d": []})
    for e in accepted:
        if e["event_type"] != "payment":
            continue
        data = e["obj"].get("data")
        status = data.get("status") if isinstance(data, dict) else None
        w = want[(naive(e["event_time"]).date(), "unknown" if status is None else brute.as_text(status))]
        w["n"] += 1
        w["users"].add(e["user_id"])
        d = data.get("duration_ms") if isinstance(data, dict) else None
        if isinstance(d, (int, float)) and not isinstance(d, bool):
            w["d"].append(d)
    got = collect(logs.payment_status_counts(spark, sf_dir), ["day", "status"])
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["payments"] == w["n"]
        assert got[k]["users"] == len(w["users"])
        if w["d"]:
            assert got[k]["avg_duration_ms"] == pytest.approx(sum(w["d"]) / len(w["d"]))
        else:
            assert got[k]["avg_duration_ms"] is None


def test_reject_reasons_hourly(spark, sf_dir, outcomes):
    total, rejected = Counter(), Counter()
    for o in outcomes:
        hour = naive(o["publish_time"]).replace(minute=0, second=0, microsecond=0)
        total[(hour, o["topic"])] += 1
        if o["reason"]:
            rejected[(hour, o["topic"], o["reason"])] += 1
    got = collect(logs.reject_reasons_hourly(spark, sf_dir), ["hour_window", "topic", "reason"])
    assert {k: v["rejected"] for k, v in got.items()} == dict(rejected)
    for k, v in got.items():
        assert v["share"] == pytest.approx(rejected[k] / total[k[:2]])


def test_redelivery_audit(spark, sf_dir, outcomes):
    want = {}
    for topic in {o["topic"] for o in outcomes}:
        mine = [o for o in outcomes if o["topic"] == topic]
        acc = [o for o in mine if o["reason"] is None]
        bodies = {hashlib.sha256(o["value"]).digest() for o in mine}
        want[topic] = {
            "records": len(mine),
            "distinct_bodies": len(bodies),
            "repeated_records": len(mine) - len(bodies),
            "accepted": len(acc),
            "distinct_event_keys": len({(o["event_id"], o["event_time"]) for o in acc if o["event_id"] is not None}),
            "null_id_events": sum(o["event_id"] is None for o in acc),
        }
    got = collect(logs.redelivery_audit(spark, sf_dir), ["topic"])
    assert {k[0]: {c: v[c] for c in want[k[0]]} for k, v in got.items()} == want


def test_late_arrival_profile(spark, sf_dir, accepted):
    def band(d):
        return "future" if d < 0 else "under_1m" if d < 60 else "under_1h" if d < 3600 else "under_1d" if d < 86400 else "over_1d"

    want = defaultdict(lambda: [0, 0, None])
    for e in accepted:
        pub, et = naive(e["publish_time"]), naive(e["event_time"])
        d = (pub - et).total_seconds()
        w = want[(e["topic"], band(d))]
        w[0] += 1
        w[1] += (pub.year, pub.month) != (et.year, et.month)
        w[2] = d if w[2] is None else max(w[2], d)
    got = collect(logs.late_arrival_profile(spark, sf_dir), ["topic", "band"])
    assert set(got) == set(want)
    for k, (n, other, mx) in want.items():
        assert (got[k]["events"], got[k]["other_month"]) == (n, other)
        assert got[k]["max_delay_s"] == pytest.approx(mx)


def test_replay_inflation_audit(spark, sf_dir, accepted):
    groups = defaultdict(list)
    for e in accepted:
        groups[(minute(e["event_time"]), e["dimension_channel"])].append(e)
    want = {}
    for k, evs in groups.items():
        first = {}
        for e in sorted(evs, key=lambda e: (e["topic"], e["partition"], e["offset"])):
            key = (e["event_id"], e["event_time"]) if e["event_id"] is not None else ("pos", e["topic"], e["partition"], e["offset"])
            first.setdefault(key, e["gmv"])
        extra = len(evs) - len(first)
        if extra > 0:
            dedup = round(sum(first.values()), 2)
            want[k] = (len(evs), len(first), extra, dedup, round(round(sum(e["gmv"] for e in evs), 2) - dedup, 2))
    got = collect(logs.replay_inflation_audit(spark, sf_dir), ["time_window", "dimension_channel"])
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["total_events_count"], g["distinct_events"], g["extra_events"]) == w[:3]
        assert g["gmv_deduped"] == pytest.approx(w[3])
        assert g["extra_gmv"] == pytest.approx(w[4], abs=1e-9)


def test_decode_message_bodies(spark, sf_dir, outcomes):
    got = collect(logs.decode_message_bodies(spark, sf_dir), ["topic", "partition", "offset"])
    assert len(got) == len(outcomes)
    for o in outcomes:
        g = got[(o["topic"], o["partition"], o["offset"])]
        obj = brute.decode(o["value"])[1]
        assert g["decoded"] == (obj is not None)
        if obj is None:
            assert g["event_time"] is None and g["has_event_time"] is None
            continue
        assert g["has_event_time"] == ("event_time" in obj)
        for k in ("event_id", "event_time", "event_type", "dimension_channel", "user_id", "order_id", "amount", "source"):
            v = obj.get(k)
            assert g[k] == (None if v is None else brute.as_text(v)), (k, g, obj)


def test_rejected_messages_keep_the_readable_body(spark, sf_dir, outcomes):
    want = {(o["topic"], o["partition"], o["offset"]): o for o in outcomes if o["reason"]}
    got = collect(states.rejected_messages(spark, sf_dir), ["topic", "partition", "offset"])
    assert set(got) == set(want)
    for k, o in want.items():
        assert got[k]["reason"] == o["reason"]
        assert got[k]["raw_value"] == o["value"].decode("utf-8", errors="replace")


def test_estimates_are_within_two_percent(spark, sf_dir):
    exact = collect(logs.unique_users_per_minute(spark, sf_dir), ["minute_window"])
    approx = collect(states.approx_unique_users_per_minute(spark, sf_dir), ["minute_window"])
    assert set(exact) == set(approx)
    for k, v in exact.items():
        n = v["unique_users_count"]
        assert abs(approx[k]["unique_users_count"] - n) <= max(1, 0.02 * n)


def test_sketched_kpis_equal_exact_kpis_at_this_scale(spark, sf_dir):
    exact = collect(logs.kpi_view_exact(spark, sf_dir), ["time_window", "dimension_channel"])
    sketched = collect(states.channel_minute_kpis_sketched(spark, sf_dir), ["time_window", "dimension_channel"])
    assert exact == sketched


def test_latest_unique_users_takes_newest_minutes(spark, sf_dir):
    everything = logs.unique_users_per_minute(spark, sf_dir).collect()
    newest = sorted(everything, key=lambda r: r.minute_window, reverse=True)[:3]
    got = logs.latest_unique_users(spark, sf_dir, limit=3).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in newest]
    with pytest.raises(ValueError):
        logs.latest_unique_users(spark, sf_dir, limit=0)


def test_refund_heavy_minutes_filter_the_view(spark, sf_dir):
    view = logs.kpi_view_exact(spark, sf_dir).collect()
    want = {(r.time_window, r.dimension_channel) for r in view
            if r.gmv_refund_rate_ratio > 1 or (r.total_gmv_sum <= 0 and r.total_refunded_order_count > 0)}
    got = {(r.time_window, r.dimension_channel) for r in logs.refund_heavy_minutes(spark, sf_dir).collect()}
    assert got == want and got
