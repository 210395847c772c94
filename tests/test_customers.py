"""Orders matched across topics, user histories and silent channels against plain loops over the same records."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tallyflow.plans import logs, store
from tests import brute

NO_ID = ("", "None")
CHANNELS = ("Web", "Mobile_App", "Retail_Store", "Partner_API")


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return [r.asDict() for r in logs.topic_records(spark, folder).collect()]


@pytest.fixture(scope="module")
def events(records):
    return [e for e in map(brute.classify, records) if e["reason"] is None]


@pytest.fixture(scope="module")
def stored(spark, folder):
    return [r.asDict() for r in store.event_store(spark, folder).collect()]


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def position(e):
    return e["publish_time"], e["topic"], e["partition"], e["offset"]


def counted_once(events):
    last = {}
    for e in sorted(events, key=position):
        last[(e["event_id"], e["event_time"]) if e["event_id"] is not None else position(e)] = e
    return list(last.values())


def plain_orders(events):
    found = {}
    for e in counted_once(events):
        if e["order_id"] not in NO_ID and e["event_type"] in ("order", "payment", "payment_refund"):
            row = found.setdefault(e["order_id"], {"orders": [], "payment": [], "payment_refund": []})
            data = e["obj"].get("data")
            if e["event_type"] == "order":
                row["orders"].append((naive(e["event_time"]), e["topic"], e["partition"], e["offset"], e["dimension_channel"], e["amount"]))
            elif e["event_type"] == "payment_refund" or (isinstance(data, dict) and data.get("status") == "success"):
                row[e["event_type"]].append(e["amount"] or 0)
    rows = {}
    for order_id, row in found.items():
        first = min(row["orders"], key=lambda o: o[:4]) if row["orders"] else (None,) * 6
        paid, amount = sum(row["payment"]), first[5]
        rows[order_id] = (first[0], first[4], amount, len(row["payment"]), paid, len(row["payment_refund"]), sum(row["payment_refund"]), None if amount is None else amount - paid)
    return rows


def test_orders_are_matched_with_payments_and_refunds(spark, folder, events):
    want = plain_orders(events)
    got = {r.order_id: tuple(r)[1:] for r in logs.order_payment_reconciliation(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert any(w[3] for w in want.values()) and any(w[0] is None for w in want.values())
    for order_id, row in want.items():
        assert got[order_id][:2] == row[:2] and got[order_id][2:] == pytest.approx(row[2:], abs=0.0051), order_id


def test_refunds_are_traced_to_the_day_of_their_order(spark, folder, events):
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for time, channel, amount, _, _, refunds, refunded, _ in plain_orders(events).values():
        if time is not None:
            row = want[time.date(), channel]
            for i, more in enumerate((1, refunds > 0, amount or 0, refunded)):
                row[i] += more
    got = {(r.order_day, r.dimension_channel): r for r in logs.refund_rate_by_order_day(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (orders, refunded, amount, back) in want.items():
        r = got[key]
        assert (r.orders, r.refunded_orders, r.order_amount, r.refunded_amount) == pytest.approx((orders, refunded, amount, back), abs=0.01)
        assert r.refunded_order_share == refunded / orders
        assert r.refunded_amount_share == pytest.approx(r.refunded_amount / r.order_amount if r.order_amount > 0 else 0)


def test_retention(spark, folder, events, stored):
    days = defaultdict(set)
    for e in events + stored:
        if e["user_id"] not in NO_ID:
            days[e["user_id"]].add(naive(e["event_time"]).date())
    active = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    rows = store.user_retention_by_first_day(spark, folder).collect()
    assert {(r.first_day, r.day_number): r.active_users for r in rows} == active
    assert all(r.cohort_users == active[r.first_day, 0] and r.retained_share == r.active_users / r.cohort_users for r in rows)
    assert sum(r.cohort_users for r in rows if r.day_number == 0) == len(days)


def test_lifetime_value_counts_each_event_once(spark, folder, events, stored):
    copies, rows = {}, []
    for s in sorted(stored, key=lambda s: (s["ingest_time"], s["payload_json"].encode(), s["user_id"].encode())):
        _, body = brute.decode(s["payload_json"].encode())
        amount, kind = brute.amount_of(body) or 0, body.get("event_type")
        earns = kind == "order" and body.get("source") in brute.GMV_SOURCES
        row = (s["user_id"], naive(s["event_time"]), kind, amount if earns else 0, amount if kind == "payment_refund" else 0)
        copies[(s["event_id"], row[1]) if s["event_id"] is not None else len(copies)] = row
    for e in sorted(events, key=position):
        row = (e["user_id"], naive(e["event_time"]), e["event_type"], e["gmv"], e["refund_amount"])
        copies[(e["event_id"], row[1]) if e["event_id"] is not None else position(e)] = row
    want = {}
    for user, at, kind, gmv, refund in copies.values():
        if user not in NO_ID:
            w = want.setdefault(user, [at, at, 0, 0.0, 0, 0.0])
            want[user] = [min(w[0], at), max(w[1], at), w[2] + (kind == "order"), w[3] + gmv, w[4] + (kind == "payment_refund"), w[5] + refund]
    got = {r.user_id: list(r)[1:] for r in store.user_lifetime_value(spark, folder).collect()}
    assert got.keys() == want.keys()
    for user, row in want.items():
        assert got[user][:2] == row[:2] and got[user][2:] == pytest.approx([*row[2:], row[3] - row[5]], abs=0.011), user


@pytest.mark.parametrize("min_minutes", [1, 10, 2000])
def test_silent_spells_equal_a_walk_over_all_minutes(spark, folder, records, events, min_minutes):
    minute = lambda t: naive(t).replace(second=0, microsecond=0)
    first, last = minute(min(r["publish_time"] for r in records)), minute(max(r["publish_time"] for r in records))
    heard = {(e["dimension_channel"], minute(e["event_time"])) for e in events}
    want, step = set(), dt.timedelta(minutes=1)
    for channel in CHANNELS:
        at = start = first
        while at <= last + step:
            if at > last or (channel, at) in heard:
                if (at - start) / step >= min_minutes:
                    want.add((channel, start, at, int((at - start) / step)))
                start = at + step
            at += step
    assert set(map(tuple, logs.silent_channel_spells(spark, folder, min_minutes).collect())) == want


def test_a_channel_without_events_is_silent_throughout(spark):
    from tallyflow.operators.reports import silent_spells

    at = lambda day, hour, minute: dt.datetime(2025, 11, day, hour, minute, 30)
    records = spark.createDataFrame([(at(1, 10, 0),), (at(4, 9, 59),)], "publish_time timestamp")
    events = spark.createDataFrame([("Web", at(1, 10, 5)), ("Web", at(4, 9, 59)), ("web", at(2, 0, 0)), ("Web", at(9, 0, 0))], "dimension_channel string, event_time timestamp")
    got = sorted(map(tuple, silent_spells(events, records, 5, ["Web", "Retail_Store"]).collect()))
    start, end = dt.datetime(2025, 11, 1, 10, 0), dt.datetime(2025, 11, 4, 10, 0)
    five = dt.timedelta(minutes=5)
    assert got == [("Retail_Store", start, end, 4320), ("Web", start, start + five, 5), ("Web", start + five + five / 5, end - five / 5, 4313)]
    assert silent_spells(events, records.limit(0), 5).collect() == []
