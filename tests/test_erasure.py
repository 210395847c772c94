"""Erasure of users from the stored events and states, against plain-Python expectations."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyflow.operators import rollup
from tallyflow.operators.store_events import events_from_store
from tallyflow.plans import store
from tallyflow.schemas import RAW_EVENT_COLUMNS, STATE_KEY
from tallyflow.tables import erasure, stores
from tallyflow.tables.layout import read_table


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*RAW_EVENT_COLUMNS).collect())


def stored_states(spark, path) -> dict:
    return {tuple(r[k] for k in STATE_KEY): r for r in rollup.finalize_states(read_table(spark, path).drop("month")).collect()}


def erased_by_hand(rows: Counter, users) -> Counter:
    """The rows with ids and body of the users blanked."""
    out = Counter()
    for row, n in rows.items():
        r = dict(zip(RAW_EVENT_COLUMNS, row))
        if r["user_id"] in users:
            r |= {"user_id": "", "order_id": "", "payload_json": "{}", "is_deleted": 1}
        out[tuple(r.values())] += n
    return out


def test_erased_users_leave_no_trace_and_other_minutes_stay(spark, sf_dir):
    stored = store.event_store(spark, sf_dir)
    users = [r["user_id"] for r in stored.where("user_id NOT IN ('', 'None')").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(2).collect()]
    store_path, states_path = store.stored_with_states(spark, sf_dir)
    before_rows, before_states = counted(read_table(spark, store_path)), stored_states(spark, states_path)

    assert erasure.erase_users(spark, store_path, states_path, [*users, "", "None"]) == []
    rows, states = counted(read_table(spark, store_path)), stored_states(spark, states_path)
    assert rows == erased_by_hand(before_rows, users) != before_rows

    minutes = {r[0] for r in stored.where(F.col("user_id").isin(users)).select(rollup.minute()).distinct().collect()}
    assert {k: v for k, v in states.items() if k[0] not in minutes} == {k: v for k, v in before_states.items() if k[0] not in minutes}
    left = read_table(spark, store_path).where("is_deleted = 0")
    exact = rollup.state_totals(events_from_store(stores.dedupe_latest(left))).collect()
    assert {k: v for k, v in states.items() if k[0] in minutes} == {tuple(r[k] for k in STATE_KEY): r for r in exact if r["time_window"] in minutes}

    # No file of either table still has the users, replaced months included.
    for path, column in ((store_path, "user_id"), (states_path, "id")):
        files = list(Path(path.removeprefix("file:")).rglob("*.parquet"))
        assert files and not any(set(pq.read_table(f, columns=[column])[column].to_pylist()) & set(users) for f in files)

    erasure.erase_users(spark, store_path, states_path, users)
    assert (counted(read_table(spark, store_path)), stored_states(spark, states_path)) == (rows, states), "erasing again changes nothing"


def test_one_after_the_other_equals_both_together(spark, odd_dir):
    users = [r["user_id"] for r in store.event_store(spark, odd_dir).where("user_id NOT IN ('', 'None')").select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    path, states_path = store.stored_with_states(spark, odd_dir)
    for user in users:
        erasure.erase_users(spark, path, states_path, [user])
    assert counted(read_table(spark, path)) == counted(store.erase_user_events(spark, odd_dir, users))
