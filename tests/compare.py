"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["order_topic_log", "payment_topic_log", "event_store", "outbox_events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(values, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in values)


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    got = rows([r.asDict() for r in spark_df.collect()], cols)
    res = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in res.description]
    want = rows([dict(zip(names, r)) for r in res.fetchall()], cols)
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:5]}; only in DuckDB: {list((want - got).items())[:5]}"
    )
