"""The profile of body fields against expected rows and a recursive walk over the logs."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyflow.operators.body_fields import field_profile
from tallyflow.plans import logs
from tallyflow.schemas import TOPIC_RECORD
from tests import brute


def test_nested_repeated_and_escaped_keys(spark):
    bodies = [  # made up for the test
        b'{"a": 1, "b": {"c": [1, {"x": 2}], "d": {}}, "a": "last"}',
        b' {"b.d":{},"\\u0062":{"c":null,"d":{"e":true}}} ',
        b'{"a": ' + b"9" * 900 + b"}",
        b'{"a": 1} {"b": 2}', b"[1]", b"\xff", b"", None, b"{}",
    ]
    at = lambda i: dt.datetime(2025, 10, 1, 0, i)
    records = spark.createDataFrame([("t", 0, i, at(i), b) for i, b in enumerate(bodies)], TOPIC_RECORD)
    got = {(r["field"], r["json_type"]): (r["records"], r["share"], r["first_seen"], r["last_seen"]) for r in field_profile(records).collect()}
    one, both = (1, 0.25, at(0), at(0)), (2, 0.5, at(0), at(1))
    second = (1, 0.25, at(1), at(1))
    assert got == {
        ("a", "string"): one, ("a", "number"): (1, 0.25, at(2), at(2)), ("b", "object"): both, ("b.c", "array"): one,
        ("b.c", "null"): second, ("b.d", "object"): both, ("b.d.e", "boolean"): second,
    }
    assert field_profile(records.limit(0)).count() == 0


def walk(value, path=""):
    names = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    for key, inner in value.items():
        yield path + key, names[type(inner)]
        if type(inner) is dict:
            yield from walk(inner, f"{path}{key}.")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_profile_of_the_logs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found, decoded = defaultdict(list), defaultdict(int)
    for table in ("order_topic_log", "payment_topic_log"):
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            _, body = brute.decode(r["value"])
            if body is not None:
                decoded[r["topic"]] += 1
                for key in set(walk(body)):
                    found[r["topic"], *key].append(r["publish_time"].replace(tzinfo=None))
    want = {k: (len(v), len(v) / decoded[k[0]], min(v), max(v)) for k, v in found.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in logs.payload_field_profile(spark, folder).collect()}
    assert got == want
