"""Which fields message bodies carry, found by walking every decoded body."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ingest import decode, spread

FIELD_KEY = ["topic", "field", "json_type"]
JSON_TYPES = {str: "string", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def fields_of(text: str) -> set[tuple[str, str]]:
    """The (path, JSON type) pairs of one JSON object, with the keys of nested objects joined by dots.

    Arrays are named but not entered. Of a key that an object repeats, the last value counts.
    """
    found, open_objects = set(), [("", json.loads(text, parse_int=float))]
    while open_objects:
        prefix, values = open_objects.pop()
        for key, value in values.items():
            path = prefix + key
            found.add((path.encode("utf-8", "replace").decode(), JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((path + ".", value))
    return found


def _profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts and publish times of each field within a batch, so few rows leave the task."""
    for batch in batches:
        seen: dict[tuple, list] = {}
        for topic, at, text in zip(batch["topic"], batch["at"], batch["text"]):
            for field, json_type in fields_of(text):
                row = seen.setdefault((topic, field, json_type), [0, at, at])
                row[0] += 1
                row[1], row[2] = min(row[1], at), max(row[2], at)
        yield pd.DataFrame([(*k, *v) for k, v in seen.items()], columns=[*FIELD_KEY, "records", "first_at", "last_at"])


def field_profile(records: DataFrame) -> DataFrame:
    """Every field that the decoded bodies of a topic carry: its JSON types, its share of records, and when it was seen.

    Bodies that don't decode are left out, as are their records in the share. Objects are entered at any depth.
    """
    decoded = decode(spread(records)).where(F.col("_fields").isNotNull())
    bodies = decoded.select("topic", F.unix_micros("publish_time").alias("at"), F.col("_text").alias("text"))
    parts = bodies.mapInPandas(
        _profile_batches, "topic string, field string, json_type string, records bigint, first_at bigint, last_at bigint"
    )
    profile = parts.groupBy(*FIELD_KEY).agg(
        F.sum("records").alias("records"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    totals = decoded.groupBy("topic").agg(F.count(F.lit(1)).alias("decoded"))
    return profile.join(totals, "topic").select(
        *FIELD_KEY,
        "records",
        (F.col("records") / F.col("decoded")).alias("share"),
        F.timestamp_micros("first_at").alias("first_seen"),
        F.timestamp_micros("last_at").alias("last_seen"),
    )
