"""Plain-Python versions of the ingest rules, record by record, used as an independent check.

They read bodies with the standard ``json`` module and times with
``datetime.fromisoformat``, restricted to the accepted forms.
"""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc
GMV_SOURCES = {"LowLoadTest", "HighLoadTest"}
_SHAPE = re.compile(r"^(\d{4}-\d{2}-\d{2}|\d{8}(?=T))([T ]\d{2}:?\d{2}.*)?$")


def decode(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None
    return text, obj if isinstance(obj, dict) else None


def parse_time(raw):
    """(utc datetime or None, status)."""
    if raw is None or raw == "":
        return None, "missing_event_time"
    if not isinstance(raw, str) or not _SHAPE.match(raw) or "W" in raw:
        return None, "bad_event_time"
    try:
        t = dt.datetime.fromisoformat(raw)
    except ValueError:
        return None, "bad_event_time"
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC), "ok"


def as_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def amount_of(obj, key="amount"):
    if key not in obj:
        return 0.0
    v = obj[key]
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def classify(record: dict) -> dict:
    """Outcome of one record: reason None for accepted events, with the event fields."""
    text, obj = decode(record["value"])
    out = {k: record[k] for k in ("topic", "partition", "offset", "publish_time")}
    out["value"] = record["value"]
    if obj is None:
        return {**out, "reason": "malformed_json"}
    t, status = parse_time(obj.get("event_time"))
    if status != "ok":
        return {**out, "reason": status, "event_time_utc": None}
    etype = obj.get("event_type")
    source = obj.get("source")
    amount = amount_of(obj)
    earns = etype == "order" and source in GMV_SOURCES
    refund = etype == "payment_refund"
    if (earns or refund) and amount is None:
        return {**out, "reason": "bad_amount"}

    def text_or(key, absent, null):
        if key not in obj:
            return absent
        v = obj[key]
        return null if v is None else as_text(v)

    return {
        **out,
        "reason": None,
        "event_time_utc": t,
        "event_id": None if obj.get("event_id") is None else as_text(obj["event_id"]),
        "event_time": t.replace(microsecond=0),
        "event_type": "None" if etype is None else as_text(etype),
        "dimension_channel": text_or("dimension_channel", "Unknown", "None"),
        "order_id": text_or("order_id", "", "None"),
        "user_id": text_or("user_id", "", "None"),
        "amount": amount,
        "gmv": amount if earns else 0.0,
        "refund_amount": amount if refund else 0.0,
        "payload_json": text,
        "source": None if source is None else as_text(source),
        "obj": obj,
    }
