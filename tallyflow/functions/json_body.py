"""Message bodies: UTF-8 JSON objects, read key by key as text.

A body is parsed once into ``map<string,string>``: every top-level key maps to
its value as text (strings unquoted, numbers and nested objects as compact
JSON, JSON null as null). A map keeps an absent key apart from a key holding
null, which the event defaults depend on. Spark writes numbers anew (``12.50``
as ``12.5``); :func:`as_written` finds their own text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_SCHEMA = "map<string,string>"

# Strict JSON, as a standard JSON decoder reads it: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Key of the object that marks the end of a body while it is parsed.
_END = "end of body"


def body_text(value: Column) -> Column:
    """The body bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def readable_text(value: Column) -> Column:
    """The body bytes as text with invalid UTF-8 bytes replaced (for quarantine)."""
    return F.make_valid_utf8(value.cast("string"))


def body_fields(text: Column) -> Column:
    """Top-level key -> value text of a JSON object body; null unless the text is one object.

    The parser stops after the first value and ignores what follows. So the text is read as the first of two
    array elements, and counts only if the second is the end mark: then one object fills the whole text.
    """
    ended = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":0}}]')), f"array<{BODY_SCHEMA}>", JSON_OPTIONS)
    whole = F.filter(F.array(ended), lambda e: (F.size(e) == 2) & F.map_contains_key(F.get(e, F.lit(1)), F.lit(_END)))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def as_written(text: Column, key: str, value: Column) -> Column:
    """A field's value with a number as the body has it, such as ``12.50`` or ``1e3``.

    Only fractions and exponents can differ from what Spark writes. If the body has the value in another form only,
    that form is taken. A nested field of the same name does no harm, as it counts only if it has the same value.
    """
    forms = F.regexp_extract_all(text, F.lit(rf'"{key}"\s*:\s*"?(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(forms, lambda form: form.try_cast("double") == value.try_cast("double"))
    rewritten = value.rlike(r"^-?[0-9.]*[.E][0-9E.-]*$") & ~F.array_contains(forms, value)
    return F.when(rewritten, F.coalesce(F.get(same, F.lit(0)), value)).otherwise(value)


def has_key(fields: Column, key: str) -> Column:
    """True when the body holds the key, even with a JSON null value."""
    return F.coalesce(F.map_contains_key(fields, F.lit(key)), F.lit(False))


def field(fields: Column, key: str) -> Column:
    """The key's value as text; null when absent or JSON null."""
    return fields.getItem(key)


def text_or_default(fields: Column, key: str, if_absent: str, if_null: str) -> Column:
    """The key's text, with one default for an absent key and another for JSON null."""
    return F.when(~has_key(fields, key), F.lit(if_absent)).otherwise(
        F.coalesce(field(fields, key), F.lit(if_null))
    )


def nested_text(fields: Column, key: str, path: str) -> Column:
    """A value inside a nested object of the body, as text (``path`` like ``$.status``)."""
    return F.get_json_object(field(fields, key), path)
