"""Amounts, GMV and refund attribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.json_body import field, has_key

# Producer sources whose orders earn GMV, matched exactly (case and spaces count).
GMV_SOURCES = ("LowLoadTest", "HighLoadTest")
ORDER = "order"
REFUND = "payment_refund"


# A decimal number, with an exponent as JSON allows; no "NaN", "Infinity", hexadecimal or type suffix.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def amount_from(fields: Column, key: str = "amount") -> Column:
    """A top-level number or numeric text; 0 when the key is absent, null for JSON null or other text."""
    text = field(fields, key)
    return F.when(~has_key(fields, key), F.lit(0.0)).when(text.rlike(NUMBER), text.try_cast("double"))


def earns_gmv(event_type: Column, source: Column) -> Column:
    return F.coalesce((event_type == ORDER) & source.isin(*GMV_SOURCES), F.lit(False))


def is_refund(event_type: Column) -> Column:
    return F.coalesce(event_type == REFUND, F.lit(False))


def gmv(event_type: Column, source: Column, amount: Column) -> Column:
    return F.when(earns_gmv(event_type, source), amount).otherwise(F.lit(0.0))


def refund_amount(event_type: Column, amount: Column) -> Column:
    return F.when(is_refund(event_type), amount).otherwise(F.lit(0.0))


def needs_amount(event_type: Column, source: Column) -> Column:
    """GMV and refunds are read from the amount, so those events need one."""
    return earns_gmv(event_type, source) | is_refund(event_type)


def cents(total: Column) -> Column:
    """Money sums are reported rounded to two decimals."""
    return F.round(total, 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))
