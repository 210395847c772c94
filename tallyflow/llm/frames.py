"""Helpers the text jobs share: carrying whole rows, replacing columns, sizing small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
WHITE = " \t\n\x0b\f\r"
ROW = "_row"


def carry(docs: DataFrame, **named: Column) -> DataFrame:
    """The whole input row in one struct beside the named columns.

    Columns that a job works with can then never clash with those of the input.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW), *[c.alias(n) for n, c in named.items()])


def restore(df: DataFrame, **results: Column) -> DataFrame:
    """The carried columns with ``results`` in place of those of the same name, or after them."""
    inner = df.schema[ROW].dataType.names
    taken = {n.lower(): n for n in results}
    kept = [results[taken[c.lower()]].alias(c) if c.lower() in taken else F.col(f"{ROW}.`{c}`") for c in inner]
    there = {c.lower() for c in inner}
    return df.select(*kept, *[c.alias(n) for n, c in results.items() if n.lower() not in there])


def broadcast_if_small(stored: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a stored table for broadcast when it has few rows; leave the choice of join to Spark otherwise.

    ``stored`` must be cheap to count: a checkpoint or a table.
    """
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def word_count(text: Column) -> Column:
    return F.when(text.isNull(), F.lit(0)).otherwise(F.regexp_count(text, F.lit(WORD))).cast("long")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, chosen by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
