"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import WHITE, broadcast_if_small, carry, restore
from tallyflow.tables.layout import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _line_hash(line: Column, min_chars: int) -> Column:
    """64-bit hash of a line without outer white space, A-Z lower-cased; null for a shorter line.

    ``lower`` is fast and equals the A-Z rule on ASCII lines; other lines take the slower ``translate``.
    """
    key = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    folded = F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, UPPER.lower()))
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(folded))


def _without(lines: str, lost: str) -> Column:
    """The lines that aren't at a lost position. The positions are in order, so one pass makes a mark for each line."""
    before = F.concat(F.array(F.lit(-1)), F.col(lost))
    ends = F.concat(F.col(lost), F.array(F.size(lines)))
    marks = F.flatten(F.zip_with(before, ends, lambda b, e: F.concat(F.array_repeat(F.lit(False), e - b - 1), F.array(F.lit(True)))))
    return F.array_compact(F.zip_with(F.col(lines), marks, lambda line, gone: F.when(~gone, line)))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that ``min_docs`` or more documents hold.

    The document with the largest id keeps all its copies of such a line; every other document loses all of
    its copies. The remaining lines stay in order, joined by a line feed. Returns the input's columns with the
    text replaced, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared by a 64-bit hash, so only the hashes are shuffled for counting: first by (line, id),
    which spreads a line that a third of all documents hold, then as partial counts by line. The shared lines are
    stored before they are joined back: few are broadcast, and with many, Spark can split the rows of a common one.
    A text loses its lines by position, in time that grows with its length, however many lines it loses. A null or empty
    text is one empty line. Rows without an id don't count as documents and keep their text. Rows that repeat
    an id count once and each lose their own shared lines. An empty table gives an empty result.
    """
    hashes = lambda text: F.transform(F.split(text, "\n", -1), lambda l: _line_hash(l, min_chars))
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.where(F.col(id_col).isNotNull())
    held = named.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.array_compact(hashes(text)))).alias("line"))
    shared = held.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    # The text's own hash is taken before its lines are exploded, so once a text and not once a line.
    hashed = named.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("body"), hashes(text).alias("hashes"))
    places = hashed.select("id", "body", F.posexplode("hashes").alias("at", "line"))
    losses = (
        places.where(F.col("line").isNotNull())
        .join(broadcast_if_small(cut_lineage(shared)), "line")
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "body")
        .agg(F.sort_array(F.collect_set("at")).alias("lost"))
    )
    rows = carry(docs, id=F.col(id_col), body=F.xxhash64(text), text=text).join(losses, ["id", "body"], "left")
    lines = F.split("text", "\n", -1)
    rows = rows.select("_row", "lost", lines.alias("lines"))
    return restore(
        rows,
        **{
            text_col: F.array_join(F.when(F.col("lost").isNull(), F.col("lines")).otherwise(_without("lines", "lost")), "\n"),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long"),
        },
    )


def shared_line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    return drop_shared_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
