"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import broadcast_if_small, carry, restore, word_count
from tallyflow.tables.layout import cut_lineage

SLICES = 4096

# A document twice as long is 2 ** 0.25 = 1.19 times as likely to be taken: long texts carry more connected prose.
LENGTH_POWER = 0.25


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, split by weight.

    ``sizes`` has a row for each source (source, source_size). The weights go to the sources in order of
    name, over and over, a null source last. A target stops at ``max_repeats`` times its source's size and
    the excess goes to the others by weight. With sources in order of cap / weight, those that stop are the
    first ones, so one running sum finds the level that the others share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sizes = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", pick)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(1))
    capped_before = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    total = F.sum("source_size").over(all_rows) * F.lit(float(share))
    sizes = sizes.withColumns({"level": (total - capped_before) / weight_left, "order": F.row_number().over(by_room)})
    # The first source with room for its share sets the level; those before it stop at their caps.
    open_at = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.struct("order", "level"))
    sizes = sizes.withColumn("open", F.min(open_at).over(all_rows))
    stops = F.col("open").isNull() | (F.col("order") < F.col("open.order"))
    target = F.when(stops, F.col("cap")).otherwise(F.col("open.level") * F.col("weight"))
    return sizes.select("source", "source_size", target.alias("target"))


def _length_class(size: Column) -> Column:
    """Texts of 0 and 1 words, 2 and 3, 4 to 7 and so on."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def copies_by_length(words: DataFrame, max_repeats: float, length_power: float) -> DataFrame:
    """For each source, the copies that it owes a document of each length class, on average.

    ``words`` has a row for each source and class (source, source_size, target, class, words). Copies grow with length
    until they stop at ``max_repeats``, and all classes together give the source's target. The longest
    classes stop first, so a running sum over the few classes of a source finds the level that the others share.
    """
    longest_first = Window.partitionBy("source").orderBy(F.col("class").desc())
    longer = F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    likelier = F.pow(F.lit(2.0), F.col("class") * F.lit(float(length_power)))
    weight_left = F.sum(F.col("words") * likelier).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(weight_left > 0, (F.col("target") - longer * F.lit(float(max_repeats))) / weight_left)
    # The longest class with room below the limit sets the level; without one, all classes are at the limit.
    has_room = F.col("level") * likelier < F.lit(float(max_repeats))
    found = F.max(F.when(has_room, F.struct("class", "level"))).over(Window.partitionBy("source"))["level"]
    rates = words.withColumn("level", level).withColumn("found", found)
    rate = F.least(F.coalesce(F.col("found") * likelier, F.lit(float(max_repeats))), F.lit(float(max_repeats)))
    return (
        rates.withColumn("rate", F.when(F.col("source_size") > 0, rate).otherwise(F.lit(0.0)))
        .groupBy("source", "source_size", "target")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("class", "rate"))).alias("rates"),
            (F.first("target") - F.sum(_whole(F.col("rate")) * F.col("words"))).alias("owed"),
        )
    )


def _whole(rate: Column) -> Column:
    return F.floor(rate + F.lit(1e-12))


def _uniform(seed: int) -> Column:
    """A number in (0, 1) drawn from the document's id, the same in every run."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2,
    length_power: float = LENGTH_POWER,
    seed: int = 17,
) -> DataFrame:
    """How many copies of each document a mix takes so that every source comes near its target.

    A source owes each of its documents a number of copies that grows with the document's length (to the power
    ``length_power``), up to ``max_repeats``. The whole copies are certain, and the rest is the document's inclusion
    probability p. Pareto order sampling ranks the documents of a source by the odds of a random number over the odds
    of p, and takes them in this order until the words owed are reached; the last document is taken if that ends
    nearer to the target. Returns the input's columns plus ``size``, ``source_size``, ``target`` and ``copies``.

    No source is sorted whole: words are summed in narrow slices of the rank, and only the slice in which a
    source reaches its target is put in order. Its last taken rank is then a plain filter for all rows.
    Null texts and texts without words have size 0 and fall wherever their rank does. Of a source without any words,
    nothing is taken. A null source is a source of its own. Equal rows share a rank and are taken or left together. An empty table gives an empty
    result.
    """
    slim = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    )
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    by_length = slim.groupBy("source", _length_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words"))
    by_length = by_length.alias("w").join(targets.alias("t"), F.expr("w.source <=> t.source")).select("t.*", "class", "words")
    targets = cut_lineage(copies_by_length(by_length, max_repeats, length_power))

    def ranked(df: DataFrame) -> DataFrame:
        """The whole copies, p and the rank: odds / (1 + odds), which orders like the odds ratio and lies in [0, 1]."""
        rate = F.element_at("rates", _length_class(F.col("size")))
        df = df.withColumn("whole", _whole(rate)).withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        u, p = _uniform(seed), F.col("p")
        rank = F.when(p > 0, u * (1 - p) / (u * (1 - p) + p * (1 - u))).otherwise(F.lit(1.0))
        return df.withColumn("rank", rank)

    known = broadcast_if_small(targets)
    joined = ranked(slim.alias("d").join(known.alias("t"), F.expr("d.source <=> t.source")).select("d.*", "rates", "owed")).where("p > 0").drop("rates")
    sliced = joined.withColumn("slice", F.floor(F.col("rank") * SLICES))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("owed").alias("owed"))
    upto = Window.partitionBy("source").orderBy("slice")
    turning = cut_lineage(
        sums.withColumn("upto", F.sum("words").over(upto))
        .where(F.col("upto") >= F.col("owed"))
        .groupBy("source")
        .agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("words")).alias("before")), "slice").alias("at"))
        .select("source", "at.slice", "at.before")
    )
    in_order = Window.partitionBy("source").orderBy("rank", "id", "size")
    last = (
        sliced.alias("d")
        .join(broadcast_if_small(turning).alias("t"), F.expr("d.source <=> t.source AND d.slice = t.slice"))
        .select("d.*", "before")
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("taken", F.col("upto") - F.col("size") / 2 <= F.col("owed"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.struct("rank", "id", "size"))).alias("last"), F.min("rank").alias("first"))
    )
    cuts = cut_lineage(
        targets.alias("t")
        .join(last.alias("l"), F.expr("t.source <=> l.source"), "left")
        .select("t.*", "last", "first")
    )
    rows = carry(docs, id=F.col(id_col), source=F.col(source_col), size=word_count(F.col(text_col)))
    rows = rows.alias("d").join(broadcast_if_small(cuts).alias("c"), F.expr("d.source <=> c.source"), "left")
    rows = ranked(rows.select("d.*", "source_size", "target", "rates", "last", "first"))
    mine = F.struct("rank", "id", "size")
    # Without a turning slice the whole source is owed; without a last document, all before the slice's first are.
    drawn = F.when(F.col("p") <= 0, F.lit(False)).when(F.col("first").isNull(), F.lit(True)).when(
        F.col("last").isNull(), F.col("rank") < F.col("first")
    ).otherwise(mine <= F.col("last"))
    return restore(
        rows,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("whole") + drawn.cast("int")).cast("int"),
    )


def source_mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
