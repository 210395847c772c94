"""Near-duplicate documents by a multi-index join of MinHash signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import broadcast_if_small
from tallyflow.tables.layout import cut_lineage

SHINGLE = 5
CHUNKS, CHUNK = 10, 5
PLACES = CHUNKS * CHUNK
BLOCK = 64
#: Pairs with more differing places than this are no candidates. At a similarity of 0.75, 12.5 places differ on
#: average, and more than 26 in one pair of a hundred thousand.
MOST_DIFFERENT = 26

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_DRAW = np.random.default_rng(11)
_FACTORS = _DRAW.integers(1, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _DRAW.integers(1, 1 << 63, SHINGLE + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word sequences of a whole text.

    A-Z are lower-cased; words are runs without white space. A text with fewer words is one sequence, a text
    without words none. A word's hash is a difference of running sums over the bytes, so no word is cut out.
    """
    data = _FOLD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    words = _mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start] + (end - start).astype(np.uint64))
    n = min(SHINGLE, len(words))
    found = np.full(len(words) - n + 1, n, np.uint64) * _MIX[-1]
    for i in range(n):
        found += words[i : len(words) - n + 1 + i] * _MIX[i]
    return np.unique(_mixed(found))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash: 16 bits of the least hash under each of fifty permutations."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        part = found[at : at + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(1), out=least)
    return (_mixed(least) & np.uint64(0xFFFF)).astype(np.int32)


def index_keys(places: np.ndarray) -> np.ndarray:
    """Keys under which a signature is filed: each chunk of five places, with each place left out in turn.

    Two signatures that differ in at most 19 of 50 places have a chunk with at most one difference, because
    ten chunks with two each would make 20. They share the key that leaves that place out.
    """
    chunks = places.reshape(CHUNKS, CHUNK).astype(np.uint64) + np.uint64(1)
    terms = chunks * _MIX[None, :CHUNK]
    keys = terms.sum(1, keepdims=True) - terms + np.arange(PLACES, dtype=np.uint64).reshape(CHUNKS, CHUNK) * _MIX[-1]
    return _mixed(keys).astype(np.int64).ravel()


def _sign(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        if len(found):
            places = signature(found)
            same = f"{len(found):x}-{int(found.sum()):x}-{int(np.bitwise_xor.reduce(_mixed(found * _MIX[0]))):x}"
            rows.append((len(found), same, places))
        else:
            rows.append((0, None, None))
    return pd.DataFrame(rows, columns=["n", "same", "places"])


def _keys(signatures: pd.Series) -> pd.Series:
    return pd.Series([index_keys(places) for places in signatures])


def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(text).astype(np.int64) for text in texts])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its least id.

    Alternates two steps that hang every node's neighbours on the least id around it, until each component is
    a star. All steps are joins and partial minima; a hub with many links is split by the join.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, set) for the given ids, from their texts, stored. With few ids, the texts of others aren't shuffled."""
    wanted = broadcast_if_small(cut_lineage(ids.distinct()))
    return cut_lineage(texts.join(wanted, "id").select("id", F.pandas_udf(_shingle_set, "array<long>")("text").alias("set")))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(id, own): how many of a document's shingles no other of the given documents has."""
    held = sets.select("id", F.explode("set").alias("shingle"))
    once = held.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    return once.groupBy("id").agg(F.count(F.lit(1)).alias("own"))


def _confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough."""
    side = lambda table, n, *cols: table.select(F.col("id").alias(n), *[F.col(c).alias(f"{n}_{c}") for c in cols])
    near = (
        pairs.join(side(signed, "a", "places"), "a")
        .join(side(signed, "b", "places"), "b")
        .where(F.aggregate(F.zip_with("a_places", "b_places", lambda x, y: (x != y).cast("int")), F.lit(0), lambda s, x: s + x) <= MOST_DIFFERENT)
        .select("a", "b")
    )
    near = cut_lineage(near)
    known = _sets_of(near.select(F.col("a").alias("id")).unionByName(near.select(F.col("b").alias("id"))), sets)
    both = near.join(side(known, "a", "set"), "a").join(side(known, "b", "set"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return both.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union).select("a", "b")


def _mixed_keys(filed: DataFrame, links: DataFrame, *more: Column) -> DataFrame:
    """The rows of (key, id) whose key holds more than one component, with each id's component."""
    named = filed.select("key", "id").join(connected_components(links), "id", "left")
    named = named.select("key", "id", F.coalesce("component", "id").alias("component"))
    span = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more)
    return named.join(span.where("low != high"), "key")


def _across_components(still: DataFrame, sizes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links between documents of different components that share a key.

    The documents of the smaller component are each compared with the larger one's, which lie in blocks of
    bounded size. So a document beside a component of thousands makes a few rows, not thousands of pairs.
    Pairs of document and component are left out where their sizes rule a link out: what two sets share is at
    most the shingles that some other document has as well.
    """
    ids = cut_lineage(still.select("id", "component").distinct())
    sets = _sets_of(ids.select("id"), texts)
    own = _own_shingles(sets)
    ids = ids.join(sizes.groupBy("id").agg(F.max("n").alias("n")), "id").join(own, "id", "left")
    ids = ids.withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
    members = ids.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    ids = cut_lineage(ids.join(members, "component"))
    filed = still.select("key", "id").join(ids, "id")
    groups = filed.groupBy("key", "component", "members").agg(F.min("n").alias("n"), F.max("common").alias("common"))
    most = "least(x.common, y.common)"
    possible = f"x.key = y.key AND (x.members, x.component) < (y.members, y.component) AND 100 * {most} >= {percent} * (x.n + y.n - {most})"
    beside = filed.alias("x").join(groups.alias("y"), F.expr(possible)).select("x.id", "y.component", "y.members").distinct()
    blocks = F.ceil(F.col("members") / BLOCK)
    asked = beside.join(sets, "id").select("id", "set", "component", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    packed = (
        ids.join(sets, "id")
        .groupBy("component", F.pmod(F.xxhash64("id"), blocks).alias("block"))
        .agg(F.collect_list(F.struct("id", "set")).alias("others"))
    )
    shared = F.transform("others", lambda o: F.struct(
        o["id"].alias("id"), (F.size(o["set"]) + F.size("set")).alias("both"), F.size(F.array_intersect(o["set"], "set")).alias("shared")
    ))
    near = F.filter(shared, lambda o: 100 * o["shared"] >= percent * (o["both"] - o["shared"]))
    found = asked.join(packed, ["component", "block"]).select("id", F.explode(near["id"]).alias("other"))
    return found.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id, kept): the set's size, the least id that links reach, and whether
    the document is that one. Every link is confirmed on the full sets.

    Documents with equal sets are one node from the start. The nodes are filed under the keys of their
    signatures (see ``index_keys``). Within a key, each is first compared with the least id, then with a
    drawn one; that joins a large group without listing its pairs. What is left are keys that hold several
    components; there documents are compared across all components, so that no link is lost.

    Null texts and texts without words have no shingles and stay alone. Rows without an id have no component
    and are kept. Rows that share an id count as one document. An empty table gives an empty result.
    """
    sign = F.pandas_udf(_sign, "n long, same string, places array<int>")
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), sign(text_col).alias("s")).select("id", "s.*"))
    classes = rows.where("n > 0 AND id IS NOT NULL").groupBy("same").agg(F.min_by(F.struct("id", "n", "places"), "id").alias("first"))
    classes = cut_lineage(classes.select("same", "first.*"))
    signed = classes.select("id", "places")
    sets = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    filed = classes.select("id", F.explode(F.pandas_udf(_keys, "array<long>")("places")).alias("key"))
    first = filed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last").select("key", "a")
    shared = cut_lineage(filed.join(first, "key"))
    links = cut_lineage(_confirmed(shared.where("id != a").select("a", F.col("id").alias("b")).distinct(), signed, sets, percent))
    drawn = F.min_by(F.struct("id", "component"), F.xxhash64("key", "id")).alias("drawn")
    still = _mixed_keys(shared, links, drawn).where("component != drawn.component")
    pairs = still.select(F.least("id", "drawn.id").alias("a"), F.greatest("id", "drawn.id").alias("b"))
    links = cut_lineage(links.unionByName(_confirmed(pairs.distinct(), signed, sets, percent)))
    still = cut_lineage(_mixed_keys(shared, links).select("key", "id", "component"))
    links = links.unionByName(_across_components(still, classes.select("id", "n"), sets, percent))
    groups = classes.select("same", "id").join(connected_components(links), "id", "left")
    groups = groups.select("same", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select("id", "n", "same").join(groups, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that repeat another: one of each group stays, the one with the least id."""
    repeats = near_duplicate_groups(docs, id_col, text_col).where("NOT kept").select(id_col)
    return docs.join(repeats, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
