"""Near-duplicate documents by SimHash fingerprints, joined over a grid of bit counts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import broadcast_if_small
from tallyflow.llm.near_duplicates import connected_components
from tallyflow.tables.layout import cut_lineage

SHINGLE = 3
SEED = 42
MOST_DIFFERENT = 3
#: Fingerprints of one cell that a task compares at once.
BLOCK = 4096
#: With so many fingerprints, each meets some ten others by chance. Beyond it, a finer grid is used.
MANY = 100_000_000

_CHUNK = 1 << 16
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_PAIRS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a whole text.

    A-Z are lower-cased and words joined by single spaces. Each three-word sequence, repeats included, is hashed
    with XXH64; a bit is 1 if it is set in over half of the hashes. A text with fewer words is one sequence, a text
    without words gives 0.
    """
    data = _FOLD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    in_word = _IS_WORD[data]
    after_word = np.zeros(len(data), bool)
    after_word[1:] = in_word[:-1]
    data = np.where(in_word, data, np.uint8(32))[in_word | after_word]
    edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return 0
    n = min(SHINGLE, len(start))
    start, end = start[: len(start) - n + 1], end[n - 1 :]
    joined, ones = data.tobytes(), np.zeros(64, np.int64)
    for at in range(0, len(start), _CHUNK):
        spans = zip(start[at : at + _CHUNK].tolist(), end[at : at + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(start), bitorder="little").view("<u8")[0])


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """How many bits are set in each two-bit segment: 32 counts from 0 to 2 a fingerprint, two bits each.

    Fingerprints with d differing bits have counts whose differences sum to d at most (Manhattan distance).
    """
    return prints - ((prints >> np.uint64(1)) & _PAIRS)


def _kept_segments(groups: int, differing: int) -> list[int]:
    """Masks over a half's 16 counts: of so many groups of segments, all but ``differing``, in every choice."""
    chosen = combinations(range(groups), groups - differing)
    return [sum(3 << 2 * i for i in range(16) if i % groups in kept) for kept in chosen]


def grid_cells(prints: np.ndarray, groups: int = 4) -> np.ndarray:
    """The cells that each fingerprint is filed in, one row a fingerprint; 0 where there are fewer.

    Counts at a Manhattan distance of 3 at most differ by 1 at most in one half of the segments. So each half is a
    grid of its own with a cell for every combination of counts. Fingerprints whose half has equal counts meet in
    that cell. For those at distance 1, one has an odd number of set bits there: it is filed in all cells around
    its own, and the even one in its own.

    So that few meet by chance, a cell also has counts of the other half. Its segments form ``groups`` groups, of
    which three differ at most, or one group less, of which two differ at most if the first half has a difference.
    For each choice of groups to leave out, the counts of the others are part of the cell.
    """
    counts = bit_counts(prints)
    segment = np.arange(16, dtype=np.uint64) * np.uint64(2)
    low = np.uint64(0xFFFFFFFF)
    out = []
    for half in (0, 1):
        own, other = (counts >> np.uint64(32 * half)) & low, (counts >> np.uint64(32 - 32 * half)) & low
        odd = (np.bitwise_count((prints >> np.uint64(32 * half)) & low) & 1).astype(bool)[:, None]
        at = (own[:, None] >> segment) & np.uint64(3)
        up = np.where(odd & (at < 2), own[:, None] + (np.uint64(1) << segment), low)
        down = np.where(odd & (at > 0), own[:, None] - (np.uint64(1) << segment), low)
        around = np.hstack([np.where(odd, low, own[:, None]), up, down])
        for cells, differing in ((own[:, None], MOST_DIFFERENT), (around, MOST_DIFFERENT - 1)):
            for mask in _kept_segments(groups - MOST_DIFFERENT + differing, differing):
                name = np.uint64((mask * 8 + differing * 2 + half) * 0x9E3779B97F4A7C15 % (1 << 64))
                mixed = (cells | ((other & np.uint64(mask))[:, None] << np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD) ^ name
                out.append(np.where(cells == low, np.uint64(0), mixed ^ (mixed >> np.uint64(31))))
    return np.hstack(out)


def tree_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links between fingerprints that differ in three bits at most, as few as keep their groups together.

    A search from each fingerprint takes those it reaches out of the rest, so a group of close copies costs few
    comparisons and one link each.
    """
    rest, found = np.unique(prints), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= MOST_DIFFERENT
            if near.any():
                reached, rest = rest[near], rest[~near]
                found += [(one, other) for other in reached]
                waiting.extend(reached)
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([_signed(fingerprint(t)) for t in texts], dtype="int64")


def _links_of(blocks: pd.Series) -> pd.Series:
    rows = []
    for prints in blocks:
        found = tree_links(np.asarray(prints, np.int64).view(np.uint64))
        rows.append([{"a": _signed(int(a)), "b": _signed(int(b))} for a, b in found])
    return pd.Series(rows)


def fingerprint_links(prints: DataFrame, groups: int | None = None) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``print`` differing in three bits at most.

    Each cell of the grid is compared in blocks of bounded size, every block with every other of its cell, so a
    cell that holds many fingerprints is spread over many tasks.
    """
    if groups is None:
        n, groups = prints.count(), 4
        while n > MANY * 8 ** (groups - 4) and groups < 8:
            groups += 1

    def cells(prints: pd.Series) -> pd.Series:
        found = grid_cells(prints.to_numpy(np.int64).view(np.uint64), groups).view(np.int64)
        return pd.Series([row[row != 0] for row in found])

    filed = prints.select("print", F.explode(F.pandas_udf(cells, "array<long>")("print")).alias("cell"))
    sizes = cut_lineage(filed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    filed = filed.join(broadcast_if_small(sizes), "cell").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, block).alias("i"), F.greatest(i, block).alias("j")))
    blocks = filed.select("cell", "print", F.explode(pair).alias("pair")).groupBy("cell", "pair").agg(F.collect_list("print").alias("prints"))
    link = F.pandas_udf(_links_of, "array<struct<a:long,b:long>>")
    return blocks.select(F.explode(link("prints")).alias("link")).select("link.*").distinct()


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose 64-bit SimHash fingerprints differ in three bits or fewer, directly or in a chain.

    Returns (id, fingerprint, component_id): the fingerprint in hexadecimal and the least id of the group. Equal
    fingerprints are one node, so copies in any number make no links of their own.

    Null texts and texts without words have the fingerprint 0 and are linked like any other. Rows without an id
    take part, but name no group; a group of only such rows has a null ``component_id``. Repeated rows stay. An
    empty table gives an empty result.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.pandas_udf(_fingerprints, "long")(text_col).alias("print")))
    prints = cut_lineage(rows.groupBy("print").agg(F.min("id").alias("id")))
    linked = connected_components(fingerprint_links(prints.select("print"))).withColumnsRenamed({"id": "print", "component": "root"})
    named = prints.join(linked, "print", "left").select("print", "id", F.coalesce("root", "print").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = named.join(least, "root").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
