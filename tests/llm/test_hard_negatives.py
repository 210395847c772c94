"""The hard-negative search against a scan of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import hard_negatives as miner

SCHEMA = "vec_id long, label int, embedding array<float>, score double, cell string"


def plain(rows, anchors):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    ints = [[math.floor(256 * x) for x in r[2]] for r in rows]
    found = []
    for a, anchor in enumerate(rows):
        if anchor[0] in anchors:
            scored = sorted((-sum(x * y for x, y in zip(ints[a], v)), r[0], r[1]) for v, r in zip(ints, rows) if r[0] != anchor[0])
            for p, positive, _ in [s for s in scored if s[2] == anchor[1]][:5]:
                fits = [s for s in scored if s[2] != anchor[1] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                found += [(anchor[0], positive, k, s[1], -p, -s[0]) for k, s in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, equal vectors, small components that tie, and odd rows."""
    r = random.Random(9)
    centres = [[r.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    vectors = [[float(np.float32(x + r.gauss(0, 0.1))) for x in r.choice(centres)] for _ in range(300)] + [centres[0]] * 30 + [[r.choice([0.0, 0.25]) for _ in range(8)] for _ in range(80)]
    vectors = [[float(np.float32(x)) for x in v] for v in vectors]
    rows = [(i, r.randrange(4), v, 0.5, "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, vectors[0]), (1001, 1, None), (None, 1, vectors[1]), (1002, 1, [None] * 8), (1003, 1, [math.nan] * 8), (1004, 2, [math.inf] * 8), (1005, 2, [0.5, 0.5]), (1006, 2, [])]
    return rows + [(*o, 0.5, "clash") for o in odd]


@pytest.mark.parametrize("sample, block, chunk", [(8192, 32_768, 8192), (20, 16, 4)])
def test_negatives_equal_a_full_scan(spark, rows, monkeypatch, sample, block, chunk):
    for name, value in (("SAMPLE", sample), ("BLOCK", block), ("CHUNK", chunk)):
        monkeypatch.setattr(miner, name, value)
    anchors = {*range(0, 400, 10), 1000, 1003, 1005, 1006}
    got = miner.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(list(anchors)))
    want = plain(rows, anchors)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_far_cells_are_not_visited():
    r = np.random.default_rng(2)
    vectors = np.repeat(np.eye(8) * 256, 50, 0) + r.normal(0, 2, (400, 8))
    books = miner.codebook(vectors[:, :4], 8), miner.codebook(vectors[:, 4:], 8)
    index = miner.MultiIndex(books, np.arange(400), np.zeros(400), vectors)
    (i, far_i), (j, far_j) = index.filed(vectors)
    radii = [np.array([far[near == w].max(initial=0) for w in range(len(b))]) for near, far, b in ((i, far_i, books[0]), (j, far_j, books[1]))]
    cell = i * len(books[1]) + j
    index = miner.MultiIndex(books, index.ids, index.labels, vectors, tuple(radii), frozenset(cell.tolist()))
    for v in vectors[::40]:
        visited = set(index.cells(v, 60_000))
        assert set(cell[vectors @ v >= 60_000]) <= visited and len(visited) < len(index.filled)


def test_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert miner.hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert miner.hard_negatives(table, F.lit(False)).collect() == []
