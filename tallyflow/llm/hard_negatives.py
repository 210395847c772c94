"""Hard negatives for contrastive training: an exact search with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.tables.layout import cut_lineage

#: Components become whole numbers: this many steps to 1.
SCALE = 256
#: Vectors from which codebooks are fitted and first score limits taken.
SAMPLE = 8192
#: Rows of a cell, and vectors searched for, that one task compares.
BLOCK, CHUNK = 32_768, 8192
#: Codewords of each half, at most. The index has the square of it in cells.
MOST_WORDS = 32

_LEAST, _MOST = -(1 << 62), 1 << 62


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, one for each half of a vector, and a sample of vectors.

    ``radii`` has for each codeword the largest distance of a half-vector filed under it.
    """

    words: tuple[np.ndarray, np.ndarray]
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    radii: tuple[np.ndarray, np.ndarray] | None = None
    filled: frozenset[int] = frozenset()

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.words[0].shape[1]
        return vectors[:, :middle], vectors[:, middle:]

    def filed(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest codeword of every vector and its distance."""
        found = []
        for part, words in zip(self.halves(vectors), self.words):
            near = ((words**2).sum(1) - 2 * part @ words.T).argmin(1)
            found.append((near, np.sqrt(((part - words[near]) ** 2).sum(1))))
        return found

    def cells(self, vector: np.ndarray, least: float) -> Iterator[int]:
        """Cells that can hold a vector whose inner product with ``vector`` is ``least`` or more, best first.

        A half's inner product is at most the codeword's plus the half's length times the radius. The heap takes the
        cells in order of the sum of both bounds, so the first sum under ``least`` ends the search.
        """
        bounds = []
        for part, words, radii in zip(self.halves(vector[None]), self.words, self.radii):
            most = words @ part[0] + np.sqrt((part**2).sum()) * radii
            order = np.argsort(-most)
            bounds.append(list(zip(most[order].tolist(), order.tolist())))
        first, second = bounds
        heap = [(-first[0][0] - second[0][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < least - 1:  # one score unit for rounding
                return
            cell = first[i][1] * len(second) + second[j][1]
            if cell in self.filled:
                yield cell
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i][0] - second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1][0] - second[0][0], i + 1, 0))


def codebook(vectors: np.ndarray, words: int, steps: int = 8) -> np.ndarray:
    """Centres of ``vectors`` after a few steps of k-means."""
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(words, len(centres))).astype(int)]
    for _ in range(steps):
        near = ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, vectors)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _matrix(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors as rows of whole numbers; with doubles, their inner products are exact up to 2^53."""
    rows = packed.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1).astype(np.float64)


def _ints(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def _packer(width: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            rows = np.zeros((len(sizes), width))
            at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows[at] = flat
            good = np.flatnonzero((np.abs(rows) < 1 << 31).all(1))  # false for null, NaN and infinite components
            packed = pa.array([row.tobytes() for row in rows[good].astype("<i4")], pa.binary())
            kept = batch.take(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), kept.column("anchor"), packed], ["id", "label", "anchor", "vector"])

    return pack


def _filer(index: MultiIndex):
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (i, far_i), (j, far_j) = index.filed(_matrix(batch.column("vector")))
                more = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(far_i), pa.array(far_j)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "i", "j", "far_i", "far_j"])

    return file


def _best(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores of each anchor; the smaller id first among equals."""
    order = np.lexsort((ids, -scores, anchor))
    ordered = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < n]


def _in_windows(anchors: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, n: int) -> Iterator[tuple]:
    """The best rows in each score window of each anchor: (window, anchor's place, row's place, score).

    ``anchors`` has ids, labels, vectors, and a table each of the windows' lowest and highest scores.
    """
    for at in range(0, len(anchors["ids"]), 128):
        part = {k: v[at : at + 128] for k, v in anchors.items()}
        scores = part["vectors"] @ vectors.T
        fits = (scores >= part["low"].min(1)[:, None]) & (scores <= part["high"].max(1)[:, None])
        a, b = np.nonzero(fits)
        ok = ((part["labels"][a] == labels[b]) == same) & (part["ids"][a] != ids[b])
        a, b = a[ok], b[ok]
        score = scores[a, b]
        for w in range(part["low"].shape[1]):
            inside = np.flatnonzero((score >= part["low"][a, w]) & (score <= part["high"][a, w]))
            inside = inside[_best(a[inside], ids[b[inside]], score[inside], n)]
            yield w, a[inside] + at, b[inside], score[inside]


def _anchors(table: pa.Table | pa.RecordBatch) -> dict:
    low, high = table.column("low").to_pylist(), table.column("high").to_pylist()
    width = max(map(len, low))
    fill = lambda rows, value: np.array([row + [value] * (width - len(row)) for row in rows], np.float64)
    return {
        "ids": _ints(table.column("id")), "labels": _ints(table.column("label")), "vectors": _matrix(table.column("vector")),
        "low": fill(low, _MOST), "high": fill(high, _LEAST),
    }


def _visits(index: MultiIndex, same: bool, n: int):
    """The cells each anchor has to visit, with score windows narrowed to what the sample already fills."""

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = _anchors(batch)
            low = anchors["low"].copy()
            for w, a, _, score in _in_windows(anchors, index.ids, index.labels, index.vectors, same, n):
                full = np.flatnonzero(np.bincount(a, minlength=len(low)) == n)
                worst = np.full(len(low), np.inf)
                np.minimum.at(worst, a, score)
                low[full, w] = np.maximum(low[full, w], worst[full])
            cells = [list(index.cells(v, least)) for v, least in zip(anchors["vectors"], low.min(1))]
            rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
            lows = pa.array([r[: len(old)] for r, old in zip(low.astype(np.int64).tolist(), batch.column("low").to_pylist())], pa.list_(pa.int64()))
            narrowed = batch.set_column(batch.schema.get_field_index("low"), "low", lows)
            yield narrowed.take(pa.array(rows)).append_column("cell", pa.array([c for found in cells for c in found], pa.int32()))

    return visit


def _comparer(same: bool, n: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["id", "window", "other", "score"]
        found = [np.zeros((0, 4), np.int64)]
        if left.num_rows and right.num_rows:
            anchors, ids = _anchors(left), _ints(right.column("id"))
            for w, a, b, score in _in_windows(anchors, ids, _ints(right.column("label")), _matrix(right.column("vector")), same, n):
                found.append(np.column_stack([anchors["ids"][a], np.full(len(a), w), ids[b], score.astype(np.int64)]))
        return pa.table(dict(zip(names, np.vstack(found).T)))

    return compare


def _search(anchors: DataFrame, rows: DataFrame, index: MultiIndex, sizes: dict[int, int], same: bool, n: int) -> DataFrame:
    """The ``n`` best rows in each score window of each anchor: (id, window, rank, other, score).

    Only rows of cells that some anchor visits are moved. A large cell is split in blocks, and so are its visitors.
    """
    spark = rows.sparkSession
    given = anchors.select("id", "label", "vector", "low", "high")
    visits = cut_lineage(given.mapInArrow(_visits(index, same, n), "id long, label long, vector binary, low array<long>, high array<long>, cell int"))
    load = visits.groupBy("cell").count().collect()  # one row a cell
    work = [(r["cell"], -(-sizes[r["cell"]] // BLOCK), -(-r["count"] // CHUNK)) for r in load]
    work = F.broadcast(spark.createDataFrame(work, "cell int, blocks int, chunks int"))
    spread = lambda into: F.explode(F.sequence(F.lit(0), F.col(into) - 1))
    dealt = lambda into: F.pmod(F.xxhash64("id"), F.col(into)).cast("int")
    left = visits.join(work, "cell").select("cell", spread("blocks").alias("block"), dealt("chunks").alias("chunk"), *given.columns)
    right = rows.join(work, "cell").select("cell", dealt("blocks").alias("block"), spread("chunks").alias("chunk"), "id", "label", "vector")
    keys = ["cell", "block", "chunk"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_comparer(same, n), "id long, window long, other long, score long")
    best = Window.partitionBy("id", "window").orderBy(F.col("score").desc(), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels that are clearly less similar.

    Similarity is the inner product of the vectors with each component as ``floor(256 * x)``. An anchor's positives
    are its most similar rows of the same label. A negative's score is ``low`` to ``high`` percent of the positive's.
    Equal scores go by the smaller id. Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).

    The search is exact. Codebooks are fitted on at most ``SAMPLE`` rows, but the index holds all. The sample's own
    scores give each anchor a first limit, and its cells are visited until no other can reach it.

    Rows without id, label or vector take no part, nor do those with a null, infinite or huge component (8 million
    or more). Shorter vectors are filled up with zeros. Repeated rows count as rows of their own, but each id is an
    anchor once, with its least label and vector. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector"),
    ).dropna()
    n, width = given.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    packed = given.mapInArrow(_packer(width), "id long, label long, anchor boolean, vector binary")
    sample = packed.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id", "label", "vector").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    drawn = _matrix(sample.column("vector"))
    words = min(max(int((n / BLOCK) ** 0.5), 4), MOST_WORDS)
    books = codebook(drawn[:, : width // 2], words), codebook(drawn[:, width // 2 :], words)
    index = MultiIndex(books, _ints(sample.column("id")), _ints(sample.column("label")), drawn)
    filed = packed.mapInArrow(_filer(index), "id long, label long, anchor boolean, vector binary, i int, j int, far_i double, far_j double")
    filed = cut_lineage(filed.withColumn("cell", F.col("i") * len(books[1]) + F.col("j")))
    cells = filed.groupBy("i", "j", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("far_i").alias("far_i"), F.max("far_j").alias("far_j")).collect()
    radii = np.zeros(len(books[0])), np.zeros(len(books[1]))
    for r in cells:
        radii[0][r.i], radii[1][r.j] = max(radii[0][r.i], r.far_i), max(radii[1][r.j], r.far_j)
    index = MultiIndex(books, index.ids, index.labels, drawn, radii, frozenset(r.cell for r in cells))
    sizes, rows = {r.cell: r.n for r in cells}, filed.select("cell", "id", "label", "vector")

    anchors = filed.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    limit = lambda value: F.array(F.lit(value).cast("long"))
    near = _search(anchors.withColumn("low", limit(_LEAST)).withColumn("high", limit(_MOST)), rows, index, sizes, True, positives)
    windows = near.where("score >= 0").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "other", "score"))).alias("positives"))
    windows = cut_lineage(windows)
    percent = lambda share, up: F.transform("positives.score", lambda s: F.floor((s * share + up) / 100).cast("long"))
    asked = anchors.join(windows, "id").withColumn("low", percent(low, 99)).withColumn("high", percent(high, 0))
    found = _search(asked, rows, index, sizes, False, negatives).join(windows, "id")
    positive = F.element_at("positives", (F.col("window") + 1).cast("int"))
    return found.select(
        F.col("id").alias("anchor_id"), positive["other"].alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
