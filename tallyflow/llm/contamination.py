"""Search for benchmark items in training text by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import carry, restore

#: Items that share a latent space. It has a direction for each of them, so every item keeps its whole length in it.
GROUP = 200
SPARE = 16
PASSAGE = 32
STRIDE = 16
#: More than the rounding errors in a passage's share.
ROUNDING = 1e-3
#: Groups searched in one scan of the documents.
SCAN = 25
MIN_WORDS = 8
#: Entries up to which a lookup keeps the other words it meets, so that frequent ones are looked at once.
KNOWN_WORDS = 400_000
EDGE = " \t\n.,;:!?\"'()[]{}«»„“”"


def words_of(text: str) -> list[str]:
    return [w for w in (w.strip(EDGE) for w in text.lower().split()) if w]


@dataclass
class Items:
    """A group of benchmark items: their words, by number, and the part that is the answer.

    ``short`` has items of few words, by their first one.
    """

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: dict[str, int]
    short: dict[int, list[tuple[int, np.ndarray]]]


def _items(rows: list) -> Items:
    """Number the words of each item. The answer is the last sentence, unless that is the whole item."""
    vocabulary: dict[str, int] = {}
    number = lambda text: np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)], np.int64)
    ids, words, answers, short = [], [], [], {}
    for item, text in rows:
        whole = number(text)
        if len(whole) < MIN_WORDS:
            if len(whole):
                short.setdefault(int(whole[0]), []).append((item, whole))
            continue
        ids.append(item)
        words.append(whole)
        last = number(re.split(r"(?<=[.!?])\s+", text.strip())[-1])
        answers.append(last if len(last) < len(whole) else last[:0])
    return Items(ids, words, answers, vocabulary, short)


class _Lookup(dict):
    """Word numbers that also know each word with common punctuation, and are -1 for all others."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__({w + mark: n for w, n in vocabulary.items() for mark in ("", ".", ",", ";", ":", "!", "?")})

    def __missing__(self, word: str) -> int:
        number = self.get(word.strip(EDGE), -1) if word[0] in EDGE or word[-1] in EDGE else -1
        if len(self) < KNOWN_WORDS:
            self[word] = number
        return number

    def numbers(self, text: str) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many of all documents each word of the items occurs, and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, seen, total = _Lookup(vocabulary), np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                here = np.zeros(len(seen), bool)
                here[lookup.numbers(text or "")] = True
                seen += here
            total += len(batch)
        at = np.flatnonzero(seen[:-1])
        yield pd.DataFrame({"word": np.append(at, -1), "n": np.append(seen[at], total)})

    counts = docs.select(text_col).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return frequency[:-1], int(frequency[-1])


def latent_space(benchmark: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Directions (words x items) of the items' TF-IDF matrix by distributed randomised SVD.

    With A the matrix and R random columns, each partition adds its part of (AR)'(AR) and of (AR)'A. The first
    orthogonalises AR, and the second then gives the small matrix whose right singular vectors are A's.
    """
    vocabulary, width = items.vocabulary, len(items.ids) + SPARE
    random = np.random.default_rng(3).standard_normal((len(weights), width))

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, gram, cross = _Lookup(vocabulary), np.zeros((width, width)), {}
        for batch in batches:
            for text in batch.iloc[:, 0]:
                numbers = lookup.numbers(text or "")
                at, counts = np.unique(numbers[numbers >= 0], return_counts=True)
                row = counts * weights[at]
                row = row / max(np.linalg.norm(row), 1e-9)
                y = row @ random[at]
                gram += np.outer(y, y)
                for word, value in zip(at, row):
                    cross[word] = cross.get(word, 0) + value * y
        rows = [(-1 - i, g) for i, g in enumerate(gram)] + list(cross.items())
        yield pd.DataFrame({"row": [r for r, _ in rows], "values": [v for _, v in rows]})

    sums = (
        benchmark.select("text").mapInPandas(parts, "row long, values array<double>")
        .select("row", F.posexplode("values").alias("place", "value"))
        .groupBy("row", "place").agg(F.sum("value").alias("value")).toArrow()
    )
    table = np.zeros((width + len(weights), width))
    at, place, value = (sums[c].to_numpy() for c in ("row", "place", "value"))
    table[np.where(at < 0, -1 - at, width + at), place] = value
    size, turn = np.linalg.eigh(table[:width])
    good = size > size.max() * 1e-10
    small = (turn[:, good] / np.sqrt(size[good])).T @ table[width:].T
    return np.linalg.svd(small, full_matrices=False)[2][: len(items.ids)].T


def common_length(words: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(words)) - 1
    row = full
    for word in text.tolist():
        if mask := masks.get(word):
            row = (row + (row & mask) | row & ~mask) & full
    return len(words) - row.bit_count()


@dataclass
class LeakIndex:
    """Everything needed to search a text for one group of items.

    ``shares`` has what each word adds to a passage's share of each item (words x items): the product of the word's
    and the item's places in the latent space. ``most`` is the largest of these for each word.
    """

    items: Items
    shares: np.ndarray
    most: np.ndarray

    def search(self, numbers: np.ndarray, least_share: float, least_overlap: float) -> list[tuple[int, float, float]]:
        """(item's id, share of its words in order, share of its answer's) for every item found in a text's words."""
        return self._copies(numbers) + self._retrieved(numbers, least_share, least_overlap)

    def _copies(self, numbers: np.ndarray) -> list[tuple[int, float, float]]:
        """Short items whose whole word sequence occurs."""
        found = []
        for first in self.items.short.keys() & set(numbers.tolist() if self.items.short else ()):
            at = np.flatnonzero(numbers == first)
            for item, words in self.items.short[first]:
                begin = at[at <= len(numbers) - len(words)]
                if (numbers[begin[:, None] + np.arange(len(words))] == words).all(1).any():
                    found.append((item, 1.0, 1.0))
        return sorted(found)

    def _retrieved(self, numbers: np.ndarray, least_share: float, least_overlap: float) -> list[tuple[int, float, float]]:
        # Two strides of words make a passage. Words that no item has add nothing.
        at = np.flatnonzero(numbers >= 0)
        if not len(at) or not self.items.ids:
            return []
        # No item's share is above the sum of what each word adds at most, so most passages need no closer look.
        most = np.bincount(at // STRIDE, self.most[numbers[at]], minlength=at[-1] // STRIDE + 2)
        found: dict[int, tuple[float, float]] = {}
        for passage in np.flatnonzero(most[:-1] + most[1:] >= least_share - ROUNDING).tolist():
            begin = passage * STRIDE
            inside = numbers[begin : begin + PASSAGE]
            for item in np.flatnonzero(self.shares[inside[inside >= 0]].sum(0) >= least_share).tolist():
                words, answer = self.items.words[item], self.items.answers[item]
                near = numbers[max(begin - len(words), 0) : begin + PASSAGE + len(words)]
                near = near[near >= 0]
                if np.isin(words, near).mean() < least_overlap:
                    continue
                overlap = common_length(words, near) / len(words)
                if overlap >= least_overlap and overlap > found.get(item, (0, 0))[0]:
                    found[item] = overlap, common_length(answer, near) / len(answer) if len(answer) else 1.0
        return [(self.items.ids[item], *shares) for item, shares in sorted(found.items())]


def build_index(benchmark: DataFrame, items: Items, frequency: np.ndarray, total: int) -> LeakIndex:
    """The index of one group. ``benchmark`` has its items, ``frequency`` the number of documents with each of its words."""
    weights = np.log((total + 1) / (frequency + 1)) + 0.1
    if not items.ids:
        return LeakIndex(items, np.zeros((len(weights), 0), np.float32), np.zeros(len(weights), np.float32))
    space = latent_space(benchmark, items, weights)
    latent = (weights[:, None] * space).astype(np.float32)
    vectors = np.array([latent[w].sum(0) for w in items.words])
    # Scaled so that the product with a passage is the share of the item that it holds, or of as much as fits in it.
    fits = np.array([min(1, PASSAGE / len(w)) for w in items.words])
    vectors /= np.maximum((vectors**2).sum(1) * fits, 1e-9)[:, None]
    shares = latent @ vectors.astype(np.float32).T
    return LeakIndex(items, shares, np.maximum(shares.max(1), 0))


def leaks_in(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    least_share: float = 0.35, least_overlap: float = 0.7, least_answer: float = 0.5,
) -> Iterator[Column]:
    """For each block of benchmark items, a column with the items that a document's text holds.

    A hash of their text deals items into groups of about ``GROUP``, each with a latent space of its own. A
    block is ``SCAN`` groups, searched in one scan of the documents, so that what goes to executors has a bound
    whatever the benchmark's size.
    """
    usable = benchmark.where("text IS NOT NULL").select("item_id", "text")
    groups = -(-usable.count() // GROUP)
    usable = usable.withColumn("group", F.pmod(F.xxhash64("text"), F.lit(groups)))
    for first in range(0, groups, SCAN):
        members: dict[int, list] = {}
        for r in usable.where(F.col("group").between(first, first + SCAN - 1)).collect():
            members.setdefault(r.group, []).append((r.item_id, r.text))
        found = {g: _items(sorted(rows, key=lambda r: (r[0] is None, *r))) for g, rows in sorted(members.items())}
        found = {g: items for g, items in found.items() if items.ids or items.short}
        if not found:
            continue
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for items in found.values() for w in items.vocabulary))}
        frequency, total = document_frequencies(docs, text_col, vocabulary)
        indexes = []
        for g, items in found.items():
            places = np.array([vocabulary[w] for w in items.vocabulary])
            indexes.append((places, build_index(usable.where(F.col("group") == g), items, frequency[places], total)))
        yield _searcher(vocabulary, indexes, least_share, least_overlap, least_answer)(F.col("text"))


class _Block:
    """The indexes of several groups, and the numbers that each gives to the words of all."""

    def __init__(self, vocabulary: dict[str, int], indexes: list[tuple[np.ndarray, LeakIndex]]):
        self.lookup, self.groups = _Lookup(vocabulary), []
        for places, index in indexes:
            own = np.full(len(vocabulary) + 1, -1)
            own[places] = np.arange(len(places))
            self.groups.append((own, index))

    def search(self, text: str, *least: float) -> list[tuple[int, float, float]]:
        numbers = self.lookup.numbers(text)
        return [found for own, index in self.groups for found in index.search(own[numbers], *least)]


def _searcher(vocabulary: dict[str, int], indexes: list, least_share: float, least_overlap: float, least_answer: float):
    @F.pandas_udf("array<struct<item_id long, overlap double, answer_overlap double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = _Block(vocabulary, indexes)
        for texts in batches:
            yield pd.Series([
                [
                    {"item_id": item, "overlap": overlap, "answer_overlap": answer}
                    for item, overlap, answer in block.search(text or "", least_share, least_overlap)
                    if answer >= least_answer
                ]
                for text in texts
            ], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The benchmark items that each document contains, word for word or paraphrased.

    Passages of 32 words are projected into the latent space of the items' TF-IDF matrix (weights from all
    documents). Those that reach far enough along an item's direction are candidates, whatever other words
    they have, so a short item is found in prose of any kind and in any number of documents. An item is found if at least 0.7 of its words
    occur near the passage in the same order, and 0.5 of its answer's (its last sentence).

    Returns the input's columns plus ``leaks``, an array of (item_id, overlap, answer_overlap). Null and empty
    texts have none. Items under eight words are found by their exact word sequence, those without words never. Equal
    items are all found.
    """
    found = list(leaks_in(docs, benchmark, text_col))
    none = F.array().cast("array<struct<item_id:bigint,overlap:double,answer_overlap:double>>")
    rows = carry(docs, text=F.col(text_col)).select("_row", *[c.alias(f"found{i}") for i, c in enumerate(found)])
    return restore(rows, leaks=F.concat(none, *[F.col(f"found{i}") for i in range(len(found))]))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(docs.columns)


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return find_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*")
