"""Toxicity scores from how well two zstandard dictionaries compress a text."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import carry, held_out, restore

WORDS = 16
ORDINARY_BYTES = 30_000
TOXIC_BYTES = 2_000
#: A word is typical of toxic text if it follows this many different words there and never occurs in ordinary text.
NEIGHBOURS = 10


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def windows(words: list[bytes]) -> list[bytes]:
    return [b" " + b" ".join(words[i : i + WORDS]) for i in range(0, len(words), WORDS)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses short windows with a dictionary, without frame headers that would hide small differences."""
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=100, dict_size=len(content), min_match=3,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """Content of a trained dictionary; all samples in one piece where there is too little to train on."""
    try:
        trained = zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]
    # Entropy tables come first and end in the repeat offsets, which hold the last zero bytes.
    return trained[trained.rfind(b"\0") + 1 :]


@dataclass
class ToxicityModel:
    """Dictionaries for both kinds of text and the calibration that turns saved bytes into a score."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def measurer(self) -> Callable[[str], np.ndarray]:
        """Features of a text: bytes by which the toxic dictionary shortens its windows.

        The toxic dictionary is placed before the ordinary one, so that ordinary words compress alike with
        both and only toxic wording makes a difference.
        """
        plain, both = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

        def measure(text: str) -> np.ndarray:
            gains = np.array([len(plain.compress(w)) - len(both.compress(w)) for w in windows(words_of(text))] or [0])
            strong = np.maximum(gains - 1, 0).sum()
            return np.array([gains.mean(), (gains >= 3).mean(), (gains >= 5).mean(), np.log1p(len(gains)), gains.max(), np.log1p(strong)])

        return measure

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design((features - self.mean) / self.spread) @ self.weights, -30, 30)))


def _design(z: np.ndarray) -> np.ndarray:
    z = np.clip(z, -6, 6)
    return np.hstack([z, z**2, np.ones((len(z), 1))])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
    return w


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train dictionaries on two thirds of each class and calibrate on the last third.

    The toxic dictionary is trained on what sets toxic texts apart: words that ordinary texts lack and that
    follow many different words. Copies of one toxic text repeat its words with the same neighbours, so they
    don't count as evidence.
    """
    cut = lambda texts: (texts[: len(texts) * 2 // 3 + 1], texts[len(texts) * 2 // 3 :])
    (bad, bad_rest), (good, good_rest) = cut(toxic), cut(ordinary)
    known = {w for text in good for w in words_of(text)}
    pairs = {pair for text in bad for ws in [words_of(text)] for pair in zip([b"", *ws], ws) if pair[1] not in known}
    follows = Counter(word for _, word in pairs)
    needed = max(2, min(NEIGHBOURS, len(bad) // 50))
    typical = [b" " + b" ".join(w for w in words_of(text) if follows[w] >= needed) for text in bad]
    samples = [w for text in good for w in windows(words_of(text))]
    model = ToxicityModel(
        _trained(samples, ORDINARY_BYTES, 64), _trained([t for t in typical if len(t) > 1], TOXIC_BYTES, 24),
        np.zeros(6), np.ones(6), np.zeros(13),
    )
    measure = model.measurer()
    x = np.array([measure(text) for text in bad_rest + good_rest])
    y = np.array([1.0] * len(bad_rest) + [0.0] * len(good_rest))
    model.mean, model.spread = x.mean(0), x.std(0) + 1e-6
    model.weights = _logistic(_design((x - model.mean) / model.spread), y)
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_toxic: int = 2_000, max_ordinary: int = 6_000, max_chars: int = 20_000,
) -> ToxicityModel | None:
    """Train on a bounded sample of labelled documents; None without labels of both kinds.

    At most ``max_toxic`` and ``max_ordinary`` labels are drawn by a hash of the id, never from the held-out
    third. Sampled texts longer than ``max_chars`` are not used for training.
    """
    usable = labels.where(~held_out("doc_id")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    marks = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = lambda kind, most: marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(most)
    drawn = draw(1, max_toxic).unionByName(draw(0, max_ordinary))
    texts = docs.where(F.char_length(text_col) <= max_chars).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = sorted({(r.doc_id, r.toxic, r.text) for r in texts.join(F.broadcast(drawn), "doc_id").collect()})
    random.Random(5).shuffle(sample)
    toxic, ordinary = ([t for _, kind, t in sample if kind == k] for k in (1, 0))
    return train(toxic, ordinary) if toxic and ordinary else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from ``threshold`` on.

    Returns the input's columns plus ``score`` and ``predicted``. Null and empty texts, and all texts when
    there is no model, score 0. Rows are independent, so repeated rows get equal scores.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = model.measurer() if model else None
        for texts in batches:
            found = np.zeros(len(texts))
            some = [i for i, text in enumerate(texts) if model and text and not text.isspace()]
            if some:
                found[some] = model.score(np.array([measure(texts.iloc[i]) for i in some]))
            yield pd.Series(found)

    rows = carry(docs, text=F.col(text_col)).select("_row", scores("text").alias("score"))
    return restore(rows, score=F.col("score"), predicted=(F.col("score") >= threshold).cast("int"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training, its score and the prediction."""
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
