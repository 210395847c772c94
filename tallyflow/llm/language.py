"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import broadcast_if_small, carry, held_out, restore
from tallyflow.tables.layout import cut_lineage

LENGTHS = (1, 2, 3)
FEATURES = 1 << 14
BATCH = 256
UNKNOWN = "und"


def present(text: str) -> np.ndarray:
    """Which n-grams of one to three characters occur in the whole text, hashed to a fixed number of places."""
    codes = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found = np.zeros(FEATURES, bool)
    gram = np.zeros(len(codes), np.uint64)
    for n in LENGTHS:
        gram = gram[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(n)
        found[((gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(50)).astype(np.int64)] = True
    return found


def _unit(bits: np.ndarray) -> np.ndarray:
    rows = bits.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark texts and, for each language, the weight of the kernel with each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str], landmarks: np.ndarray) -> np.ndarray:
        """Blended-spectrum kernel with the landmarks, then one regression output per language."""
        return _unit(np.array([present(t) for t in texts])) @ landmarks.T @ self.weights


def train(bits: np.ndarray, languages: list[str], landmarks: int = 240, penalty: float = 0.01) -> LanguageModel:
    """One-versus-rest kernel ridge regression in the space that the landmark texts span (Nystroem).

    ``bits`` has the present n-grams of each text. Landmarks are taken in turn from each language.
    """
    names = sorted(set(languages))
    seen: dict[str, int] = {}
    turn = []
    for i, name in enumerate(languages):
        seen[name] = seen.get(name, 0) + 1
        turn.append((seen[name], i))
    chosen = bits[[i for _, i in sorted(turn)[:landmarks]]]
    marks = _unit(chosen)
    near = _unit(bits) @ marks.T
    wanted = np.array([[float(name == own) for name in names] for own in languages])
    inner = near.T @ near + penalty * len(bits) / len(marks) * (marks @ marks.T) + 1e-4 * np.eye(len(marks))
    return LanguageModel(names, np.packbits(chosen, axis=1), np.linalg.solve(inner, near.T @ wanted).astype(np.float32))


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400
) -> LanguageModel | None:
    """Train on at most ``per_language`` documents of each language; None if no text has one.

    The sample is drawn by a hash of the id, never from the held-out third. Only the hashed n-grams of a
    sampled text, 2 KB each, reach the driver.
    """
    usable = docs.where(~held_out(id_col)).where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    drawn = (
        usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .withColumn("place", F.row_number().over(draw))
        .where(F.col("place") <= per_language)
        .select("id")
        .distinct()
    )
    grams = F.pandas_udf(lambda texts: pd.Series([np.packbits(present(t)).tobytes() for t in texts]), "binary")
    texts = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = texts.join(broadcast_if_small(cut_lineage(drawn)), "id").select("id", "lang", grams("text").alias("grams")).collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (hash(r.id) * 2654435761 % (1 << 32), r.id, r.lang))
    bits = np.unpackbits(np.array([np.frombuffer(r.grams, np.uint8) for r in sample]), axis=1).astype(bool)
    return train(bits, [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the input's columns plus ``lang_pred`` and ``score`` (0 to 1). A text that is null or has no
    letter is ``und`` with score 0, as is every text when there is no model. Rows are independent.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        marks = _unit(np.unpackbits(model.landmarks, axis=1)) if model else None
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            some = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for at in range(0, len(some), BATCH):
                part = some[at : at + BATCH]
                out = model.score([texts.iloc[i] for i in part], marks)
                names[part] = np.array(model.languages, object)[out.argmax(1)]
                scores[part] = np.clip(out.max(1), 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    rows = carry(docs, text=F.col(text_col)).select("_row", predict("text").alias("p"))
    return restore(rows, lang_pred=F.col("p.lang_pred"), score=F.col("p.score"))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training, the predicted language and its score."""
    model = fit_languages(docs)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
