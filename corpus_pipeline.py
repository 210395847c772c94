"""Cleaning and mixing of a training corpus, in stages that each write their result.

``run(spark, folder)`` reads ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet`` from a folder
and returns the rows of the mix. Each stage works on what the one before it kept, written as Parquet in the
session's shared folder, so a lost executor never sends the work back past the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.contamination import drop_leaks
from tallyflow.llm.lines import drop_shared_lines
from tallyflow.llm.mixing import mix_sources
from tallyflow.llm.near_duplicates import drop_near_duplicates
from tallyflow.llm.toxicity import fit_toxicity, score_toxicity
from tallyflow.session import new_run_dir


ROW = "document"


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document's row in one struct, beside the columns that the stages read.

    What a stage adds can then never replace a column of the user's, such as one named ``score`` or ``size``.
    """
    read = [c for c in docs.columns if c.lower() in ("doc_id", "text", "source")]
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW), *read)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model predicts as toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(whole_rows(docs), model).where("predicted = 0").select(f"{ROW}.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents that lose all their text that way."""
    cleaned = drop_shared_lines(whole_rows(docs)).where("n_dropped = 0 OR text RLIKE '[^ \\t-\\r]'")
    row = F.col(ROW).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(row.alias(ROW)).select(f"{ROW}.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(whole_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(f"{ROW}.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: each document as often as it was drawn (``copy`` counts from 1), sources near their targets.

    Documents that have a column ``copy`` already keep it, without the count.
    """
    drawn = mix_sources(whole_rows(docs)).where("copies > 0").select(ROW, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return drawn.select(f"{ROW}.*", *([] if "copy" in map(str.lower, docs.columns) else ["copy"]))


STAGES = [
    ("toxicity", reject_toxic),
    ("shared lines", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
