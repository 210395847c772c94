"""Named text jobs: each reads its tables from a folder and returns a report on all of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.contamination import leak_report
from tallyflow.llm.credentials import secret_report
from tallyflow.llm.fingerprints import fingerprint_groups
from tallyflow.llm.html_text import main_text_report
from tallyflow.llm.language import language_report
from tallyflow.llm.lines import shared_line_report
from tallyflow.llm.mixing import source_mix_report
from tallyflow.llm.near_duplicates import near_duplicate_groups
from tallyflow.llm.quality import quality_report
from tallyflow.llm.toxicity import toxicity_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text_report(_table(spark, folder, "pages"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group it shares with almost equal ones."""
    return fingerprint_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether certified rules keep it."""
    return quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return source_mix_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return leak_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because many documents share them."""
    return shared_line_report(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_report(_table(spark, folder, "documents"))
