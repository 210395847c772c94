"""Topic records: batch logs, file streams and the Kafka source.

A record is ``(topic, partition, offset, publish_time, value)``. The order and
payment topics are read together as one record set; nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schemas import ORDER_TOPIC, PAYMENT_TOPIC, TOPIC_RECORD
from tallyflow.tables.layout import order_files

TOPICS = (ORDER_TOPIC, PAYMENT_TOPIC)


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """One topic's records from Parquet, with the declared record schema."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def union_topics(logs: Iterable[DataFrame]) -> DataFrame:
    """All records of all topics, each keeping its own topic; repeated records are kept."""
    logs = list(logs)
    out = logs[0].select(*TOPIC_RECORD.fieldNames())
    for log in logs[1:]:
        out = out.unionByName(log.select(*TOPIC_RECORD.fieldNames()))
    return out


def read_topic_logs(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return union_topics(read_topic_log(spark, p) for p in paths)


def log_paths(tables_dir: str) -> list[str]:
    """The order and payment topic logs stored as ``<topic>_log.parquet`` in a folder."""
    return [f"{tables_dir}/{topic}_log.parquet" for topic in TOPICS]


def read_topic_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Records landed as Parquet files in a folder, read as a stream in file order.

    The declared schema is required: a stream never infers one.
    """
    return (
        spark.readStream.schema(TOPIC_RECORD)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def kafka_options(bootstrap_servers: str, topics: Iterable[str] = TOPICS, max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``readStream.format("kafka")`` over the order and payment topics.

    The Kafka source yields ``topic, partition, offset, timestamp, value``;
    :func:`from_kafka` renames ``timestamp`` to ``publish_time``. A batch takes all records there are, unless
    ``max_offsets_per_trigger`` sets a limit.
    """
    limit = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else {}
    return limit | {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def from_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as topic records."""
    return kafka_rows.select(
        "topic", "partition", "offset", F.col("timestamp").alias("publish_time"), "value"
    )


def land_in_publish_order(records: DataFrame, folder: str, slices: int) -> None:
    """Write records as ``slices`` Parquet files, each a range of publish time.

    A replay of a backlog in the layout a topic-to-file connector lands it. File streams take files in the order of
    their modification times, so these are set to follow the publish times.
    """
    (
        records.repartitionByRange(slices, "publish_time", "topic", "partition", "offset")
        .sortWithinPartitions("publish_time", "topic", "partition", "offset")
        .write.mode("errorifexists")
        .parquet(folder)
    )
    order_files(records.sparkSession, folder)
