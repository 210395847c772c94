"""Writing and reading month-partitioned tables.

Two layouts, by how a table is changed:

* A table whose partitions name a batch gets new ones with dynamic partition overwrite. A repeated write of the
  same batch leaves it unchanged.
* A table split by month only is changed a month at a time, also while others read it. New months are written to a
  version folder of their own. Once that is complete, one small file in ``_current`` that names each month's
  version replaces the one before. Readers follow it, so they see all months of a write or none, and a
  job that fails before the switch leaves the table as it was. Old versions stay for readers that still use them.
  Rows can also be added to months without writing those anew; the next rewrite of a month takes them in.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Version folders that this process has written and switched to.
_written_here: set[str] = set()


def month_of(ts: str | Column) -> Column:
    """``yyyyMM`` of a UTC timestamp as an integer, e.g. 202510."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def months_between_bounds(start, end) -> Column:
    """Partition filter for the months a half-open time range [start, end) touches."""
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    return F.col("month").between(month_of(s), month_of(e))


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, whatever store it is in."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, store = _folder(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's data files, in order."""
    return [n for n in _names(spark, path) if not n.startswith(("_", "."))]


def move_files(spark: SparkSession, names: Sequence[str], path: str, to: str) -> None:
    """Move files of a folder to another one, where each appears as a whole."""
    target, store = _folder(spark, to)
    store.mkdirs(target)
    for name in names:
        if not store.rename(_folder(spark, f"{path}/{name}")[0], _folder(spark, f"{to}/{name}")[0]):
            raise OSError(f"could not move {path}/{name} to {to}")


def order_files(spark: SparkSession, path: str) -> None:
    """Give a folder's data files modification times a second apart, in the order of their names."""
    names = data_files(spark, path)
    last = int(time.time())
    for back, name in enumerate(reversed(names)):
        file, store = _folder(spark, f"{path}/{name}")
        store.setTimes(file, (last - back) * 1000, -1)


def _current_months(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number and contents of a table's pointer: the schema, each month's version folder, and those added to it since."""
    for name in reversed(_names(spark, f"{path}/_current")):
        file, store = _folder(spark, f"{path}/_current/{name}")
        content = store.open(file)
        try:
            return int(name), {"added": {}} | json.loads(bytes(content.readAllBytes()))
        except ValueError:  # a pointer that is being written; the one before holds
            continue
        finally:
            content.close()
    return 0, {"months": {}, "added": {}}


def _months_in_version(spark: SparkSession, path: str, version: str) -> list[str]:
    return [n.removeprefix("month=") for n in _names(spark, f"{path}/_versions/{version}") if n.startswith("month=")]


def _point_to(spark: SparkSession, path: str, number: int, content: dict) -> None:
    file, store = _folder(spark, f"{path}/_current/{number:09d}")
    out = store.create(file, False)  # fails if another job takes this number
    out.write(json.dumps(content).encode())
    out.close()


def _switch_months(spark: SparkSession, path: str, version: str, schema: StructType, before: dict) -> None:
    """Make the months of a finished version folder the current ones.

    Fails if another job has switched one of these months since ``before`` was read, as its rows would be lost.
    """
    months = _months_in_version(spark, path, version)
    number, now = _current_months(spark, path)
    if any(now[part].get(m) != before[part].get(m) for part in ("months", "added") for m in months):
        raise RuntimeError(f"another job has changed {path} meanwhile")
    added = {m: versions for m, versions in now["added"].items() if m not in months}
    _point_to(spark, path, number + 1, {"schema": schema.jsonValue(), "months": now["months"] | dict.fromkeys(months, version), "added": added})


def drop_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove replaced months of a table that this process wrote; returns the folders of all others that aren't current.

    These may include months that another job is still writing.
    Plans that still read a removed month fail, so this is for data that must not stay, not for saving space.
    """
    _, current = _current_months(spark, path)
    others = []
    for version in _names(spark, f"{path}/_versions"):
        folder = f"{path}/_versions/{version}"
        for name in _names(spark, folder):
            month = name.removeprefix("month=")
            if month == name or current["months"].get(month) == version or version in current["added"].get(month, []):
                continue
            if folder in _written_here:
                replaced, store = _folder(spark, f"{folder}/{name}")
                store.delete(replaced, True)
            else:
                others.append(f"{folder}/{name}")
    return others


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("month",),
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are.

    Rows are rebalanced on the partition columns (AQE splits a large month
    into several tasks and merges small ones) and sorted by key within each
    file, so Parquet min/max statistics skip row groups on key filters.
    A table split by month alone may be read by the plan of ``df`` itself.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    if tuple(partition_by) == ("month",):
        _, before = _current_months(df.sparkSession, path)
        version = uuid.uuid4().hex
        out.write.mode("errorifexists").partitionBy("month").parquet(f"{path}/_versions/{version}")
        _switch_months(df.sparkSession, path, version, df.schema, before)
        _written_here.add(f"{path}/_versions/{version}")
        return
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def add_rows(df: DataFrame, path: str) -> None:
    """Add rows to the months of a table split by month alone, all in one switch.

    Nothing stored is read or written again, and the rows are written by the tasks that make them.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.mode("errorifexists").partitionBy("month").parquet(f"{path}/_versions/{version}")
    number, now = _current_months(spark, path)
    added = now["added"] | {m: [*now["added"].get(m, []), version] for m in _months_in_version(spark, path, version)}
    _point_to(spark, path, number + 1, {"schema": df.schema.jsonValue(), "months": now["months"], "added": added})
    _written_here.add(f"{path}/_versions/{version}")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored table; of one split by month, the current version of each month and the rows added to it."""
    number, current = _current_months(spark, path)
    if not number:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    schema, folders = schema or StructType.fromJson(current["schema"]), {}
    added = [(month, version) for month, versions in current["added"].items() for version in versions]
    for month, version in sorted([*current["months"].items(), *added]):
        folders.setdefault(f"{path}/_versions/{version}", []).append(month)
    tables = [
        spark.read.schema(schema).option("basePath", version).parquet(*[f"{version}/month={m}" for m in months])
        for version, months in folders.items()
    ]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to a folder. Other errors, such as a store that can't be reached, are raised."""
    return any(n == "_current" or not n.startswith(("_", ".")) for n in _names(spark, path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder (reliable, survives lost executors).

    Used between the steps of long jobs, and for rows that a job reads several times. The
    shuffles that led to ``df`` are removed from the executors' disks once it is stored.
    """
    from tallyflow.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new plan, as a plan keeps the setting it was made under
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
