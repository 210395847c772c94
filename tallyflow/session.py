"""Session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; minutes, hours, days and months are cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach, and
    it is used as is. Only when the session leaves it unset (local runs and
    tests) is a fresh local folder made and set.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tallyflow-")
        try:
            spark.conf.set(CHECKPOINT_DIR_KEY, root)
        except Exception:  # a static setting on some deployments; the context still gets it
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
