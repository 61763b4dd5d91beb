"""Session helpers: UTC pinning and the shared output folder.

Jobs that write tables put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), which every executor can reach. A
session that names none gets a folder in its warehouse, which is shared too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from gridcast.functions.timefn import pin_utc


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; one in the warehouse when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """Folder for a job's tables under the shared root; a fresh one per run by default."""
    base = f"{shared_root(spark)}/gridcast/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC calendar, adaptive execution."""
    pin_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
