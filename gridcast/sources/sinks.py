"""Table sinks. Writers overwrite, so a rerun after a stop replaces a partial
result; Spark's file committer publishes files only when a job commits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), fmt: str = "parquet",
                rebalance: bool = True) -> None:
    """Overwrites the table at ``path``. Rows of one partition are brought together
    first, as many files as their size asks for, so the number of files doesn't grow
    with that of tasks. ``rebalance=False`` keeps the rows where they are."""
    parts = list(partition_by)
    if parts and rebalance:
        df = df.hint("rebalance", *parts)
    w = df.write.mode("overwrite").format(fmt)
    if parts:
        w = w.partitionBy(*parts)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back: later stages start from
    the stored table, not from the full lineage, and survive lost executors."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder, cutting its
    lineage, computing it once: it is cached while the checkpoint files are
    written from the cached blocks, then uncached."""
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
