"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import output_dir

#: Characters between words: space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back, so that
    later steps neither compute it again nor depend on the executors that did."""
    path = output_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def id_remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``; NULL ids have none."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, max_rows: int) -> DataFrame:
    """text and label of up to ``max_rows`` labelled ids: those with the smallest
    hashes, which is a uniform sample. Only their ids are sorted."""
    ids = (
        labels.where(learn_from & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, max_rows: int):
    """``labelled_texts`` as a pandas frame; texts of other rows never leave the executors."""
    return labelled_texts(docs, labels, label, learn_from, max_rows).toPandas()


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches that are sorted by ``keys``."""
    kept: list[pa.RecordBatch] = []
    for b in batches:
        if not len(b):
            continue
        columns = [b[k].to_numpy() for k in keys]
        if kept and any(kept[-1][k][-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(kept)
            kept = []
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1 if len(b) > 1 else []
        if len(changes):
            yield pa.Table.from_batches([*kept, b.slice(0, changes[-1])])
            kept = [b.slice(changes[-1])]
        else:
            kept.append(b)
    if kept:
        yield pa.Table.from_batches(kept)
