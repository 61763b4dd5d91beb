"""Nearest neighbours through randomly rotated one-bit codes.

A vector is taken relative to a centre, turned by a fixed random rotation into
more dimensions than it had, and kept as the signs of its coordinates plus two
numbers: its length and how well the signs follow its direction. From these
alone comes an estimate of the distance to any query, with a bound on the
estimate's error. Only vectors whose bound leaves them a chance are measured
exactly.

Queries and vectors meet in a grid of bounded cells: every cell holds a block of
the index and a block of the queries, whatever the size of either table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import stored

#: Standard deviations of the estimate that the error bound allows for.
CONFIDENCE = 4.0
_SIGNS = np.where(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), 1.0, -1.0).T


class Codes:
    """Turns vectors into codes and estimates distances from them."""

    def __init__(self, centre: np.ndarray, seed: int = 0, least_bits: int = 256):
        self.centre = centre
        self.bits = max(least_bits, -(-len(centre) // 8) * 8)
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(self.bits, self.bits)))[0]
        self.turn = turn[:len(centre)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, lengths, and the inner products of the signs with the directions."""
        moved = vectors - self.centre
        length = np.sqrt((moved**2).sum(1))
        turned = (moved / np.where(length > 0, length, 1)[:, None]) @ self.turn
        follow = np.abs(turned).sum(1) / math.sqrt(self.bits)
        return np.packbits(turned > 0, axis=1), length, np.where(length > 0, follow, 1)

    def bounds(self, query: np.ndarray, codes: np.ndarray, length: np.ndarray, follow: np.ndarray):
        """Lower and upper bounds of the squared distances to the query."""
        moved = query - self.centre
        own = math.sqrt((moved**2).sum())
        turned = (moved @ self.turn).reshape(-1, 8) / math.sqrt(self.bits)
        by_byte = turned @ _SIGNS  # for each byte of a code, its 256 possible sums
        products = by_byte[np.arange(codes.shape[1]), codes].sum(1) / follow * length
        slack = CONFIDENCE * own * length * np.sqrt(np.maximum(1 - follow**2, 0) / (self.bits - 1)) / follow
        middle = length**2 + own**2 - 2 * products
        return middle - 2 * slack, middle + 2 * slack


def floats(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_cell(coder: Codes, index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of the cell's vectors for each of its queries."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(index) or not len(queries):
        return schema.empty_table()
    ids, vectors = index["vec_id"].to_numpy(), floats(index["vector"])
    codes = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    length, follow = index["length"].to_numpy(), index["follow"].to_numpy()
    found = []
    for query_id, query in zip(queries["vec_id"].to_numpy(), floats(queries["vector"]), strict=True):
        low, high = coder.bounds(query, codes, length, follow)
        low[ids == query_id], high[ids == query_id] = np.inf, np.inf
        reach = np.partition(high, k - 1)[k - 1] if len(ids) > k else np.inf
        near = np.flatnonzero((low <= reach) & (ids != query_id))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=schema)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, fit_rows: int = 10_000,
                       cell_rows: int = 16_384, cell_queries: int = 4_096) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k`` nearest
    vectors of each query, nearest first, ties to the smaller id.

    ``vectors`` has vec_id and embedding; others of its columns are ignored. Rows
    without an id, and vectors that are NULL, zero, hold NULL or non-finite
    components, or are of another than the most common length, take no part.
    Rows with equal ids are one vector, the smallest if they differ. The codes' centre is the mean of up to
    ``fit_rows`` vectors; every vector is coded."""
    value = F.col("embedding")
    usable = vectors.where(
        F.col("vec_id").isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.size(value).alias("size"), value.alias("vector"), is_query.alias("asks"))
    # copies would take each other's places among the nearest
    usable = stored(usable.groupBy("vec_id", "size").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    sizes = usable.groupBy("size").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    size = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.col("size") == size["size"]).withColumn("vector", F.col("vector").cast("array<double>"))
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).toPandas()["vector"]
    shared = vectors.sparkSession.sparkContext.broadcast(Codes(np.stack(sample.to_list()).mean(0)))

    def encode(batches):
        for b in batches:
            codes, length, follow = shared.value.encode(floats(b["vector"])) if len(b) else (np.empty((0, 1), np.uint8), [], [])
            yield pa.record_batch([b["vec_id"], b["vector"], pa.array([x.tobytes() for x in codes], pa.binary()),
                                   pa.array(length, pa.float64()), pa.array(follow, pa.float64())],
                                  ["vec_id", "vector", "code", "length", "follow"])

    down, across = math.ceil(size["n"] / cell_rows), max(1, math.ceil(size["asking"] / cell_queries))
    dealt = F.monotonically_increasing_id()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = usable.select("vec_id", "vector").mapInArrow(encode, "vec_id long, vector array<double>, code binary, length double, follow double")
    index = index.withColumn("row", (dealt % down).cast("int")).withColumn("column", every(across))
    queries = usable.where("asks").select("vec_id", "vector", (dealt % across).cast("int").alias("column")).withColumn("row", every(down))
    found = index.groupBy("row", "column").cogroup(queries.groupBy("row", "column")).applyInArrow(
        lambda left, right: search_cell(shared.value, left, right, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
