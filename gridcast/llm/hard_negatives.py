"""Hard negatives for contrastive training, found through segment summaries.

For every anchor vector come first its positives, the most similar vectors of its
own label, and then for each of these the most similar vectors of other labels
whose similarity is close to the positive's, but no higher.

Every vector is kept with summaries: it is cut into segments, and each segment has
its mean and its deviation (the length of what is left without the mean). The
product of the means, give or take the product of the deviations, bounds a
segment's inner product. A few wide segments rule most vectors out, finer ones most
of the rest, and only what is left is measured. Vectors are turned before they are
cut, such that the means carry the directions in which they differ most.

Anchors and vectors meet in a grid of bounded cells, whatever label they have."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.common import stored
from gridcast.llm.nearest import floats

#: Segments of a vector, from the first look to the last.
LEVELS = (4, 16, 32)
#: Vectors measured at every level to sharpen its bounds.
PROBES = 64
#: Share of the two vectors' lengths by which rounding may move a bound.
ROUNDING = 1e-9


def segment_basis(sample: np.ndarray) -> np.ndarray:
    """A rotation into a number of dimensions that the levels divide. The means of n
    segments are then the n directions with most of the sample's energy."""
    width = sample.shape[1]
    size = LEVELS[-1] * 2 ** max(0, math.ceil(math.log2(width / LEVELS[-1])))
    directions = np.zeros((width, size))
    directions[:, :width] = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    steps = np.ones((1, 1))  # orthonormal step functions, the first n of them constant on n segments
    while len(steps) < size:
        finer = np.kron(np.eye(len(steps)), [1, -1])
        steps = np.concatenate([np.kron(steps, [1, 1]), finer]) / math.sqrt(2)
    return directions @ steps


def summarise(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Means (times the root of a segment's width) and deviations, level after level."""
    turned = vectors @ basis
    out = []
    for n in LEVELS:
        parts = turned.reshape(len(turned), n, -1)
        mean = parts.mean(2, keepdims=True)
        out += [mean[:, :, 0] * math.sqrt(parts.shape[2]), np.sqrt(((parts - mean) ** 2).sum(2))]
    return np.concatenate(out, axis=1)


class Cell:
    """Some vectors with their summaries."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, summary = floats(rows["vector"]), floats(rows["summary"])
        cuts = np.cumsum([2 * n for n in LEVELS])[:-1]
        self.levels = np.split(summary, cuts, axis=1)
        self.length = np.sqrt((self.vectors**2).sum(1))

    def search(self, anchor: int, of: Cell, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Which of the cell's ``rows`` pass ``keep(lower, upper)`` at every level, and
        their inner products with the other cell's vector ``anchor``."""
        for mine, theirs in zip(self.levels, of.levels, strict=True):
            half = mine.shape[1] // 2
            middle = mine[rows, :half] @ theirs[anchor, :half]
            slack = mine[rows, half:] @ theirs[anchor, half:] + ROUNDING * self.length[rows] * of.length[anchor]
            # the most promising are measured at once, which tells what the others must reach
            best = np.argpartition(middle, -PROBES)[-PROBES:] if len(rows) > PROBES else np.arange(len(rows))
            middle[best], slack[best] = self.vectors[rows[best]] @ of.vectors[anchor], 0
            rows = rows[keep(middle - slack, middle + slack)]
        return rows, self.vectors[rows] @ of.vectors[anchor]  # whole numbers below 2^53 are exact

    def first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((self.ids[rows], -scores))[:k]


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def numbers(names: list[str], rows: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """Whole numbers as a table, from any number of pieces with an array per column."""
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [[]] * len(names)
    return pa.table({n: pa.array(np.asarray(c, np.int64)) for n, c in zip(names, columns, strict=True)})


def positives_in(index: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The cell's ``k`` best vectors of each anchor's label."""
    cell, asking, found = Cell(index), Cell(anchors), []
    of_label = {label: np.flatnonzero(cell.labels == label) for label in set(asking.labels.tolist())}
    for a, anchor_id in enumerate(asking.ids):
        rows = of_label[asking.labels[a]]
        rows, scores = cell.search(a, asking, rows[cell.ids[rows] != anchor_id], lambda low, high: high >= kth_largest(low, k))
        best = cell.first(rows, scores, k)
        found.append((np.full(len(best), anchor_id), cell.ids[rows[best]], scores[best]))
    return numbers(["anchor_id", "positive_id", "positive_score"], found)


def negatives_in(index: pa.Table, anchors: pa.Table, k: int, margin: int) -> pa.Table:
    """The cell's ``k`` best vectors of other labels for each anchor and positive."""
    cell, asking, found = Cell(index), Cell(anchors), []
    of_other = {label: np.flatnonzero(cell.labels != label) for label in set(asking.labels.tolist())}
    for a, positives in enumerate(anchors["positives"].to_pylist()):
        limits = np.array([p["positive_score"] for p in positives], np.int64)

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            wanted = np.zeros(len(low), bool)
            for most in limits:
                least = margin * most / 100
                surely = low[(low >= least) & (high <= most)]
                wanted |= (low <= most) & (high >= max(least, kth_largest(surely, k)))
            return wanted

        rows, scores = cell.search(a, asking, of_other[asking.labels[a]], keep)
        scores = scores.astype(np.int64)
        for p in positives:
            near = np.flatnonzero((100 * scores <= 100 * p["positive_score"]) & (100 * scores >= margin * p["positive_score"]))
            best = near[cell.first(rows[near], scores[near], k)]
            known = (np.full(len(best), x) for x in (asking.ids[a], p["positive_id"], p["positive_score"]))
            found.append((*known, cell.ids[rows[best]], scores[best]))
    return numbers(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)


def usable_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """vec_id, label, vector (whole numbers) and asks, one row per id."""
    value = F.col("embedding")
    rows = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("asks"), F.struct(
        F.col("label").cast("long").alias("label"), F.transform(value, lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector")).alias("x"))
    return rows.groupBy("vec_id").agg(F.min("x").alias("x"), F.max("asks").alias("asks")).select("vec_id", "x.*", "asks")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80,
                   fit_rows: int = 10_000, cell_rows: int = 16_384, cell_anchors: int = 8_192) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label; others of its columns are ignored.
    Components count as floor(256 x), and a score is the inner product of such whole
    numbers. Every anchor has its first ``positives`` other vectors of its label, and
    every such pair the first ``negatives`` vectors of other labels that score at least
    ``margin`` percent of the positive and at most as much. Higher scores come first,
    ties by smaller id. A pair without such vectors has no row.

    Rows without an id, label or vector, with NULL or non-finite components, or with
    vectors of another than the most common length take no part. Rows with equal ids
    are one vector, that of the smallest label and components. The rotation is fitted to up to ``fit_rows`` vectors;
    every vector is searched."""
    spark = vectors.sparkSession
    usable = stored(usable_vectors(vectors, is_anchor), "whole_vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    size = sizes.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = usable.where(F.size("vector") == size["size"])
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).toPandas()["vector"]
    shared = spark.sparkContext.broadcast(segment_basis(np.stack(sample.to_list())))

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            summary = summarise(floats(b["vector"]), shared.value) if len(b) else []
            yield b.append_column("summary", pa.array(list(summary), pa.list_(pa.float64())))

    summed = usable.mapInArrow(add_summaries, T.StructType([*usable.schema, T.StructField("summary", T.ArrayType(T.DoubleType()))]))
    summed = stored(summed.withColumn("deal", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))), "summed_vectors")
    down, across = math.ceil(size["n"] / cell_rows), max(1, math.ceil(size["asking"] / cell_anchors))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = summed.withColumn("row", (F.col("deal") % down).cast("int")).withColumn("column", every(across)).drop("asks", "deal")
    anchors = summed.where("asks").withColumn("column", F.floor(F.col("deal") / down).cast("int") % across).drop("asks", "deal")

    def in_cells(asking: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], *names: str) -> DataFrame:
        run = lambda left, right: search(left, right) if len(left) and len(right) else numbers(list(names), [])
        asking = asking.withColumn("row", every(down))
        asking = asking.toDF(*asking.columns).groupBy("row", "column")  # columns of its own: the index has the same source
        return index.groupBy("row", "column").cogroup(asking).applyInArrow(run, ", ".join(f"{n} long" for n in names))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = in_cells(anchors, lambda left, right: positives_in(left, right, positives), "anchor_id", "positive_id", "positive_score")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    pairs = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = in_cells(anchors.join(stored(pairs, "positives"), "vec_id"), lambda left, right: negatives_in(left, right, negatives, margin),
                     "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. The labels of every seventh are
    shifted by one, which makes near neighbours of other labels."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
