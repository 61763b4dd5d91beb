"""Document quality scored by a factorisation machine.

A document is a sparse vector: its distinct words, hashed, and the bins that
its structure falls into (length, symbols, digits, capitals, repetition). The
machine adds to each feature's weight a low-rank weight for every pair of
features. The sum over all pairs follows from sums and sums of squares, so a
text is scored in time linear in its length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import id_remainder, labelled_sample, read_documents
from gridcast.llm.words import Texts, texts, words

WORD_BITS = 16
BINS = 16
#: Bytes counted for the structure features: symbols, digits, capitals, sentence marks, exclamations and bars.
COUNTED = ("#*$%&<>", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:?", "!", "|")
STRUCTURE = len(COUNTED) + 5
FEATURES = (1 << WORD_BITS) + STRUCTURE * BINS
_CLASSES = [np.isin(np.arange(256), [ord(c) for c in x]) for x in COUNTED]


def sums_of(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]] along the first axis; 0 where empty."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64 if values.dtype == bool else values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0, dtype=out.dtype)
    return out


def features(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: feature ids, their values, and where each document's begin."""
    w = words(t)
    n, size = np.diff(w.of), np.maximum(np.diff(t.bounds), 1)
    buckets = (w.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    keys = np.unique((w.document << WORD_BITS) | buckets)
    of, ids = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    distinct = np.bincount(of, minlength=len(t))
    again = np.zeros(len(w.hashes), bool)
    again[1:] = w.hashes[1:] == w.hashes[:-1]
    some = np.maximum(n, 1)
    shares = [sums_of(x[t.data], t.bounds) / size for x in _CLASSES]
    shares += [distinct / some, sums_of(again, w.of) / some, sums_of(t.data == 10, t.bounds) / some]
    bins = [np.sqrt(np.minimum(x, 1)) * (BINS - 1) for x in shares]
    bins += [np.log2(1 + n), sums_of(w.ends - w.starts, w.of) / some]
    bins = np.minimum(np.stack(bins, 1).astype(np.int64), BINS - 1) + (1 << WORD_BITS) + BINS * np.arange(STRUCTURE)
    rows = np.concatenate([of, np.repeat(np.arange(len(t)), STRUCTURE)])
    order = np.argsort(rows, kind="stable")
    values = np.concatenate([1 / np.sqrt(distinct[of]), np.full(bins.size, STRUCTURE**-0.5)])
    return (np.concatenate([ids, bins.ravel()])[order], values[order].astype(np.float32),
            np.searchsorted(rows[order], np.arange(len(t) + 1)))


@dataclass
class FactorisationMachine:
    bias: float
    table: np.ndarray  # per feature: its weight, then its factors

    def parts(self, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins, and the factor sums that the gradient also needs."""
        x = self.table[ids] * values[:, None]
        sums = sums_of(x, bounds)
        squares = sums_of((x[:, 1:] ** 2).sum(1), bounds)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, sums[:, 1:]

    def score(self, t: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self.parts(*features(t))[0].astype(np.float64)))


def train(sample: list[str], labels: np.ndarray, factors: int = 8, epochs: int = 6, batch: int = 128,
          rate: float = 0.1, decay: float = 2e-5, seed: int = 0) -> FactorisationMachine:
    """Fits by AdaGrad on the logistic loss. Without both labels, scores are the label's share."""
    draw = np.random.default_rng(seed)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros((FEATURES, 1 + factors), np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    model.table[:, 1:] = draw.normal(0, 0.05, (FEATURES, factors))
    rows = []
    for t in texts(pa.array(sample, pa.string())):
        ids, values, bounds = features(t)
        rows += [(ids[a:b], values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    seen = np.full_like(model.table, 1e-3)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for k in range(0, len(rows), batch):
            some = order[k:k + batch]
            ids, values = (np.concatenate([rows[i][j] for i in some]) for j in (0, 1))
            bounds = np.cumsum([0, *(len(rows[i][0]) for i in some)])
            margin, sums = model.parts(ids, values, bounds)
            error = (1 / (1 + np.exp(-margin)) - labels[some]) / len(some)
            model.bias -= rate * float(error.sum())
            used, at = np.unique(ids, return_inverse=True)
            of = np.repeat(np.arange(len(some)), np.diff(bounds))
            slopes = (error[of] * values)[:, None] * np.concatenate(
                [np.ones((len(ids), 1)), sums[of] - model.table[ids, 1:] * values[:, None]], 1)
            order_at = np.argsort(at, kind="stable")
            step = sums_of(slopes[order_at], np.searchsorted(at[order_at], np.arange(len(used) + 1))) + decay * model.table[used]
            seen[used] += step**2
            model.table[used] -= (rate * step / np.sqrt(seen[used])).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every row; empty and NULL texts are scored by their structure bins."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [shared.value.score(t) for t in texts(b.column(1))]
            yield pa.record_batch([b.column(0), pa.array(np.concatenate(scores or [[]]), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str, max_rows: int = 6000, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from up to ``max_rows`` labelled ones
    outside the held-out fifth. Rows with a NULL id are never held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    sample = labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality", ~held_out, max_rows)
    model = train(list(sample["text"]), sample["label"].to_numpy(float))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
