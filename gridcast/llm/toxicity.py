"""Toxicity scored by a small recurrent network over overlapping windows.

Each word enters as its own vector beside the mean vector of its character
sequences, which also reads words that training never saw. A
gated recurrent layer reads a window of words in both directions, attention
pools its states, and the pooled state gives the window's margin. A text is as
toxic as its worst window, so one insult in a long text counts and nothing is
cut off. The network is trained here, in numpy, on whole labelled texts: each
pass learns from the window of every text that currently looks worst."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import id_remainder, labelled_texts, read_documents
from gridcast.llm.words import LOWER, Texts, mix64, texts, words

WINDOW, STRIDE = 32, 24
WORD_BITS, WORD_SIZE, CHAR_SIZE, HIDDEN = 15, 4, 8, 8
#: Characters in a sequence; it ends at each byte of the word and may reach back past its start.
SEQUENCE = 4
BATCH = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def start_weights(seed: int) -> dict[str, np.ndarray]:
    """Both directions are stacked along the first axis of the recurrent weights."""
    draw = np.random.default_rng(seed)
    size = WORD_SIZE + CHAR_SIZE
    shapes = {"word": (1 << WORD_BITS, WORD_SIZE), "char": (1 << WORD_BITS, CHAR_SIZE), "input": (2, size, 3 * HIDDEN),
              "state": (2, HIDDEN, 3 * HIDDEN), "focus": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
    scale = {"word": 0.0, "char": 0.02, "input": size**-0.5, "state": HIDDEN**-0.5, "focus": 0.3, "out": 0.3}
    weights = {k: draw.normal(0, scale[k], s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "shift": np.zeros(1, np.float32)}


@dataclass
class Vocabulary:
    """Distinct words of some texts: hashed ids of the words and of their character sequences."""

    ids: np.ndarray
    chars: np.ndarray
    bounds: np.ndarray

    def vectors(self, w: dict[str, np.ndarray]) -> np.ndarray:
        """One row per word, and a last row of zeros that pads short windows."""
        if not len(self.ids):
            return np.zeros((1, WORD_SIZE + CHAR_SIZE), np.float32)
        means = np.add.reduceat(w["char"][self.chars], self.bounds[:-1]) / np.diff(self.bounds)[:, None]
        rows = np.concatenate([w["word"][self.ids], means], 1, dtype=np.float32)
        return np.concatenate([rows, np.zeros((1, rows.shape[1]), np.float32)])

    def part(self, rows: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
        """The words that ``rows`` use, and the rows by their new numbers."""
        used, at = np.unique(rows, return_inverse=True)
        if used[-1] != len(self.ids):
            used = np.append(used, len(self.ids))
        used = used[:-1]
        sizes = self.bounds[used + 1] - self.bounds[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        chars = self.chars[np.repeat(self.bounds[used] - ends[:-1], sizes) + np.arange(ends[-1])]
        return Vocabulary(self.ids[used], chars, ends), at.reshape(rows.shape)


def sequences(data: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashed id of the characters that end at each byte ``at``, the ``place``-th of its word."""
    code = np.zeros(len(at), np.uint64)
    for k in range(SEQUENCE):
        code |= np.where(place >= k, LOWER[data[np.maximum(at - k, 0)]], 0).astype(np.uint64) << np.uint64(8 * k)
    return (mix64(code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def windows(t: Texts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The distinct words, the windows as rows of word numbers, and each
    document's first window. A text without words has one window of padding."""
    w = words(t, lower=True)
    _, first, number = np.unique(w.hashes, return_index=True, return_inverse=True)
    sizes = w.ends[first] - w.starts[first]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    at = np.repeat(w.starts[first], sizes) + place
    vocabulary = Vocabulary((w.hashes[first] >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                            sequences(t.data, at, place), bounds)
    n = np.diff(w.of)
    per_doc = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    of = np.concatenate([[0], np.cumsum(per_doc)])
    start = np.repeat(w.of[:-1], per_doc) + STRIDE * (np.arange(of[-1]) - np.repeat(of[:-1], per_doc))
    numbers = np.append(number, len(first)).astype(np.int32)
    places = start.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    places[places >= np.repeat(w.of[1:], per_doc)[:, None]] = len(number)
    return vocabulary, numbers[places], of


def forward(w: dict, vectors: np.ndarray, rows: np.ndarray, keep: bool = False):
    """Margins of the windows; with ``keep`` also what the gradient needs."""
    gates = vectors @ w["input"] + w["bias"]  # direction, word, gate
    n, pad = len(rows), len(vectors) - 1
    both = np.stack([rows, rows[:, ::-1]])
    h = np.zeros((2, n, HIDDEN), np.float32)
    states, steps = np.zeros((WINDOW, 2, n, HIDDEN), np.float32), []
    for k in range(WINDOW):
        x = np.stack([gates[0][both[0, :, k]], gates[1][both[1, :, k]]])
        a = h @ w["state"]
        zr = sigmoid(x[..., :2 * HIDDEN] + a[..., :2 * HIDDEN])
        z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
        c = np.tanh(x[..., 2 * HIDDEN:] + r * a[..., 2 * HIDDEN:])
        live = (both[:, :, k] != pad)[..., None]
        new = np.where(live, c + z * (h - c), h)
        if keep:
            steps.append((h, z, r, c, a[..., 2 * HIDDEN:], live))
        h = states[k] = new
    hs = np.concatenate([states[:, 0], states[::-1, 1]], -1)  # word, window, both directions
    focus = np.where((rows != pad).T, hs @ w["focus"], -1e9)
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = (focus[..., None] * hs).sum(0)
    margin = pooled @ w["out"] + w["shift"][0]
    return (margin, (both, steps, hs, focus, pooled)) if keep else margin


def worst_word(w: dict, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return vectors[:, [0, WORD_SIZE]].sum(1)[rows].max(1)


def margins_of(w: dict, vocabulary: Vocabulary, rows: np.ndarray, measure: Callable = forward) -> np.ndarray:
    """Margins of any number of windows, with the vectors of a few at a time."""
    parts = (vocabulary.part(rows[k:k + BATCH]) for k in range(0, len(rows), BATCH))
    return np.concatenate([measure(w, part.vectors(w), at) for part, at in parts])


def sum_by(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows with each key from 0 to n - 1."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        out[keys[order[first]]] = np.add.reduceat(rows[order], first)
    return out


def gradients(w: dict, vocabulary: Vocabulary, vectors: np.ndarray, kept: tuple, error: np.ndarray) -> dict:
    """Slopes of the loss for every weight, given its slope at each margin."""
    both, steps, hs, focus, pooled = kept
    g = {"out": pooled.T @ error, "shift": error.sum(keepdims=True), "state": np.zeros_like(w["state"])}
    d_pooled = error[:, None] * w["out"]
    d_focus = focus * ((hs * d_pooled).sum(-1) - (pooled * d_pooled).sum(-1))
    g["focus"] = np.einsum("kn,knh->h", d_focus, hs)
    d_hs = focus[..., None] * d_pooled + d_focus[..., None] * w["focus"]
    d_states = np.stack([d_hs[..., :HIDDEN], d_hs[::-1, :, HIDDEN:]], 1)
    d_inputs = np.zeros((2, *both.shape[1:], 3 * HIDDEN), np.float32)
    d_h = np.zeros_like(d_states[0])
    for k in reversed(range(WINDOW)):
        h, z, r, c, a, live = steps[k]
        d_h = d_h + d_states[k]
        d_new = np.where(live, d_h, 0)
        d_c = d_new * (1 - z) * (1 - c * c)
        d_x = np.concatenate([d_new * (h - c) * z * (1 - z), d_c * a * r * (1 - r), d_c], -1)
        d_a = np.concatenate([d_x[..., :2 * HIDDEN], d_c * r], -1)
        g["state"] += np.swapaxes(h, 1, 2) @ d_a
        d_h = np.where(live, d_new * z, d_h) + d_a @ np.swapaxes(w["state"], 1, 2)
        d_inputs[:, :, k] = d_x
    d_gates = np.stack([sum_by(both[side].ravel(), d_inputs[side].reshape(-1, 3 * HIDDEN), len(vectors)) for side in (0, 1)])
    d_gates[:, -1] = 0
    g["bias"] = d_gates.sum(1, keepdims=True)
    g["input"] = vectors.T @ d_gates
    d_vectors = (d_gates @ np.swapaxes(w["input"], 1, 2)).sum(0)[:-1]
    sizes = np.diff(vocabulary.bounds)
    g["word"] = sum_by(vocabulary.ids, d_vectors[:, :WORD_SIZE], 1 << WORD_BITS)
    g["char"] = sum_by(vocabulary.chars, np.repeat(d_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0), 1 << WORD_BITS)
    return g


@dataclass
class ToxicityModel:
    """Network weights, and the line from a text's worst margin to its log-odds."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def worst(self, t: Texts) -> np.ndarray:
        vocabulary, rows, of = windows(t)
        vectors = vocabulary.vectors(self.weights)
        margins = [forward(self.weights, vectors, rows[k:k + BATCH]) for k in range(0, len(rows), BATCH)]
        return np.maximum.reduceat(np.concatenate(margins), of[:-1])

    def score(self, t: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.worst(t).astype(np.float64) + self.shift)


def odds(pairs: Iterable[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Log-odds of the label given that an id occurs in a document, pulled to 0 for
    rare ids. ``pairs``: documents and ids, each document in one part only."""
    share, seen, toxic = labels.mean(), np.zeros(1 << WORD_BITS), np.zeros(1 << WORD_BITS)
    for documents, ids in pairs:
        documents, ids = np.divmod(np.unique((documents << WORD_BITS) | ids), 1 << WORD_BITS)
        seen += np.bincount(ids, minlength=1 << WORD_BITS)
        toxic += np.bincount(ids, labels[documents], 1 << WORD_BITS)
    return np.log((toxic + 10 * share) / (seen - toxic + 10 * (1 - share)) * (1 - share) / share)


def characters(vocabulary: Vocabulary, documents: np.ndarray, numbers: np.ndarray, step: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and the character sequences of their words, a few documents at a time."""
    sizes = np.diff(vocabulary.bounds)
    cuts = np.searchsorted(documents, np.arange(0, documents.max(initial=0) + step + 1, step))
    for a, b in zip(cuts, cuts[1:]):
        some = numbers[a:b]
        ends = np.cumsum(sizes[some])
        at = np.repeat(vocabulary.bounds[some] - ends + sizes[some], sizes[some]) + np.arange(ends[-1] if len(ends) else 0)
        yield np.repeat(documents[a:b], sizes[some]), vocabulary.chars[at]


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic line from margins to labels, by Newton's method with a slight ridge."""
    x = np.stack([margins, np.ones_like(margins)], 1).astype(np.float64)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * (line - [1, 0])), -2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def train(sample: list[str], labels: np.ndarray, epochs: int = 10, batch: int = 256, rate: float = 0.01,
          unknown: float = 0.5, seed: int = 0) -> ToxicityModel:
    """Fits by Adam on the logistic loss. Without both labels, scores are the label's share."""
    model = ToxicityModel(start_weights(seed))
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        return ToxicityModel(model.weights, 0.0, float(np.log(share / (1 - share))))
    vocabulary, rows, of = windows(next(texts(pa.array(sample, pa.string()), 1 << 62)))
    w, draw = model.weights, np.random.default_rng(seed)
    used = [np.unique(rows[a:b]) for a, b in zip(of[:-1], of[1:], strict=True)]
    used = [x[x < len(vocabulary.ids)] for x in used]
    document, number = np.repeat(np.arange(len(used)), [len(x) for x in used]), np.concatenate(used)
    w["word"][:, 0] = odds([(document, vocabulary.ids[number])], labels) / 2
    w["char"][:, 0] = odds(characters(vocabulary, document, number), labels)
    means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        # before the first pass, a window is as bad as its worst word
        margins = margins_of(w, vocabulary, rows, forward if epoch else worst_word)
        worst = np.array([a + np.argmax(margins[a:b]) for a, b in zip(of[:-1], of[1:], strict=True)])
        order = draw.permutation(len(labels))
        for k in range(0, len(order), batch):
            some = order[k:k + batch]
            part, at = vocabulary.part(rows[worst[some]])
            vectors = part.vectors(w)
            hidden = draw.random(len(vectors)) < unknown  # as if never seen, so that characters must do
            vectors[hidden, :WORD_SIZE] = 0
            margin, kept = forward(w, vectors, at, keep=True)
            slopes = gradients(w, part, vectors, kept, ((sigmoid(margin) - labels[some]) / len(some)).astype(np.float32))
            step += 1
            for name, g in slopes.items():
                m, v = means[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    model.slope, model.shift = calibrate(np.maximum.reduceat(margins_of(w, vocabulary, rows), of[:-1]), labels)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_columns: bool = False) -> DataFrame:
    """doc_id and score (0 to 1) of every row, or with ``keep_columns`` all columns
    of ``docs`` in ``row`` beside the score. Empty and NULL texts get the score of
    a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    first = F.struct("*").alias("row") if keep_columns else F.col("doc_id").cast("long")
    picked = docs.select(first, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [shared.value.score(t) for t in texts(b.column(1))]
            yield pa.record_batch([b.column(0), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                  [b.schema.names[0], "score"])

    return picked.mapInArrow(run, picked.schema[:1].add("score", "double"))


def train_from_labels(docs: DataFrame, labels: DataFrame, learn_from, max_rows: int = 6000) -> ToxicityModel:
    """A model from up to ``max_rows`` labelled documents for which ``learn_from`` holds.
    One task trains it, so that neither texts nor gradients need the driver's memory."""
    sample = labelled_texts(docs, labels, "toxic", learn_from, max_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True))  # in any run alike
        model = train([text for text, _ in rows], np.array([label for _, label in rows], float))
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], np.zeros(0))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned outside the held-out third. Rows with a NULL id are never held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    model = train_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
