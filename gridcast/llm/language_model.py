"""A bigram language model whose counts live in a Bloom filter.

Counts of all words and word pairs are gathered over the whole corpus, each
range of hashes in a task of its own. A count is kept by its order of magnitude:
the filter holds the pair "n-gram, level" for every level up to the count's own,
so a count is read by probing level after level until one is missing. The filter
grows with the number of n-grams and leaves none out. What is sent to the workers
at a time has a fixed limit: a larger filter goes to them in portions, and the
levels found in each are kept with the texts until the last.

The chances of all words that may come next sum to at most 1. Counts are rounded
down where they speak for a word and up where they divide. The more words there
are, the more probes a first level takes, so that few words seem to follow another
without ever having done so, and room for those few is set aside.

Beside the model's score, each text gets its exact add-one unigram score. The
most frequent words' counts are sent along with the filter; the rest, of which
there can be any number, are joined."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.common import id_remainder, read_documents, stored
from gridcast.llm.words import Texts, mix64, texts, words

#: Stands for the end of a text, and as the word before the first.
END = np.uint64(0x5851F42D4C957F2D)
#: The least count of each level, four levels to a doubling; level 0 is a count of 0.
LEAST = np.unique(np.ceil(2 ** (np.arange(-4, 168) / 4)).astype(np.int64) * (np.arange(-4, 168) >= 0))
#: The largest count of each level.
MOST = np.append(LEAST[1:], LEAST[-1] * 2) - 1
#: Words that may seem to follow another without having done so, on average.
FALSE_FOLLOWERS = 4
#: Probes for each level above the first. A count is read one level too high once in 2**MORE_PROBES times.
MORE_PROBES = 6
FLUSH = 1 << 22
CHUNK = 1 << 17


def tokens(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the hashes of the pairs that end
    at each, and where each text begins."""
    w = words(t, lower=True)
    current = np.insert(w.hashes, w.of[1:], END)
    before = np.concatenate([[END], current[:-1]]).astype(np.uint64)
    return current, mix64(before * np.uint64(0x9E3779B97F4A7C15) + current), w.of + np.arange(len(w.of))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def level_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEAST, counts, "right") - 1


def probes(keys: np.ndarray, level: int, bits: int, first_probes: int) -> np.ndarray:
    """Bit places within the keys' part of the filter, one row per probe."""
    seed = mix64(keys + np.uint64(level * 0xC2B2AE3D27D4EB4F % 2**64))
    step = (seed >> np.uint64(32)) | np.uint64(1)
    number = first_probes if level == 1 else MORE_PROBES
    return np.stack([((seed + np.uint64(k) * step) & np.uint64(0xFFFFFFFF)) * np.uint64(bits) >> np.uint64(32) for k in range(number)])


@dataclass
class Model:
    """What goes to the workers beside the filter."""

    first_probes: np.ndarray  # of each part of the filter
    vocabulary: np.ndarray  # the most frequent words, ascending
    counts: np.ndarray
    n_tokens: int
    n_words: int
    spare: float  # count set aside for false followers
    trust: float  # the count of a word at which its followers weigh as much as all words

    def known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the frequent words, and which of the words are among them."""
        if not len(self.vocabulary):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        among = self.vocabulary[at] == keys
        return np.where(among, self.counts[at], 0), among

    def levels(self, keys: np.ndarray, bits: dict[int, Broadcast]) -> np.ndarray:
        """The level of each n-gram's count; 0 where the given parts have none."""
        keys, back = np.unique(keys, return_inverse=True)
        cuts = np.searchsorted(part_of(keys, len(self.first_probes)), np.arange(len(self.first_probes) + 1))
        found = np.zeros(len(keys), np.uint8)
        for part, shared in bits.items():
            live, level = np.arange(cuts[part], cuts[part + 1]), 1
            data = np.frombuffer(shared.value, np.uint8)
            while len(live):
                places = probes(keys[live], level, 8 * len(data), int(self.first_probes[part])).astype(np.int64)
                live = live[(data[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(0)]
                found[live] = level
                level += 1
                if level == len(LEAST):
                    break
        return found[back]

    def read(self, t: Texts, bits: dict[int, Broadcast], earlier: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, the levels of each and of the pair that it ends, and where each text
        begins. ``earlier``: each text's levels in portions sent before, if any."""
        current, pairs, of = tokens(t)
        levels = np.stack([self.levels(current, bits), self.levels(pairs, bits)])
        if not earlier.null_count:
            levels = np.maximum(levels, np.frombuffer(b"".join(earlier.to_pylist()), np.uint8).reshape(-1, 2).T)
        return current, levels, of

    def probability(self, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The chance of a word after another, by the levels of both and of their pair."""
        single = (LEAST[word] + 1) / (self.n_tokens + self.n_words + 1)
        follows = np.where((word > 0) & (before > 0), LEAST[pair], 0) * (1 - 2.0 ** (1 - MORE_PROBES))
        return (follows + self.trust * single) / (MOST[before] + self.spare + self.trust)


def sums(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, of[:-1]) if len(of) > 1 else np.zeros(0, values.dtype)


def gather(docs: DataFrame, parts: int) -> DataFrame:
    """One row for each of ``parts`` ranges of hashes: its words and their counts,
    and its part of the filter."""
    def blobs(collected: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for pair, lists in enumerate(collected):
            keys, counts = np.unique(np.concatenate(lists or [np.zeros(0, np.uint64)]), return_counts=True)
            cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
            rows = [(p, pair, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            for k in range(0, len(rows), 64):
                yield pa.record_batch([pa.array(c) for c in zip(*rows[k:k + 64])], ["part", "pair", "keys", "counts"])
            lists.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collected, n = [[], []], 0
        for b in batches:
            for t in texts(b["text"]):
                current, pairs, _ = tokens(t)
                collected[0].append(current)
                collected[1].append(pairs)
                n += len(current)
                if n > FLUSH:
                    yield from blobs(collected)
                    n = 0
        yield from blobs(collected)

    def total(group: pa.Table) -> pa.Table:
        merged = []
        for pair in (0, 1):
            rows = group.filter(pa.compute.equal(group["pair"], pair))
            keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.int64)
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            merged.append((keys[first], np.add.reduceat(counts, first) if len(first) else counts))
        (vocabulary, times), (_, pair_times) = merged
        keys, counts = (np.concatenate(x) for x in zip(*merged))
        levels = level_of(counts)
        # words are dealt out evenly, so this part tells how many there are in all
        first_probes = max(MORE_PROBES, math.ceil(math.log2(max(len(vocabulary), 1) * parts / FALSE_FOLLOWERS)))
        entries = len(keys) * first_probes + (levels - 1).sum() * MORE_PROBES
        bits = np.zeros(8 * math.ceil(entries / math.log(2) / 8), bool)
        for level in range(1, int(levels.max()) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for k in range(0, len(keys), CHUNK):
                bits[probes(keys[k:k + CHUNK], level, len(bits), first_probes).ravel().astype(np.int64)] = True
        own = level_of(times)
        row = {"part": group["part"][0].as_py(), "words": vocabulary.view(np.int64), "times": times,
               "bits": np.packbits(bits, bitorder="little").tobytes(), "first_probes": first_probes,
               "false_rate": float(bits.mean() ** first_probes), "pairs_once": int((pair_times == 1).sum()),
               "level_n": np.bincount(own, minlength=len(LEAST)),
               "level_sum": np.bincount(own, times, len(LEAST)).astype(np.int64)}
        return pa.table({k: pa.array([v]) for k, v in row.items()})

    counted = docs.select("text").mapInArrow(count, "part long, pair long, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(
        total, "part long, words array<long>, times array<long>, bits binary, first_probes long, false_rate double, pairs_once long, "
               "level_n array<long>, level_sum array<long>")


@dataclass
class Trained:
    """A model on the driver; its filter is read from ``ranges``, part by part, as it is sent."""

    ranges: DataFrame
    portions: list[tuple[int, int]]  # first and last part
    counts: DataFrame  # word, n
    model: Model
    shared: Broadcast

    def send(self, portion: tuple[int, int]) -> dict[int, Broadcast]:
        rows = self.ranges.where(F.col("part").between(*portion)).select("part", "bits").toLocalIterator()
        return {r["part"]: self.ranges.sparkSession.sparkContext.broadcast(bytes(r["bits"])) for r in rows}

    def prepared(self, docs: DataFrame, row: Column) -> DataFrame:
        """row, text and the levels found in all portions but the last (NULL if there is one only)."""
        docs = docs.select(row.alias("row"), "text", F.lit(None).cast("binary").alias("levels"))
        model = self.shared
        for portion in self.portions[:-1]:
            bits = self.send(portion)

            def run(batches: Iterator[pa.RecordBatch], bits: dict[int, Broadcast] = bits) -> Iterator[pa.RecordBatch]:
                for b in batches:
                    for t in texts(b["text"]):
                        some = b.slice(t.first, len(t))
                        _, levels, of = model.value.read(t, bits, some["levels"])
                        each = [levels[:, i:j].T.tobytes() for i, j in zip(of, of[1:])]
                        yield pa.record_batch([some["row"], some["text"], pa.array(each, pa.binary())], ["row", "text", "levels"])

            docs = stored(docs.mapInArrow(run, docs.schema), "found_levels")
            for part in bits.values():
                part.unpersist()
        return docs


def even_weight(level_n: np.ndarray, level_sum: np.ndarray, pairs_once: int) -> float:
    """The count of a word at which its own followers weigh as much as all words.

    Pairs seen once tell how many of the coming pairs will be new. The weight is such
    that the model expects as many, given how often the words before them occur."""
    mean = level_sum / np.maximum(level_n, 1)
    low, high = 1e-3, 1e9
    for _ in range(100):
        middle = math.sqrt(low * high)
        fresh = (level_sum * middle / (mean + middle)).sum()
        low, high = (middle, high) if fresh < pairs_once else (low, middle)
    return low


def portions_of(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Neighbouring parts of at most ``limit`` bytes in all, or single ones."""
    out, total = [], 0
    for part, size in enumerate(sizes.tolist()):
        if out and total + size <= limit:
            out[-1], total = (out[-1][0], part), total + size
        else:
            out.append((part, part))
            total = size
    return out


def frequent(ranges: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that occur ``least`` times or more, ascending, and their counts."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w, n in zip(b["words"], b["times"]):
                w, n = w.values.to_numpy(), n.values.to_numpy()
                yield pa.record_batch([pa.array([x[n >= least].tobytes()]) for x in (w, n)], ["words", "times"])

    rows = ranges.select("words", "times").mapInArrow(pick, "words binary, times binary").collect()
    words_, times = (np.frombuffer(b"".join(r[c] for r in rows), kind) for c, kind in (("words", np.uint64), ("times", np.int64)))
    order = np.argsort(words_)
    return words_[order], times[order]


def train(docs: DataFrame, filter_bits: int = 1 << 31, frequent_words: int = 1 << 18) -> Trained:
    """The model of all texts.

    At most ``filter_bits`` bits and ``frequent_words`` exact counts go to the workers
    at a time. Neither changes any result."""
    parts = max(16, docs.rdd.getNumPartitions())  # grows with the input, so that each part fits a task
    ranges = stored(gather(docs, parts), "ngram_counts")
    sizes, first_probes = np.zeros(parts, np.int64), np.zeros(parts, np.int64)
    level_n, level_sum = np.zeros(len(LEAST), np.int64), np.zeros(len(LEAST), np.int64)
    pairs_once, false_rate = 0, 0.0
    for r in ranges.select("part", F.octet_length("bits").alias("size"), "first_probes", "false_rate", "pairs_once", "level_n", "level_sum").collect():
        sizes[r["part"]], first_probes[r["part"]] = r["size"], r["first_probes"]
        level_n, level_sum = level_n + r["level_n"], level_sum + r["level_sum"]
        pairs_once, false_rate = pairs_once + r["pairs_once"], false_rate + r["false_rate"] / parts
    above = np.cumsum(level_n[::-1])[::-1]
    least = int(np.argmax(np.append(above, 0) <= frequent_words))
    vocabulary, times = frequent(ranges, int(np.append(LEAST, MOST[-1] + 1)[least]))
    n_words = int(level_n.sum())
    followers = n_words * false_rate
    model = Model(first_probes, vocabulary, times, int(level_sum.sum()), n_words,
                  followers + 3 * math.sqrt(followers), even_weight(level_n, level_sum, pairs_once))
    counts = ranges.select(F.explode(F.arrays_zip("words", "times")).alias("x")).select(F.col("x.words").alias("word"), F.col("x.times").alias("n"))
    return Trained(ranges, portions_of(sizes, filter_bits // 8), counts, model, docs.sparkSession.sparkContext.broadcast(model))


def score_texts(docs: DataFrame, trained: Trained, *keep: Column) -> DataFrame:
    """doc_id, the ``keep`` columns, n_tokens, n_known, base_score and score of every row.

    An empty or NULL text is a single end. Words never counted have add-one mass."""
    picked = trained.prepared(docs, F.struct(F.col("doc_id").cast("long").alias("doc_id"), *keep))
    shared, bits = trained.shared, trained.send(trained.portions[-1])
    schema = picked.select("row").schema.add("n_tokens", "long").add("n_frequent", "long").add("logs", "double").add("score", "double").add("rare", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in texts(b["text"]):
                model = shared.value
                word, levels, of = model.read(t, bits, b["levels"].slice(t.first, len(t)))
                exact, among = model.known(word)
                chance = model.probability(levels[0], np.roll(levels[0], 1), levels[1])  # the last token is an end
                rare = np.flatnonzero(~among)
                yield pa.record_batch([
                    b["row"].slice(t.first, len(t)), pa.array(np.diff(of)), pa.array(sums(among.astype(np.int64), of)),
                    pa.array(sums(np.where(among, np.log10(exact + 1), 0), of)), pa.array(sums(np.log10(chance), of)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, of).astype(np.int32)), pa.array(word[rare].view(np.int64)))], schema.names)

    scored = stored(picked.mapInArrow(run, schema).withColumn("key", F.monotonically_increasing_id()), "text_scores")
    rest = scored.select("key", F.explode("rare").alias("word")).groupBy("key", "word").agg(F.count("*").alias("times"))
    rest = rest.join(trained.counts, "word").groupBy("key").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    mass = math.log10(trained.model.n_tokens + trained.model.n_words + 1)
    return scored.join(rest, "key", "left").select(
        "row.*", "n_tokens", (F.col("n_frequent") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * mass).alias("base_score"), "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out seventh.
    Rows with a NULL id are never held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    trained = train(docs.where(~held_out))
    return score_texts(docs, trained, held_out.alias("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained.model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
