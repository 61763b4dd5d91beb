"""Near copies among documents: sets of word n-grams joined by their overlap.

Two texts are linked if their sets' Jaccard similarity reaches a threshold. All
n-grams have one order over the whole corpus, rarest words first, and every set is
kept in that order. Linked sets then share one of their first few n-grams, which
is where candidates meet. A candidate's parity bitmap gives a lower bound on how
much it differs from another, which rules out nearly all false pairs without their
sets. What remains falls into small clusters, and each cluster's sets are joined in
a prefix tree: sets with the same beginning share its overlap with the set that is
looked for, and a branch is left as soon as too much is missing.

Equal sets are one node throughout, and texts that are connected already aren't
compared again, so a large group of copies costs little more than its size. No
link between different clusters is lost."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import read_documents, sorted_runs, stored
from gridcast.llm.components import components
from gridcast.llm.words import Texts, Words, mix64, texts, words

CELLS = 1 << 20
CHUNK = 1 << 14
#: Sets up to this size get bitmaps of a quarter as many bits; each further band is four times as large.
BAND = 2048
#: N-grams in a block of a cluster; larger clusters are joined block by block.
BLOCK = 1 << 22
STEP = 64
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each of a fixed number of hash cells occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for b in batches:
            for t in texts(b["text"]):
                total += np.bincount(cell_of(words(t, lower=True).hashes), minlength=CELLS)
        for k in range(0, CELLS, CHUNK):
            if total[k:k + CHUNK].any():
                yield pa.record_batch([pa.array([k]), pa.array([total[k:k + CHUNK].astype(np.uint32).tobytes()])], ["chunk", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["counts"].to_pylist())
        return pa.table({"chunk": rows["chunk"][:1], "counts": pa.array([total.tobytes()])})

    out = np.zeros(CELLS, np.int64)
    for r in docs.select("text").mapInArrow(count, "chunk long, counts binary").groupBy("chunk").applyInArrow(add, "chunk long, counts binary").collect():
        out[r["chunk"]:r["chunk"] + CHUNK] = np.frombuffer(r["counts"], np.int64)
    return out


def ngram_sets(t: Texts, w: Words, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in corpus order, and where each text begins.
    A text with fewer words is one n-gram. The high bits of an n-gram are the
    frequency of its rarest word; the rest is its hash."""
    n, document = np.diff(w.of), w.document
    level = np.minimum(np.log2(1 + counts[cell_of(w.hashes)]) * 1024, 65535).astype(np.uint64)
    code, rarest = w.hashes.copy(), level.copy()
    place = np.arange(len(code)) - w.of[document]
    for k in range(1, size):
        more = place + k < n[document]
        after = np.minimum(np.arange(len(code)) + k, len(code) - 1)
        code = np.where(more, mix64(code * SPREAD + w.hashes[after]), code)
        rarest = np.where(more, np.minimum(rarest, level[after]), rarest)
    starts = place < np.maximum(n - size + 1, 1)[document]
    grams = (rarest[starts] << np.uint64(48)) | (mix64(code[starts]) >> np.uint64(16))
    document = document[starts]
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return grams[first], np.searchsorted(document[first], np.arange(len(t) + 1))


def meeting_points(grams: np.ndarray, threshold: float) -> list[tuple[list[int], bytes]]:
    """For each size band that a set may share with linked ones: the keys under
    which they meet, and its parity bitmap."""
    n = len(grams)
    first = grams[:n - math.ceil(threshold * n - 1e-9) + 1]
    bands = {max(0, math.ceil(math.log(x / BAND, 4))) for x in (n, n / threshold) if x}
    out = []
    for band in sorted(bands):
        bits = BAND // 4 * 4**band
        parity = np.bincount((mix64(grams * SPREAD) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        out.append((mix64(first ^ mix64(np.array([band], np.uint64))).view(np.int64).tolist(), np.packbits(parity.astype(np.uint8)).tobytes()))
    return out


def set_hash(grams: np.ndarray) -> int:
    return int(mix64(grams * SPREAD).sum(dtype=np.uint64).view(np.int64))


class Groups:
    """Which nodes are connected, by what this task has seen."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (above := self.up.get(root, root)) != root:
            root = above
        while x != root:
            self.up[x], x = root, self.up.get(x, x)
        return root

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def candidate_links(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connects the nodes that meet under a key and whose bitmaps allow a link."""
    def of_group(nodes: np.ndarray, sizes: np.ndarray, bits: np.ndarray, groups: Groups) -> Iterator[tuple[int, int]]:
        order = np.argsort(sizes, kind="stable")
        while len(order):
            front, order = [order[0]], order[1:]
            while front and len(order):  # all that can be reached from the first
                x = front.pop()
                near = slice(*np.searchsorted(sizes[order], [sizes[x] * threshold - 1e-6, sizes[x] / threshold + 1e-6]))
                some = order[near]
                differ = np.bitwise_count(bits[some] ^ bits[x]).sum(1, dtype=np.int64)
                linked = differ * (1 + threshold) <= (1 - threshold) * (sizes[some] + sizes[x]) + 1e-6
                if linked.any():
                    front += some[linked].tolist()
                    yield from ((int(nodes[x]), int(nodes[y])) for y in some[linked] if groups.join(int(nodes[x]), int(nodes[y])))
                    order = np.delete(order, np.arange(near.start, near.stop)[linked])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups()
        for table in sorted_runs(batches, ["key"]):
            keys, nodes, sizes = (table[c].to_numpy() for c in ("key", "node", "n"))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            bitmaps, found = table["bits"].to_pylist(), []
            for a, b in zip(cuts, cuts[1:]):
                roots = {groups.find(x) for x in nodes[a:b].tolist()}
                if len(roots) > 1:
                    bits = np.frombuffer(b"".join(bitmaps[a:b]), np.uint64).reshape(b - a, -1)
                    found += of_group(nodes[a:b], sizes[a:b], bits, groups)
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def tree_links(nodes: list[int], sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int]]:
    """Links between sets, as many as it takes to connect what is linked.

    Sorted by their beginnings, the sets are the leaves of a prefix tree, left to
    right. ``hits`` holds the overlap along the path to the current leaf. Leaves that
    are connected with the set already are passed over without a look."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    nodes, sets = [nodes[i] for i in order], [sets[i] for i in order]
    fork = np.zeros(len(sets), np.int64)
    for i, (a, b) in enumerate(zip(sets, sets[1:]), 1):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        fork[i] = differ[0] if len(differ) else n
    sizes = np.array([len(x) for x in sets])
    hits = np.zeros(sizes.max(initial=0) + 1, np.int64)
    group = np.unique(nodes, return_inverse=True)[1]
    apart = len(set(group.tolist()))
    for i, own in enumerate(sets):
        if apart == 1:
            return
        later = slice(i + 1, None)
        fits = (group[later] != group[i]) & (sizes[later] >= threshold * len(own) - 1e-9) & (sizes[later] <= len(own) / threshold + 1e-9)
        known, cut, last, common = 0, None, i, len(own)
        for j in (np.flatnonzero(fits) + i + 1).tolist():
            common, last = min(common, int(fork[last + 1:j + 1].min())), j
            if group[i] == group[j] or (cut is not None and common >= cut):
                continue  # connected meanwhile, or still below the branch that was left
            # up to where this leaf's path left the one seen last, the overlap is known
            known, cut, common, other = min(known, common), None, len(hits), sets[j]
            while known < len(other):
                part = other[known:known + STEP]
                at = np.searchsorted(own, part)
                hits[known + 1:known + len(part) + 1] = hits[known] + np.cumsum(own[np.minimum(at, len(own) - 1)] == part)
                known += len(part)
                foreign, passed = known - hits[known], int(at[-1]) - hits[known]
                if foreign > (1 / threshold - 1) * len(own) + 1 or passed > (1 - threshold) * len(own) + 1:
                    cut = known
                    break
            else:
                both = int(hits[len(other)])
                if both >= threshold * (len(own) + len(other) - both) - 1e-9:
                    group[group == group[j]] = group[i]
                    apart -= 1
                    yield nodes[i], nodes[j]


def classes(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """doc_id, text_hash and n (distinct n-grams) of every row, and ``first``: the
    doc_id and text_hash of the row that stands for all that it is connected with.
    ``first`` is NULL for texts without words and where no equal text has an id."""
    counts = docs.sparkSession.sparkContext.broadcast(word_counts(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in texts(b["text"]):
                grams, of = ngram_sets(t, words(t, lower=True), counts.value, size)
                each = [grams[x:y] for x, y in zip(of, of[1:])]
                codes = [(set_hash(g), int(mix64(g ^ SPREAD).sum(dtype=np.uint64).view(np.int64))) for g in each]
                meet = [[{"keys": k, "bits": p} for k, p in meeting_points(g, threshold)] if len(g) else [] for g in each]
                yield pa.record_batch(
                    [b["doc_id"].slice(t.first, len(t)), b["text_hash"].slice(t.first, len(t)), pa.array(np.diff(of)), *(pa.array(c, pa.int64()) for c in zip(*codes)),
                     pa.array(meet, pa.list_(pa.struct([("keys", pa.list_(pa.int64())), ("bits", pa.binary())])))],
                    ["doc_id", "text_hash", "n", "code", "code2", "meet"])

    plain = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    sets = stored(plain.mapInArrow(describe, "doc_id long, text_hash long, n long, code long, code2 long, meet array<struct<keys: array<long>, bits: binary>>"), "ngram_sets")
    equal = sets.where("n > 0").groupBy("code", "code2", "n").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first"))
    named = equal.where("first IS NOT NULL").select("first.*", "code", "code2")
    # a set's node is its first hash
    nodes = sets.join(named, ["doc_id", "text_hash", "code", "code2"]).select(F.col("code").alias("node"), "n", F.explode("meet").alias("meet"))
    nodes = nodes.select("node", "n", "meet.*", F.length("meet.bits").alias("width"))
    places = nodes.select("node", "width", F.explode("keys").alias("key"))
    shared = places.withColumn("times", F.count("*").over(Window.partitionBy("key"))).where("times > 1").drop("times")
    meeting = shared.join(nodes.select("node", "width", "n", "bits"), ["node", "width"])
    near = meeting.repartition("key").sortWithinPartitions("key").mapInArrow(candidate_links(threshold), "a long, b long")
    clusters = stored(components(near), "clusters")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in texts(b["text"]):
                grams, of = ngram_sets(t, words(t, lower=True), counts.value, size)
                rows = [grams[x:y].tobytes() for x, y in zip(of, of[1:])]
                yield pa.record_batch([b["node"].slice(t.first, len(t)), b["root"].slice(t.first, len(t)), pa.array(rows, pa.binary())], ["node", "root", "grams"])

    members = plain.join(named.join(clusters, F.col("code") == F.col("node")), ["doc_id", "text_hash"]).select("node", "root", "text")
    members = stored(members.mapInArrow(sets_of, "node long, root long, grams binary").where("length(grams) > 0"), "cluster_sets")
    blocks = members.groupBy("root").agg(F.ceil(F.sum(F.length("grams")) / (8 * BLOCK)).cast("int").alias("blocks"))
    dealt = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # every pair of a cluster's blocks meets once
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "grams")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["root", "low", "high"]
        for table in sorted_runs(batches, keys):
            ids = np.stack([table[k].to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1).tolist(), ids.shape[1]]
            nodes, grams, found = table["node"].to_pylist(), table["grams"], []
            for a, b in zip(cuts, cuts[1:]):
                some = [np.frombuffer(x.as_buffer(), np.uint64) for x in grams[a:b]]
                found += tree_links(nodes[a:b], some, threshold)
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    order = ["root", "low", "high"]
    links = dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")
    roots = components(links)
    placed = equal.join(roots, F.col("code") == F.col("node"), "left")
    # few sets have links, so only those look for the least of their component
    least = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("least"))
    placed = placed.join(least, "root", "left").select("code", "code2", "n", F.coalesce("least", "first").alias("first"))
    return sets.join(placed, ["code", "code2", "n"], "left").select("doc_id", "text_hash", "n", "first")


def near_copies(docs: DataFrame, *, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the number of its distinct
    n-grams of ``size`` words, and the smallest doc_id that links lead to, itself
    included.

    Texts without words have no n-grams and no links. Repeated rows each return and
    are linked by their own text, also where different texts share an id. Rows without
    an id belong to the component of an equal text, if any, and form no links of their
    own."""
    return classes(docs, size, threshold).select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, *, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest
    id. Rows without an id stay, and so does one of each repeated row without words."""
    found = classes(docs, size, threshold)
    extra = found.where(F.struct("doc_id", "text_hash") != F.col("first")).select("doc_id", "text_hash").distinct()
    named = docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    named = named.join(extra, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"])
    return named.select("doc.*").unionByName(docs.where("doc_id IS NULL"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_documents(spark, data_dir), size=3, threshold=0.9)
