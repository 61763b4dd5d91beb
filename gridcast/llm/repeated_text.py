"""Removing every passage that occurs more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts anywhere
else. Strings are brought together by content: of the short grams in a string, the
one with the smallest hash is its anchor, so equal strings have equal anchors,
wherever they start. Neighbouring strings mostly share theirs and travel as one
segment. Equal segments are counted, not compared. Only segments that share an
anchor with different ones are sent on with their text. There all suffixes are
sorted by induction, which makes equal strings neighbours.

A passage that many documents have, each with other text around it, gives one
anchor more segments than a task can hold. Those are cut into blocks of string
starts, which are counted by hash wherever they are. Only different blocks that may
share strings are cut again, down to single ones."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import read_documents, sorted_runs, stored
from gridcast.llm.suffixes import sorted_suffixes
from gridcast.llm.words import Texts, mix64, prefix_sums, texts

LENGTH, GRAM = 400, 32
#: Bytes whose suffixes are sorted at a time.
PORTION = 1 << 22
#: Bytes of one anchor that a task may get; segments of anchors with more are counted in blocks.
WIDE = 1 << 20
#: String starts in a block, from the first cut to the last.
STEPS = (64, 8, 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def segments(t: Texts, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of string starts with the same anchor: the document, the first start in
    it, how many starts, and the hashes of the anchor and of all bytes covered."""
    n = len(t.data)
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("document", "start", "starts", "anchor", "code")}
    total, inverse = prefix_sums(t.data)
    grams = mix64((total[GRAM:] - total[:-GRAM]) * inverse[:n - GRAM + 1])
    places = np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum((grams & ~np.uint64(0xFFFFFFFF)) | places, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.maximum(np.diff(t.bounds) - length + 1, 0)
    document = np.repeat(np.arange(len(t)), sizes)
    start = np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = start + t.bounds[document]
    first = np.flatnonzero((np.diff(anchor[at], prepend=-1) != 0) | (start == 0))
    starts = np.diff(first, append=len(at))
    low, high = at[first], at[first] + starts + length - 1
    return {"document": document[first], "start": start[first], "starts": starts, "anchor": grams[anchor[low]].view(np.int64),
            "code": mix64((total[high] - total[low]) * inverse[low]).view(np.int64)}


def found_again(starts: np.ndarray, parts: list[bytes], length: int) -> Iterator[list[tuple[int, int]]]:
    """For each segment, the runs (first start, last start) of its strings that some
    other start has too. In the sorted suffixes of all segments, equal strings are
    neighbours."""
    # No UTF-8 text has the bytes FF and FE; here they part the segments, end the text and sort first.
    data = np.frombuffer(b"\xff".join([*parts, b"\xfe"]), np.uint8) + np.uint8(2)
    begins = np.cumsum([0, *(len(x) + 1 for x in parts)])[:-1]
    of = np.repeat(np.arange(len(parts)), starts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = begins[of] + place
    whole, again = np.zeros((2, len(data)), bool)
    whole[at] = True
    total, inverse = prefix_sums(data)
    last = np.zeros(0, np.int64)
    for some in sorted_suffixes(data, length):
        some = np.append(last, some[whole[some]])
        codes = (total[some + length] - total[some]) * inverse[some]
        same = codes[1:] == codes[:-1]
        again[some[1:][same]] = again[some[:-1][same]] = True
        last = some[-1:]
    again = again[at]
    edges = np.flatnonzero(np.diff(again, prepend=False) | (np.diff(of, prepend=-1) != 0))
    runs: list[list[tuple[int, int]]] = [[] for _ in parts]
    for a, b in zip(edges, np.append(edges[1:], len(again))):
        if again[a]:
            runs[of[a]].append((int(place[a]), int(place[b - 1])))
    yield from runs


def portions(table: pa.Table, size: int = PORTION) -> Iterator[pa.Table]:
    """The table in slices of about ``size`` starts that keep equal anchors together."""
    anchors, total = table["anchor"].to_numpy(), np.cumsum(table["starts"].to_numpy())
    ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
    first = 0
    while first < len(anchors):
        limit = (total[first - 1] if first else 0) + size
        fitting = ends[(ends > first) & (total[ends - 1] <= limit)]
        last = int(fitting[-1]) if len(fitting) else int(ends[np.searchsorted(ends, first, "right")])
        yield table.slice(first, last - first)
        first = last


def blocks(table: pa.Table, step: int, length: int) -> pa.Table:
    """The ``runs`` of each segment cut into blocks of up to ``step`` starts, with the
    hashes of all their bytes and of the core that every string of a block has.

    Equal strings have their anchor at the same distance. Blocks are cut by that
    distance, so equal strings are always in blocks with equal cores."""
    parts = table["part"].to_pylist()
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(x) for x in parts])
    begins = np.cumsum(sizes) - sizes
    total, inverse = prefix_sums(data)
    grams = mix64((total[GRAM:] - total[:-GRAM]) * inverse[:len(data) - GRAM + 1]).view(np.int64)
    hits = np.flatnonzero(grams == np.repeat(table["anchor"].to_numpy(), sizes)[:len(grams)])
    anchors = hits[np.searchsorted(hits, begins)]
    runs = table["runs"].combine_chunks()
    of = np.repeat(np.arange(len(parts)), runs.value_lengths().to_numpy())
    first, last = (runs.flatten().field(k).to_numpy() + begins[of] for k in (0, 1))
    near, far = (anchors[of] - last) // step, (anchors[of] - first) // step
    times = far - near + 1
    of, first, last = (np.repeat(x, times) for x in (of, first, last))
    block = np.repeat(near, times) + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    core = anchors[of] - block * step
    first, last = np.maximum(first, core - step + 1), np.minimum(last, core)
    hashed = lambda low, high: pa.array(mix64((total[high] - total[low]) * inverse[low]).view(np.int64))
    return pa.table({"anchor": table["anchor"].take(pa.array(of)), "code": table["code"].take(pa.array(of)), "first": first - begins[of],
                     "last": last - begins[of], "core": hashed(core, core - step + 1 + length), "whole": hashed(first, last + length)})


def counted_runs(parts: DataFrame, length: int) -> DataFrame:
    """anchor, code and runs of the segments in ``parts`` (anchor, code, runs, part) that
    have strings in common with others, however many share an anchor."""
    repeated, left = [], parts
    for step in STEPS:
        def cut(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for k in range(0, len(b), 2048):
                    yield from blocks(pa.Table.from_batches([b.slice(k, 2048)]), step, length).to_batches()

        some = stored(left.select("anchor", "code", "runs", "part").mapInArrow(
            cut, "anchor long, code long, first long, last long, core long, whole long"), "segment_blocks")
        if some.isEmpty():
            break
        kinds = stored(some.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct("anchor", "code", "first", "last")).alias("one")), "block_kinds")
        runs = F.collect_list(F.struct("first", "last")).alias("runs")
        repeated.append(some.join(kinds.where("times > 1").select("core", "whole"), ["core", "whole"]).select("anchor", "code", "first", "last"))
        # one block of each kind goes on, as others may share some of its strings
        mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = parts.drop("runs").join(kinds.join(mixed, "core").select("one.*").groupBy("anchor", "code").agg(runs), ["anchor", "code"])
    if not repeated:
        return parts.select("anchor", "code", "runs").limit(0)
    return reduce(DataFrame.union, repeated).groupBy("anchor", "code").agg(runs)


def repeated_runs(docs: DataFrame, length: int = LENGTH, wide: int = WIDE) -> DataFrame:
    """key and runs (first and last start) of each row of ``docs`` (key, text) that has
    strings which also start elsewhere. Rows with equal keys must have equal texts.
    Anchors whose segments have more than ``wide`` bytes are counted in blocks."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in texts(b["text"]):
                x = segments(t, length)
                key = b["key"].slice(t.first, len(t)).take(pa.array(x.pop("document")))
                yield pa.record_batch([key, *(pa.array(c, pa.int64()) for c in x.values())], ["key", *x])

    found = stored(docs.select("key", "text").mapInArrow(split, "key binary, start long, starts long, anchor long, code long"), "segments")
    classes = found.groupBy("anchor", "code").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "starts")).alias("one"))
    large = found.groupBy("anchor").agg(F.sum(F.col("starts") + length - 1).alias("bytes")).where(F.col("bytes") > wide)
    # not 0 for segments of large anchors, which need not meet
    apart = F.when(F.col("bytes").isNotNull(), F.col("code").bitwiseOR(F.lit(1))).otherwise(0)
    classes = classes.join(F.broadcast(large), "anchor", "left").withColumn("apart", apart).drop("bytes")
    classes = classes.withColumn("others", F.count("*").over(Window.partitionBy("anchor", "apart")) - 1)
    classes = stored(classes.where("times > 1 OR others > 0 OR apart <> 0"), "segment_classes")
    wanted = classes.where("others > 0 OR apart <> 0").groupBy("one.key").agg(
        F.collect_list(F.struct("anchor", "apart", "code", "one.start", "one.starts")).alias("wanted"))
    whole = F.col("text").cast("binary")
    cut = docs.select("key", "text").join(wanted, "key").select(F.explode(F.transform("wanted", lambda x: F.struct(
        x["anchor"].alias("anchor"), x["apart"].alias("apart"), x["code"].alias("code"), x["starts"].alias("starts"),
        F.substring(whole, (x["start"] + 1).cast("int"), (x["starts"] + length - 1).cast("int")).alias("part")))).alias("x")).select("x.*")

    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(table: pa.Table, runs: list[list[tuple[int, int]]], part: pa.ChunkedArray | pa.Array) -> list[pa.RecordBatch]:
            pairs = pa.array([[{"first": a, "last": b} for a, b in x] for x in runs], kind)
            return pa.table([table["anchor"], table["code"], pairs, part], ["anchor", "code", "runs", "part"]).to_batches()

        for run in sorted_runs(batches, ["anchor", "apart"]):
            alone = run.filter(pc.not_equal(run["apart"], 0))
            yield from rows(alone, [[(0, n - 1)] for n in alone["starts"].to_pylist()], alone["part"])
            for table in portions(run.filter(pc.equal(run["apart"], 0))):
                out = found_again(table["starts"].to_numpy(), table["part"].to_pylist(), length)
                yield from rows(table, list(out), pa.nulls(len(table), pa.binary()))

    order = ["anchor", "apart"]
    compared = stored(cut.repartition(*order).dropDuplicates([*order, "code"]).sortWithinPartitions(*order).mapInArrow(
        compare, "anchor long, code long, runs array<struct<first: long, last: long>>, part binary").where("size(runs) > 0"), "compared_segments")
    partly = compared.where("part IS NULL").drop("part").union(counted_runs(compared.where("part IS NOT NULL"), length))
    often = classes.where("times > 1").select("anchor", "code", F.lit(True).alias("often"))
    judged = often.join(partly, ["anchor", "code"], "full")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("starts") - 1).alias("last")))
    return found.join(judged, ["anchor", "code"]).select(
        "key", F.transform(F.when(F.col("often"), everything).otherwise(F.col("runs")),
                           lambda x: F.struct((x["first"] + F.col("start")).alias("first"), (x["last"] + F.col("start")).alias("last"))).alias("runs")
    ).groupBy("key").agg(F.flatten(F.collect_set("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, wide: int = WIDE) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, the ``removed`` byte ranges (start,
    end) in order, and ``kept``, the remaining bytes. NULL texts are empty; a cut may
    split a character, so what remains is binary."""
    key = F.unhex(F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text")))
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(b["text"], b["runs"].to_pylist(), strict=True):
                data, spans = text.as_buffer().to_pybytes(), []
                for first, last in sorted((x["first"], x["last"] + length) for x in runs or ()):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(last, spans[-1]["end"])
                    else:
                        spans.append({"start": first, "end": last})
                ends = [0, *(x["end"] for x in spans)]
                starts = [*(x["start"] for x in spans), len(data)]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[x:y] for x, y in zip(ends, starts, strict=True)))
            yield pa.record_batch([b["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    return keyed.join(repeated_runs(keyed, length, wide), "key", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document, and a digest of what stays."""
    spans = F.col("removed")
    total = F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", total.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
