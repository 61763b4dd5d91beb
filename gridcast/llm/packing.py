"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised and dealt into groups of bounded size, and each group is
packed by itself. Large pieces are sorted and cut into classes of equal
cardinality, and all of a class count as long as its longest. With so few sizes,
good configurations (which sizes share a sequence) can be searched for and used
many times over. Real pieces then take the places of their class, which leaves
gaps, and the small pieces go where they fit most tightly."""

from __future__ import annotations

import math
import os
import re
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import read_documents, stored

#: The id that ends every document.
END = 0
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that the faster of two equal encoders leaves to the other: characters on
#: whose class the libraries' Unicode versions may differ, and huge white space.
_UNUSUAL = re.compile(r"[^\x00-ɏ]|\s{1000}")


@cache
def encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the vocabulary ``byte_bpe_50k`` in ``folder``."""
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def encode(text: str) -> list[int]:
        if _UNUSUAL.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of at most ``size`` ids and where they start; the first takes the remainder."""
    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
    return ((start, ids[start:end]) for start, end in zip(cuts, cuts[1:]))


def token_rows(batches: Iterator[pa.RecordBatch], tokenizer_dir: str, size: int) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """doc_id, piece, start, length, checksum and ids of each piece, one after the other."""
    encode = encoder(tokenizer_dir)
    for b in batches:
        for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
            ids = np.array([*encode(text.as_py() or ""), END], "<u4")
            for piece, (start, part) in enumerate(cut(ids, size)):
                yield doc_id, piece, start, len(part), zlib.crc32(part), part.tobytes()


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = 2048) -> DataFrame:
    """Every document's tokens and an end, cut only if longer than ``size``; the
    first of several pieces takes the remainder. Columns: doc_id, piece, start,
    length and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r[:-1] for r in token_rows(batches, tokenizer_dir, size))
        while some := list(islice(rows, 10_000)):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*some), _KINDS, strict=True)], [c.split()[0] for c in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE)


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Which sizes share a sequence, and how many sequences are filled that way.

    ``sizes`` ascend. The largest size left is joined by the one, two or three
    others that fill the sequence best, as often as the counts allow."""
    left = counts.copy()
    while left.any():
        live = np.flatnonzero(left)
        chosen, room = [int(live[-1])], capacity - int(sizes[live[-1]])
        while len(chosen) < capacity:
            spare = left - np.bincount(chosen, minlength=len(left))
            free = np.flatnonzero(spare > 0)
            free = free[sizes[free] <= room]
            if not len(free):
                break
            first = sizes[free]
            # for each choice of a next size, the best further one beside it
            at = np.searchsorted(first, room - first, "right") - 1
            at = np.where((at == np.arange(len(free))) & (spare[free] < 2), at - 1, at)
            filled = first + np.where(at >= 0, first[at], 0)
            best = int(np.argmax(filled + first / (4 * capacity)))
            chosen.append(int(free[best]))
            room -= int(first[best])
        used, times = np.unique(chosen, return_counts=True)
        repeat = int((left[used] // times).min())
        left[used] -= times * repeat
        yield chosen, repeat


def pack(lengths: np.ndarray, capacity: int = 2048, classes: int = 512, small: float = 1 / 8) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset in it for every length (1 to ``capacity``)."""
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > capacity * small]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    if len(large):
        members = np.array_split(large, min(classes, len(large)))
        longest = np.array([lengths[m[0]] for m in members])
        sizes, of = np.unique(longest, return_inverse=True)  # equal sizes are one class
        members = [np.concatenate([m for m, k in zip(members, of, strict=True) if k == size]) for size in range(len(sizes))]
        taken = np.zeros(len(sizes), np.int64)
        for chosen, repeat in configurations(sizes, np.array([len(m) for m in members]), capacity):
            used = np.zeros(repeat, np.int64)
            for size in chosen:
                items = members[size][taken[size]:taken[size] + repeat]
                taken[size] += repeat
                sequence[items] = len(filled) + np.arange(repeat)
                offset[items] = used
                used += lengths[items]
            filled += used.tolist()
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    for k, used in enumerate(filled):
        gaps[capacity - used].append(k)
    open_gaps = sum(1 << room for room, some in enumerate(gaps) if some)
    for item in order[len(large):].tolist():
        length = int(lengths[item])
        fitting = open_gaps >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = gaps[room].pop()
            if not gaps[room]:
                open_gaps ^= 1 << room
        else:
            room, k = capacity, len(filled)
            filled.append(0)
        sequence[item], offset[item] = k, filled[k]
        filled[k] += length
        gaps[room - length].append(k)
        open_gaps |= 1 << (room - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` of 1 to ``size``) and for each its
    sequence_id and offset. The pieces are stored first, so that a recomputed task
    deals them alike; repeated rows are packed like others."""
    kept = stored(pieces.withColumn("_deal", F.rand(0)), "token_pieces")
    groups = max(1, math.ceil(kept.count() / group_rows))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(group: pa.Table) -> pa.Table:
        base = group["_group"][0].as_py() << 40
        sequence, offset = pack(group["length"].to_numpy(), size)
        group = group.drop_columns(["_group"])
        return group.append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    dealt = kept.withColumn("_group", F.floor(F.col("_deal") * groups)).drop("_deal")
    return dealt.groupBy("_group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = 2048) -> DataFrame:
    """One row per piece of every document: its tokens' place in the documents and
    in the packed sequences. An empty or NULL text is a single end token."""
    return pack_pieces(token_pieces(docs, tokenizer_dir, size), size)


def pack_with_tokens(docs: DataFrame, tokenizer_dir: str, size: int = 2048, tokens_at_once: int = 1 << 23) -> DataFrame:
    """``pack_documents`` with each piece's tokens, as little-endian 32-bit ``ids``.

    Tokens take more room than texts, so they aren't moved: each task packs its own
    documents, about ``tokens_at_once`` tokens at a time, and only the last sequence
    of each lot stays emptier than it could be. Documents should come in no
    particular order, as after a global shuffle."""
    names = [*(c.split()[0] for c in PIECE.split(", ")), "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = token_rows(batches, tokenizer_dir, size), TaskContext.get().partitionId() << 40
        more = True
        while more:
            lot, n = [], 0
            while n < tokens_at_once and (more := (row := next(rows, None)) is not None):
                lot.append(row)
                n += row[3]
            sequence, offset = pack(np.array([r[3] for r in lot], np.int64), size)
            for k in range(0, len(lot), 1000):
                columns = [pa.array(c, t) for c, t in zip(zip(*lot[k:k + 1000]), [*_KINDS, pa.binary()], strict=True)]
                yield pa.record_batch([*columns, pa.array(first + sequence[k:k + 1000]), pa.array(offset[k:k + 1000])], names)
            first += int(sequence.max(initial=-1)) + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids binary, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
