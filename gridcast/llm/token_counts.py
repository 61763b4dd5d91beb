"""How many tokens a sentencepiece vocabulary makes of whole texts.

The library keeps tens of bytes for each character it encodes, so a long text is
encoded in overlapping chunks and spliced. A splice is exact wherever both chunks
have the same token in the same place. Merging pairs by rank gives a sequence of
tokens exactly if it gives each two neighbours of it when it encodes them alone:
the first merge across a border between two tokens would also happen between these
two alone. Up to the shared token all neighbours come from the left chunk, from
there on all come from the right one, so the spliced sequence is the whole text's.

A text of one repeated character can have its borders out of step for as long as it
runs. Where chunks share no token, their overlap is doubled until they do, in the
end up to the text's beginning."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import read_documents

#: Characters encoded in one call, whether of one text or of several short ones.
CHUNK = 1 << 16
OVERLAP = 128
_ID_BITS = 20


class Encoder:
    """Counts tokens with one model; ``chunk`` and ``overlap`` are in characters."""

    def __init__(self, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        # A character outside the vocabulary becomes its UTF-8 bytes, of which the first counts as the character.
        ids = range(self.model.vocab_size())
        self.is_byte = np.array([self.model.is_byte(i) for i in ids])
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.width = np.array([(not 0x80 <= int(p[1:-1], 16) < 0xC0) if b else len(p) for p, b in zip(pieces, self.is_byte, strict=True)], np.int64)

    def tokens(self, text: str, start: int, end: int) -> np.ndarray:
        """Place and id of each token of ``text[start:end]``, packed into one number each."""
        ids = np.array(self.model.encode(text[start:end]), np.int64)
        width = self.width[ids]
        # the library puts a space before every text it encodes
        return (start + np.cumsum(width) - width << _ID_BITS) | ids

    def shared(self, left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
        """Where the middle one of the tokens in both sequences stands in either."""
        whole = [np.flatnonzero(~self.is_byte[t & (1 << _ID_BITS) - 1]) for t in (left, right)]
        _, a, b = np.intersect1d(left[whole[0]], right[whole[1]], assume_unique=True, return_indices=True)
        return (int(whole[0][a[len(a) // 2]]), int(whole[1][b[len(b) // 2]])) if len(a) else None

    def count(self, text: str) -> int:
        """Tokens of one text, however long."""
        end = min(self.chunk, len(text))
        done = [self.tokens(text, 0, end)]  # together the tokens of text[:end]
        while end < len(text):
            stop, overlap, tail = min(end + self.chunk, len(text)), self.overlap, np.zeros(0, np.int64)
            while True:
                start = max(0, end - overlap)
                more = self.tokens(text, start, stop)
                if not start:
                    done = [more]
                    break
                while done and (not len(tail) or tail[0] >> _ID_BITS > start):
                    tail = np.concatenate([done.pop(), tail])
                border = self.shared(tail, more)
                if border:
                    done += [tail[:border[0]], more[border[1]:]]
                    break
                overlap *= 2
            end = stop
        return sum(map(len, done))

    def counts(self, texts: list[str]) -> Iterator[int]:
        """Tokens of every text; short ones are encoded several at a time."""
        waiting, size = [], 0
        for text in texts:
            if waiting and size + len(text) > self.chunk:
                yield from map(len, self.model.encode(waiting, num_threads=1))
                waiting, size = [], 0
            if len(text) > self.chunk:
                yield self.count(text)
            else:
                waiting.append(text)
                size += len(text)
        yield from map(len, self.model.encode(waiting, num_threads=1))


@cache
def encoder(model_file: str, chunk: int, overlap: int) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(model_file, chunk, overlap)


def count_tokens(docs: DataFrame, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``, which needs the
    columns doc_id and text; others are ignored.

    No begin or end tokens are added, and the names of special tokens are ordinary
    text. A NULL text is empty and has no tokens; rows with NULL or repeated ids are
    counted like any others. A text is encoded by one task in bounded memory: that
    of a chunk and 8 bytes for each of the text's tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model_file, chunk, overlap)
        for b in batches:
            counts = pa.array(known.counts([t or "" for t in b["text"].to_pylist()]), pa.int64())
            yield pa.record_batch([b["doc_id"], b["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of all documents by the vocabulary ``piece_bpe_32k``, and whether they exceed ``limit``."""
    counted = count_tokens(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
