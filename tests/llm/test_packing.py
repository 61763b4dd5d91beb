import os
import zlib

import numpy as np
import pytest

from gridcast.llm.packing import pack, pack_documents, pack_with_tokens


def test_sequences_are_full_and_gapless():
    draw = np.random.default_rng(0)
    for lengths in (draw.integers(1, 2049, 5000), np.full(7, 2048), np.full(9, 700), np.array([1]), np.zeros(0, int)):
        sequence, offset = pack(lengths)
        for s in set(sequence.tolist()):
            mine = sorted(zip(offset[sequence == s], lengths[sequence == s]))
            assert [o for o, _ in mine] == [sum(n for _, n in mine[:k]) for k in range(len(mine))] and sum(n for _, n in mine) <= 2048
    sequence, _ = pack(lengths := draw.integers(1, 2049, 20000))
    assert len(set(sequence.tolist())) <= 1.01 * lengths.sum() / 2048


def check_places(pieces, size):
    """Sequences are gapless and no longer than ``size``."""
    taken = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == taken.get(p.sequence_id, 0)
        taken[p.sequence_id] = p.offset + p.length
    assert max(taken.values(), default=0) <= size
    return taken


def test_pieces_give_back_the_tokens(documents):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizers")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "one two", "word " * 70, "日本 ok", " " * 1500 + "x", "long text. " * 30_000]
    docs = documents(texts + texts[:4], extra=("length", "piece"))
    plain = pack_documents(docs, folder, size=32).collect()
    check_places(plain, 32)
    for at_once in (1, 500, 1 << 23):
        pieces = pack_with_tokens(docs.repartition(2), folder, size=32, tokens_at_once=at_once).collect()
        check_places(pieces, 32)
        place = lambda p: (p.doc_id, p.piece, p.start, p.length, p.ids_crc32)
        assert sorted(map(place, pieces)) == sorted(map(place, plain))
        for i, text in enumerate(texts + texts[:4]):
            mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
            ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
            assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
            assert all(p.length == 32 for p in mine[1:]) and all(p.ids_crc32 == zlib.crc32(p.ids) for p in mine)
    assert pack_with_tokens(docs.limit(0), folder).count() == pack_documents(docs.limit(0), folder).count() == 0
