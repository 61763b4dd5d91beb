import random
from collections import Counter

import pyarrow as pa

from gridcast.llm import repeated_text
from gridcast.llm.repeated_text import portions, remove_repeats


def by_hand(texts, length):
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {k + i for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for i in range(length)}
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def limited(sort, size):
    def run(starts, parts, length):
        assert starts.sum() <= size
        return sort(starts, parts, length)

    return run


def test_every_byte_in_a_repeated_string_goes(documents):
    draw = random.Random(2)
    passages = ["".join(draw.choice(["ab ", "é", "the ", "z", "\n"]) for _ in range(150)) for _ in range(6)]
    texts = [None, "", "a" * 300, "ab" * 200, "x" * 100]
    for _ in range(60):
        texts.append("".join(draw.choice([draw.choice(passages), "".join(draw.choice("abcdefg ") for _ in range(90))]) for _ in range(draw.randrange(1, 5))))
    texts += texts[8:10]
    rows = {r.doc_id: r for r in remove_repeats(documents(texts, extra=("key", "runs")), length=100).collect()}
    data = [(t or "").encode() for t in texts]
    for i, kept in enumerate(by_hand(data, 100)):
        assert bytes(rows[i].kept) == kept and rows[i].n_bytes == len(data[i])
        assert rows[i].n_bytes - sum(x.end - x.start for x in rows[i].removed) == len(kept)


def test_a_passage_with_other_text_around_it_in_every_document(documents, monkeypatch):
    draw = random.Random(5)
    some = lambda n: "".join(draw.choice("abcdefg ") for _ in range(n))
    passage = some(260)
    texts = [some(draw.randrange(150)) + passage[draw.randrange(40):260 - draw.randrange(40)] + some(draw.randrange(150)) for _ in range(150)]
    texts += [passage, passage, "ab" * 200, "ab" * 170 + some(90)]
    # no anchor has more bytes than the sorting of suffixes may get at a time
    monkeypatch.setattr(repeated_text, "found_again", limited(repeated_text.found_again, 5000))
    rows = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(texts), length=100, wide=5000).collect()}
    assert [rows[i] for i in range(len(texts))] == by_hand([t.encode() for t in texts], 100)


def test_portions_keep_equal_anchors_together():
    table = pa.table({"anchor": [1, 1, 2, 3, 3, 3, 4, 5], "starts": [4, 4, 1, 9, 9, 9, 2, 2]})
    assert [x["anchor"].to_pylist() for x in portions(table, 10)] == [[1, 1, 2], [3, 3, 3], [4, 5]]


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
