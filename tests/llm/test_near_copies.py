import random
import re
import time
from collections import Counter

import numpy as np

from gridcast.llm.components import components
from gridcast.llm.near_copies import near_copies, one_of_each, tree_links


def by_hand(texts, size, threshold):
    """Component of every text, with all pairs compared."""
    sets, up = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    def root(x):
        return x if up[x] == x else root(up[x])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                a, b = sorted((root(i), root(j)))
                up[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_links_match_all_pairs(documents):
    draw, texts = random.Random(5), {}
    for _ in range(25):
        words = [draw.choice("abcdef") + str(draw.randrange(40)) for _ in range(draw.choice([1, 2, 3, 30, 60, 300, 2300]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 20)):
                copy[draw.randrange(len(copy))] = f"Z{draw.randrange(999)}"
            texts[len(texts)] = "  ".join(copy)
    texts |= {900: None, 901: "", 902: " \n"}
    docs = documents(list(texts.items()), extra=("n", "node"))
    for size, threshold in ((3, 0.9), (5, 0.8)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size=size, threshold=threshold).collect()}
        assert found == by_hand(texts, size, threshold)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in by_hand(texts, 5, 0.8).values()}


def test_repeated_rows_and_missing_ids(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x y z"), (2, None)]
    found = Counter((r.doc_id, r.component_id) for r in near_copies(documents(rows)).collect())
    assert found == {(1, 1): 2, (None, 1): 1, (None, None): 1, (2, 2): 1}
    assert near_copies(documents([])).count() == 0


def test_different_texts_with_one_id(documents):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "u v w x y z"), (3, "U v w x y z"), (4, "k l m n o p"), (2, ""), (2, "")]
    found = Counter((r.doc_id, r.component_id) for r in near_copies(documents(rows)).collect())
    assert found == {(1, 1): 1, (2, 1): 1, (2, 2): 3, (3, 2): 1, (4, 4): 1}
    kept = [(r.doc_id, r.text) for r in one_of_each(documents(rows)).collect()]
    assert sorted(kept) == [(1, "a b c d e f"), (2, ""), (2, "u v w x y z"), (4, "k l m n o p")]


def test_many_copies_and_one_outsider_take_little_work():
    draw = np.random.default_rng(7)
    base = np.arange(100, dtype=np.uint64) * np.uint64(1000)
    sets = []
    for _ in range(20_000):
        own = base.copy()
        own[draw.integers(100)] += np.uint64(draw.integers(1, 999))
        sets.append(own)
    outsider = base.copy()
    outsider[::4] += np.uint64(1)
    began = time.process_time()
    links = list(tree_links(list(range(20_001)), [*sets[:9000], outsider, *sets[9000:]], 0.8))
    assert len(links) == 19_999 and all(9000 not in x for x in links)
    assert time.process_time() - began < 60


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(61)} | {99: 99, 100: 99}
