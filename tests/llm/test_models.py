import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridcast.llm import language_model, nearest, quality_model, toxicity


def test_neighbours_match_a_full_search(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 24)).round(2)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [math.nan] * 24, 1), (1003, [None] * 24, 1), (1004, [1.0], 1), (None, [1.0] * 24, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=7, cell_rows=100, cell_queries=5).collect()
    for q in range(0, 600, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != q][:7]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert len(found) == 12 * 7
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_one_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(40, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 2, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 3, k=10).orderBy("rank").collect()
    far = np.sqrt(((vectors - vectors[3]) ** 2).sum(1))
    assert [r.vec_id for r in found] == np.argsort(far)[1:11].tolist()


def test_scores_of_the_language_model(spark, documents):
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["the", "A", "b", "é", "cat"]) for _ in range(draw.randrange(40))) for _ in range(80)] + [None, ""]
    docs = documents(texts)
    model = language_model.train(docs, filter_bits=1 << 20, frequent_words=3)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    portioned = language_model.train(docs, filter_bits=500, frequent_words=3)
    assert len(portioned.portions) > 1 == len(model.portions)
    assert {r.doc_id: r.score for r in language_model.score_texts(docs, portioned).collect()} == {k: r.score for k, r in rows.items()}
    words = [re.findall(r"\S+", (t or "").lower()) + ["\n"] for t in texts]
    seen = Counter(w for x in words for w in x)
    for i, x in enumerate(words):
        base = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in x)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(x), len(x)) and abs(rows[i].base_score - base) < 1e-6
        assert rows[i].score < 0
    empty = documents([])
    assert language_model.score_texts(empty, language_model.train(empty, 1 << 12)).count() == 0


def test_chances_of_the_next_word_are_probabilities(documents):
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{min(int(x), 9000)}" for x in draw.zipf(1.3, 400)) for _ in range(150)]
    trained = language_model.train(documents(texts))
    model, bits = trained.model, trained.send(trained.portions[0])
    block = next(language_model.texts(pa.array(texts)))
    every, counts = np.unique(language_model.tokens(block)[0], return_counts=True)
    levels = np.append(model.levels(every, bits), 0)  # 0: a word never seen
    assert (language_model.LEAST[levels[:-1]] <= counts).mean() > 0.95
    for place in [*np.argsort(-counts)[:40], *range(0, len(every), 50)]:
        pairs = language_model.mix64(every[place:place + 1] * np.uint64(0x9E3779B97F4A7C15) + every)
        chances = model.probability(levels, levels[place], np.append(model.levels(pairs, bits), 0))
        assert 0.7 < chances.sum() <= 1 and chances.min() > 0


def test_repeated_rows_and_clashing_columns_of_the_language_model(documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "b " * 200_000)], extra=("word", "n", "key", "row", "levels"))
    rows = language_model.score_texts(docs, language_model.train(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 2, 2), (1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 200_001, 200_001)]


def held_out_hits(documents, score, train):
    """Share of unseen texts on the right side of one half; the label is a single marked word."""
    draw = random.Random(4)

    def text(label):
        words = [draw.choice("abcdefghij") * draw.randrange(1, 6) for _ in range(draw.randrange(5, 90))]
        return " ".join(words[:3] + ["grumble" if label else "pleasant"] + words[3:])

    labels = np.array([i % 2 for i in range(400)], float)
    model = train([text(x) for x in labels], labels)
    rows = score(documents([text(i % 2) for i in range(100)] + [None, ""]), model).collect()
    assert len(rows) == 102 and all(0 <= r.score <= 1 for r in rows)
    return sum((r.score > 0.5) == r.doc_id % 2 for r in rows if r.doc_id < 100)


def test_toxicity_model_learns_a_word(documents):
    assert held_out_hits(documents, toxicity.score_toxicity, toxicity.train) >= 95


def test_quality_model_learns_a_word(documents):
    assert held_out_hits(documents, quality_model.score_quality, quality_model.train) >= 95
