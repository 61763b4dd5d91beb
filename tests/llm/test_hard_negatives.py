import math

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.hard_negatives import LEVELS, hard_negatives, segment_basis, summarise

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, vector string"


def direct(rows, asks):
    """Every anchor's pairs by comparing it with every vector."""
    whole = {}
    for i, x, label, *_ in rows:
        if None in (i, x, label) or any(c is None or not math.isfinite(c) for c in x):
            continue
        row = (label, [math.floor(256 * float(np.float32(c))) for c in x])
        whole[i] = min(whole.get(i, row), row)
    out = []
    for a, (label, x) in whole.items():
        if not asks(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, (other, y) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(near)]
    return sorted(out)


def made_up(n=400, width=12, seed=1):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, width))
    rows = [(i, (centres[i % 4] + 0.5 * draw.normal(size=width)).astype(np.float32).tolist(), int(draw.integers(4)), "x", "y") for i in range(n)]
    return rows + [(n + i, rows[i % 5][1], i % 4, "x", "y") for i in range(40)]  # ties


def test_equals_comparing_all(spark):
    rows = made_up()
    rows += [rows[0], rows[3], (4, [9.0] * 12, 3, None, None), (None, [1.0] * 12, 1, None, None), (900, None, 1, None, None),
             (1000, [1.0] * 11 + [None], 1, None, None), (1010, [1.0] * 11 + [float("nan")], 1, None, None),
             (1020, [float("inf")] * 12, 1, None, None), (1030, [1.0] * 12, None, None, None), (1040, [0.0] * 12, 2, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = direct(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    for cells in ({}, {"cell_rows": 100, "cell_anchors": 10}):
        got = hard_negatives(df, F.col("vec_id") % 10 == 0, **cells)
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_few_or_no_rows(spark):
    df = spark.createDataFrame(made_up(6)[:6], SCHEMA)
    for some in (df.limit(0), df.limit(1), df.where("vec_id < 2"), df):
        rows = [tuple(r) for r in some.collect()]
        assert sorted(tuple(r) for r in hard_negatives(some, F.lit(True)).collect()) == direct(rows, lambda i: True)


def test_summaries_bound_inner_products():
    x = np.random.default_rng(2).normal(size=(60, 40)) + 1
    basis = segment_basis(x[:30])
    turned = x @ basis
    np.testing.assert_allclose(turned @ turned.T, x @ x.T)
    summary, exact, slacks, at = summarise(x, basis), x @ x.T, [], 0
    for n in LEVELS:
        mean, deviation = summary[:, at:at + n], summary[:, at + n:at + 2 * n]
        slack = deviation @ deviation.T
        assert (np.abs(exact - mean @ mean.T) <= slack + 1e-9).all()
        slacks.append(slack.mean())
        at += 2 * n
    assert slacks == sorted(slacks, reverse=True)
