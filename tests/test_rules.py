"""Hand-worked cases for the rules, on small frames built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from gridcast.functions.timefn import parse_offset_time
from gridcast.operators.fills import fill_forward_backward, interpolate_linear
from gridcast.operators.grid import day_grid, fill_hour_gaps
from gridcast.plans import features as ft
from gridcast.sources.gas import spread_daily_to_hours
from gridcast.sources.landing import keep_landing

OLD = "2026-03-01 12:00:00"
NEW = "2026-04-10 12:00:00"

# (ts, price, renewables / load, offers / load, expected); load is 1000
SNAP_CASES = [
    (OLD, -20.0, 0.0, 0.5, 0.0),
    (NEW, 149.99, 0.0, 0.5, 0.0),
    (OLD, 150.0, 0.35, 0.5, 150.0),
    (OLD, 499.99, 0.36, 0.5, 0.0),
    (OLD, 500.0, 0.9, 0.5, 500.0),
    (OLD, 2600.0, 0.0, 0.1, 2600.0),
    (OLD, 2600.01, 0.0, 0.19, 3400.0),
    (OLD, 2900.0, 0.0, 0.20, 2900.0),
    (OLD, 2900.01, 0.0, 0.5, 3400.0),
    ("2026-04-03 21:00:00", 3300.0, 0.0, 0.5, 3400.0),
    (NEW, 2800.0, 0.0, 0.1, 2800.0),
    (NEW, 3000.0, 0.0, 0.1, 4500.0),
    (NEW, 3200.0, 0.0, 0.5, 3200.0),
    (NEW, 5000.0, 0.0, 0.5, 4500.0),
    (NEW, 3000.0, 0.0, None, 3000.0),
    (NEW, None, 0.0, 0.5, None),
]


def _series(spark, values):
    base = dt.datetime(2026, 1, 1)
    rows = [("s1", base + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, price double")


def _prices(df):
    return [r.price for r in df.orderBy("ts").collect()]


def test_forward_then_backward_fill(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    assert _prices(fill_forward_backward(df, ["price"])) == [1, 1, 1, 1, 4, 4]


def test_interpolate(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    assert _prices(interpolate_linear(df, ["price"])) == [None, 1, 2, 3, 4, 4]


def test_fill_laws_idempotent_and_keep_known(spark):
    df = _series(spark, [None, 5.0, None, 7.0, None, None, 2.0])
    once = fill_forward_backward(df, ["price"])
    twice = fill_forward_backward(once, ["price"])
    assert _prices(once) == _prices(twice)
    assert [a for a, b in zip(_prices(once), _prices(df)) if b is not None] == [5, 7, 2]


def test_series_do_not_affect_each_other(spark):
    a = _series(spark, [None, 1.0, None])
    b = _series(spark, [9.0, None, None]).withColumn("series_id", F.lit("s2"))
    both = fill_forward_backward(a.unionByName(b), ["price"])
    assert _prices(both.where("series_id = 's1'")) == [1, 1, 1]
    assert _prices(both.where("series_id = 's2'")) == [9, 9, 9]


def test_rolling_features_on_row_numbers(spark):
    df = _series(spark, [float(i) for i in range(200)])
    for c in ("smp", "sfk_price", "pfk_price", "gas_price", "actual_total_gen", "planned_total_gen", "load_plan",
              "price_independent_sales"):
        df = df.withColumn(c, F.lit(1.0))
    feats = ft.with_features(df).where("price = 191").first()
    assert feats.price_lag_24 == 167 and feats.price_lag_48 == 143 and feats.price_lag_168 == 23
    assert feats.price_rolling_24h_mean == 155.5 and feats.price_rolling_168h_mean == 83.5
    assert math.isclose(feats.price_volatility_24h, 7.0711, rel_tol=1e-4)
    assert feats.price_momentum_24h == 24
    first = ft.with_features(df).where("price = 190").first()
    assert first.price_rolling_168h_mean is None


def test_spread_daily_to_hours(spark):
    days = [("s1", dt.datetime(2025, 1, 1, 21), 1.0), ("s1", dt.datetime(2025, 1, 2, 21), None),
            ("s1", dt.datetime(2025, 1, 3, 21), 3.0)]
    df = spark.createDataFrame(days, "series_id string, ts timestamp, gas_price double")
    got = [r.gas_price for r in spread_daily_to_hours(df).orderBy("ts").collect()]
    assert got == [1.0] * 24 + [None] * 24 + [3.0]


def test_offset_time_shapes(spark):
    texts = ["2025-03-01T00:00:00+03:00", "2025-03-01T00:00+03:00", "2025-02-28 21:00:00+00:00",
             "2025-03-01T00:00:00+03:00 ", "01/03/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_offset_time(F.col("t")).alias("ts")).collect()]
    assert got[:4] == [dt.datetime(2025, 2, 28, 21)] * 4 and got[4] is None


def test_keep_landing_earliest_whole_row(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [("s", t, None, 5, 1), ("s", t, 10.0, 5, 2), ("s", t, 11.0, 4, 9), ("s", t, 11.0, 4, 9),
            ("s", t + dt.timedelta(hours=1), float("nan"), 1, 0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, price double, run_id long, run_row int")
    got = {r.ts: r.price for r in keep_landing(df, ["price"]).collect()}
    assert got == {t: 11.0, t + dt.timedelta(hours=1): None}
    latest = {r.ts: (r.price, r.run_id) for r in keep_landing(df, ["price"], latest=True, with_order=True).collect()}
    assert latest[t] == (10.0, 5)


def test_day_grid_is_local_day(spark):
    s = spark.createDataFrame([("s1",)], "series_id string")
    hours = [r.ts for r in day_grid(s, "2026-04-04").orderBy("ts").collect()]
    assert len(hours) == 24
    assert hours[0] == dt.datetime(2026, 4, 3, 21) and hours[-1] == dt.datetime(2026, 4, 4, 20)


def test_fill_hour_gaps_marks_missing(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [("s1", base, 1.0), ("s1", base + dt.timedelta(hours=3), 4.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, price double")
    got = [(r.price, r.observed) for r in fill_hour_gaps(df).orderBy("ts").collect()]
    assert got == [(1.0, True), (None, False), (None, False), (4.0, True)]


@pytest.mark.parametrize("n", [1, 3, 7])
def test_features_do_not_depend_on_partitioning(spark, n):
    df = _series(spark, [float((i * 37) % 101) for i in range(300)])
    for c in ("smp", "sfk_price", "pfk_price", "gas_price", "actual_total_gen", "planned_total_gen", "load_plan",
              "price_independent_sales"):
        df = df.withColumn(c, F.col("price") + 1)
    base = ft.with_features(df).select("ts", *ft.ROLLING_COLUMNS).orderBy("ts").collect()
    other = ft.with_features(df.repartition(n)).select("ts", *ft.ROLLING_COLUMNS).orderBy("ts").collect()
    assert base == other
