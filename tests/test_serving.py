"""Day-ahead serving rules on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.config import PLAN_COLUMNS
from gridcast.plans.projection import scenario_projection

DAY = "2026-04-16"


def _history(spark, value_of):
    """Made-up hourly history for 20 local days before DAY, plan columns from value_of(ts)."""
    start = dt.datetime(2026, 3, 26, 21)
    rows = []
    for h in range(20 * 24):
        ts = start + dt.timedelta(hours=h)
        rows.append(("s1", ts, *[value_of(ts, c) for c in PLAN_COLUMNS], 100.0))
    schema = "series_id string, ts timestamp, " + ", ".join(f"{c} double" for c in PLAN_COLUMNS) + ", price double"
    return spark.createDataFrame(rows, schema)


def test_blend_weights_example(spark):
    # week-ago 100, 3-day 110, same weekday 120, 14-day 130 -> 110.5
    from gridcast.config import BLEND_WEIGHTS as w
    assert round(100 * w["week_ago"] + 110 * w["mean_3d"] + 120 * w["mean_same_weekday"] + 130 * w["mean_14d"], 6) == 110.5
    rest = (110 * w["mean_3d"] + 120 * w["mean_same_weekday"] + 130 * w["mean_14d"]) / (1 - w["week_ago"])
    assert round(rest, 6) == 117.5


def test_projection_case(spark):
    # base month mean 2000 (May 2025), trend 1.2, dry x extreme heat -> 2000 * 1.2 * 1.15 * 1.12 = 3091.2
    rows = [("s", dt.datetime(2025, 5, 10), 2000.0), ("s", dt.datetime(2025, 2, 1), 1000.0),
            ("s", dt.datetime(2026, 2, 1), 1200.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, price double")
    out = scenario_projection(df, "2026-04-15", 2025, "dry", "extreme").where("month_label = '2026-05'").first()
    assert round(out.price, 6) == 3091.2


def test_regridded_market_has_every_hour(spark):
    from gridcast.plans import market as mk
    from gridcast.plans.inputs import Landings
    from tests.conftest import data_root

    m = mk.market_table(Landings(spark, f"{data_root()}/sf0.001"), regrid=True)
    span = m.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 3600 + 1).alias("h"))
    assert span.where(F.col("n") != F.col("h")).count() == 0
