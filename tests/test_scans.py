"""How much the jobs read, exchange and write."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.plans.inputs import MissingFeedError
from gridcast.plans.market import REQUIRED_COLUMNS, join_optional
from gridcast.sources.landing import start_of_latest
from gridcast.sources.sinks import write_table
from tests.conftest import data_root


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_history_starts_where_the_latest_rows_do(spark):
    draw, start, rows = random.Random(8), dt.datetime(2025, 1, 1), []
    for series, hours in (("a", 2000), ("b", 900), ("c", 30)):
        rows += [(series, start + dt.timedelta(hours=2000 - h)) for h in range(hours) if draw.random() < 0.8 for _ in range(draw.choice((1, 1, 3)))]
    raw = spark.createDataFrame(rows, "series_id string, ts timestamp")
    for n, end in ((1, None), (100, None), (100, dt.datetime(2025, 2, 20)), (700, None)):
        latest = []
        for series in "abc":
            hours = sorted({t for s, t in rows if s == series and (end is None or t < end)})
            latest += hours[-n:][:1]
        got = start_of_latest({"dam_prices": raw, "offer_volumes": None}, n, None if end is None else F.lit(end))
        assert got == min(latest).replace(hour=0)
    assert start_of_latest({"dam_prices": raw.limit(0)}, 5) is None


def test_history_bound_reaches_the_scans(spark, capsys):
    plan = _plan(jobs.recent_history(spark, f"{data_root()}/sf0.01"), capsys)
    assert len(re.findall(r"PushedFilters: \[.*GreaterThanOrEqual\(ts,", plan)) >= 6


def test_profile_reads_the_prices_once(spark, capsys):
    plan = _plan(jobs.hour_of_day_profile(spark, f"{data_root()}/sf0.001"), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_day_plans_are_dealt_once(spark, capsys):
    plan = _plan(jobs.ingest_day_plans(spark, f"{data_root()}/sf0.001"), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_hourly_feeds_are_not_gathered_for_the_market_join(spark, capsys):
    hours = spark.createDataFrame([("a", dt.datetime(2026, 1, 1, h), float(h)) for h in range(5)], "series_id string, ts timestamp, price double")
    spine = hours.select("*", *[F.lit(1.0).alias(c) for c in REQUIRED_COLUMNS[1:]])
    gas = hours.where("price > 1").withColumnRenamed("price", "gas_price")
    joined = join_optional(spine, [gas, None])
    assert "Broadcast" not in _plan(joined, capsys)
    assert [r["gas_price"] for r in joined.orderBy("ts").collect()] == [None, None, 2.0, 3.0, 4.0]


def test_few_files_whatever_the_number_of_tasks(spark, tmp_path):
    df = spark.range(20_000, numPartitions=40).select("id", (2020 + F.col("id") % 3).alias("year"))
    write_table(df, str(tmp_path / "t"), partition_by=["year"])
    files = [len([f for f in os.listdir(tmp_path / "t" / y) if f.endswith(".parquet")]) for y in os.listdir(tmp_path / "t") if y.startswith("year=")]
    assert len(files) == 3 and max(files) <= 2
    assert spark.read.parquet(str(tmp_path / "t")).count() == 20_000


def test_ingest_without_optional_feeds(spark, tmp_path):
    for name in ("dam_prices", "load_plans", "generation_plans"):
        os.symlink(f"{data_root()}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    data = str(tmp_path)
    assert jobs.ingest_market_batches(spark, data).count() == jobs.ingest_market_batches(spark, f"{data_root()}/sf0.001").count() > 0
    assert jobs.ingest_day_plans(spark, data).where("has_offers OR price_independent_sales IS NOT NULL").count() == 0
    for job, table in ((jobs.ingest_gas_prices, "gas_days"), (jobs.ingest_weather_json, "weather_payloads"), (jobs.merge_reserve_feeds, "reserve_feeds")):
        with pytest.raises(MissingFeedError, match=table):
            job(spark, data)
