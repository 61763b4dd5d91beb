"""Frequency reserve feeds: four long-form feeds to one filled hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import KEY, RESERVE_FEEDS, TS
from gridcast.functions.timefn import parse_offset_time
from gridcast.operators.fills import forward_fill
from gridcast.sources.landing import arrival_key, nan_to_null


def pivot_reserve_feeds(raw: DataFrame, feeds=RESERVE_FEEDS) -> DataFrame:
    """One row per (series_id, ts) any feed has; each feed column holds that
    feed's earliest landing for the hour (NULL where the feed has none).

    Dedup and pivot are a single grouped hash aggregate: per feed, the value
    at the smallest arrival key, the key being NULL on other feeds' rows
    (``min_by`` skips NULL orderings)."""
    parsed = raw.select(KEY, "feed", parse_offset_time(F.col("date")).alias(TS), "value", "run_id", "run_row")
    parsed = parsed.where(F.col(TS).isNotNull() & F.col("feed").isin(*feeds))
    key = arrival_key()
    aggs = [F.min_by(nan_to_null("value"), F.when(F.col("feed") == f, key)).alias(f) for f in feeds]
    return parsed.groupBy(KEY, TS).agg(*aggs)


def merge_reserve_feeds(raw: DataFrame, feeds=RESERVE_FEEDS) -> DataFrame:
    """Reserve table filled forward per series, then with 0."""
    filled = forward_fill(pivot_reserve_feeds(raw, feeds), feeds)
    return filled.fillna(0.0, subset=list(feeds))
