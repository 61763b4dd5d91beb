"""Feed quality: coverage, runs of missing hours and revised values per feed and series."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import HOURLY_FEEDS, KEY, TS
from gridcast.functions.timefn import hours_between
from gridcast.sources.landing import arrival_key, nan_to_null


def feed_coverage(clean: DataFrame, feed: str) -> DataFrame:
    """Kept hours, first and last hour, missing whole hours strictly inside
    the span, and rows with any NULL measure, per series."""
    measures = HOURLY_FEEDS[feed]
    any_null = reduce(operator.or_, [F.col(m).isNull() for m in measures])
    out = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        F.count(F.when(any_null, 1)).alias("null_rows"),
    )
    span = hours_between(F.col("first_ts"), F.col("last_ts")) + 1
    return out.select(
        F.lit(feed).alias("feed"), KEY, "hours", "first_ts", "last_ts",
        F.greatest(span - F.col("hours"), F.lit(0)).cast("long").alias("missing_hours"),
        F.col("null_rows").cast("long"),
    )


def feed_gaps(clean: DataFrame, feed: str) -> DataFrame:
    """Each maximal run of missing whole hours between consecutive kept rows."""
    w = Window.partitionBy(KEY).orderBy(TS)
    prev = F.lag(TS).over(w)
    steps = clean.select(KEY, TS, prev.alias("_prev")).where(F.col("_prev").isNotNull())
    missing = hours_between(F.col("_prev"), F.col(TS)) - 1
    gaps = steps.withColumn("hours", missing).where(F.col("hours") > 0)
    return gaps.select(
        F.lit(feed).alias("feed"),
        KEY,
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col(TS) - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        F.col("hours").cast("long"),
    )


def feed_revisions(raw: DataFrame, feed: str) -> DataFrame:
    """Measures whose latest landing differs from the kept, earliest one, per hour
    landed by several runs. NULL (or NaN) differs from every value."""
    measures = HOURLY_FEEDS[feed]
    order = arrival_key()
    hours = raw.groupBy(KEY, TS).agg(
        *(F.min_by(nan_to_null(m), order).alias(f"kept_{m}") for m in measures),
        *(F.max_by(nan_to_null(m), order).alias(f"latest_{m}") for m in measures),
        F.count_distinct("run_id").alias("landings"))
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"kept_{m}").alias("kept_value"),
                               F.col(f"latest_{m}").alias("latest_value")) for m in measures))
    return hours.where("landings > 1").select(F.lit(feed).alias("feed"), KEY, TS, F.inline(pairs), "landings").where(
        "NOT kept_value <=> latest_value")


def _per_feed(rows: DataFrame, fields: dict, feeds) -> DataFrame:
    """One output row per feed from per-feed columns of a series row (a generator, no join)."""
    arr = F.array(*[F.struct(F.lit(f).alias("feed"), *[c(f).alias(n) for n, c in fields.items()]) for f in feeds])
    return rows.select(KEY, F.explode(arr).alias("_f")).select("_f.feed", KEY, *[f"_f.{n}" for n in fields])


def coverage_wide(wide: DataFrame, feeds=tuple(HOURLY_FEEDS)) -> DataFrame:
    """``feed_coverage`` of every feed from the aligned wide table
    (``_has_<feed>`` flags): one grouped aggregate per series."""
    aggs = []
    for f in feeds:
        has = F.col(f"_has_{f}")
        any_null = reduce(operator.or_, [F.col(m).isNull() for m in HOURLY_FEEDS[f]])
        aggs += [
            F.count(F.when(has, 1)).alias(f"{f}__hours"),
            F.min(F.when(has, F.col(TS))).alias(f"{f}__first"),
            F.max(F.when(has, F.col(TS))).alias(f"{f}__last"),
            F.count(F.when(has & any_null, 1)).alias(f"{f}__nulls"),
        ]
    per_series = wide.groupBy(KEY).agg(*aggs)
    out = _per_feed(per_series, {
        "hours": lambda f: F.col(f"{f}__hours"),
        "first_ts": lambda f: F.col(f"{f}__first"),
        "last_ts": lambda f: F.col(f"{f}__last"),
        "null_rows": lambda f: F.col(f"{f}__nulls"),
    }, feeds).where(F.col("hours") > 0)
    span = hours_between(F.col("first_ts"), F.col("last_ts")) + 1
    return out.select(
        "feed", KEY, "hours", "first_ts", "last_ts",
        F.greatest(span - F.col("hours"), F.lit(0)).cast("long").alias("missing_hours"),
        F.col("null_rows").cast("long"),
    )


def gaps_wide(wide: DataFrame, feeds=tuple(HOURLY_FEEDS)) -> DataFrame:
    """``feed_gaps`` of every feed from the aligned wide table: the previous
    hour each feed has is carried in one window pass per series."""
    w = Window.partitionBy(KEY).orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    prev = {f"_prev_{f}": F.last(F.when(F.col(f"_has_{f}"), F.col(TS)), True).over(w) for f in feeds}
    steps = wide.select(KEY, TS, *[f"_has_{f}" for f in feeds]).withColumns(prev)
    arr = F.array(*[
        F.struct(F.lit(f).alias("feed"), F.col(f"_prev_{f}").alias("prev"))
        for f in feeds
    ])
    cond = F.array(*[F.col(f"_has_{f}") for f in feeds])
    per = steps.select(KEY, TS, F.explode(F.arrays_zip(arr.alias("g"), cond.alias("has"))).alias("_z"))
    per = per.where(F.col("_z.has") & F.col("_z.g.prev").isNotNull())
    per = per.select(F.col("_z.g.feed").alias("feed"), KEY, TS, F.col("_z.g.prev").alias("_prev"))
    missing = hours_between(F.col("_prev"), F.col(TS)) - 1
    gaps = per.withColumn("hours", missing).where(F.col("hours") > 0)
    return gaps.select(
        "feed", KEY,
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col(TS) - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        F.col("hours").cast("long"),
    )
