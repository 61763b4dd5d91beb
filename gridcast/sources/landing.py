"""Landed hourly market feeds: reading, and keeping one row per series and hour.

A feed is landed by fetch runs whose date ranges overlap on boundary days,
refresh runs that land recent days again, backfills that arrive late and
exact repeats. The valid row for a (series_id, ts) is the earliest landing,
ordered by ``(run_id, run_row)``, kept whole even when its measures are
NULL. The choice is one grouped ``min_by`` per measure on a packed arrival
key: a hash aggregate that Spark pre-aggregates map-side, and grouping on
(series_id, ts) spreads even a series holding a third of all raw rows
over every reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import ARRIVAL, HOURLY_FEEDS, KEY, TS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def arrival_key(run_id: str = "run_id", run_row: str = "run_row") -> Column:
    """(run_id, run_row) packed into one exact DECIMAL(38,0) with the same
    order: run_id * 2^32 + (run_row + 2^31). A single fixed-width ordering
    value keeps ``min_by``/``max_by`` in a hash aggregate (no sorts)."""
    return F.col(run_id).cast("decimal(38,0)") * F.lit(2**32) + (F.col(run_row).cast("long") + F.lit(2**31))


def keep_landing(
    raw: DataFrame,
    measures: Iterable[str],
    keys: Iterable[str] = (KEY, TS),
    order: Iterable[str] = ARRIVAL,
    latest: bool = False,
    with_order: bool = False,
) -> DataFrame:
    """One row per key: the whole row with the smallest (or, with ``latest``,
    the largest) arrival order. NaN measures read as NULL.

    Rows sharing a key and an arrival order are exact copies, so taking each
    measure with ``min_by`` on the same ordering value returns one whole row."""
    keys, measures, order = list(keys), list(measures), list(order)
    if tuple(order) == ARRIVAL:
        by = F.max_by if latest else F.min_by
        ordering = arrival_key(*order)
        aggs = [by(nan_to_null(m), ordering).alias(m) for m in measures]
        if with_order:
            aggs += [by(F.col(o), ordering).alias(o) for o in order]
        return raw.groupBy(*keys).agg(*aggs)
    pick = F.max if latest else F.min
    packed = F.struct(*[F.col(o) for o in order], *[nan_to_null(m).alias(m) for m in measures])
    out = raw.groupBy(*keys).agg(pick(packed).alias("_kept"))
    cols = [F.col(k) for k in keys] + [F.col(f"_kept.{m}").alias(m) for m in measures]
    if with_order:
        cols += [F.col(f"_kept.{o}").alias(o) for o in order]
    return out.select(*cols)


def clean_feed(raw: DataFrame, feed: str, with_year: bool = False) -> DataFrame:
    """The cleaned hourly feed ``feed`` (a table name of ``HOURLY_FEEDS``)."""
    out = keep_landing(raw, HOURLY_FEEDS[feed])
    if with_year:
        out = out.withColumn("year", F.year(TS).cast("int"))
    return out


def load_clean_feed(spark: SparkSession, data_dir: str, feed: str, with_year: bool = False) -> DataFrame:
    return clean_feed(read_table(spark, data_dir, feed), feed, with_year)


def load_clean_feeds(spark: SparkSession, data_dir: str, feeds: Iterable[str] = HOURLY_FEEDS) -> dict[str, DataFrame]:
    return {f: load_clean_feed(spark, data_dir, f) for f in feeds}


def latest_landing(raw: DataFrame, measures: Iterable[str]) -> DataFrame:
    """One row per (series_id, ts): the latest landing, with its run_id."""
    out = keep_landing(raw, measures, latest=True, with_order=True)
    return out.drop("run_row")


def present_flag(feed: str) -> str:
    return f"_has_{feed}"


def keep_landings_wide(raws: dict[str, DataFrame], by_series: bool = False) -> DataFrame:
    """Several hourly feeds cleaned and aligned in one grouped aggregate.

    The raw rows of all feeds are unioned with a feed tag and grouped once
    on (series_id, ts). Each measure is the value at the smallest arrival
    key among its own feed's rows (the key is NULL on other feeds' rows,
    which ``min_by`` skips), and ``_has_<feed>`` tells whether the feed has
    the hour. One exchange replaces a dedup per feed plus the joins that
    align them (a chain of full outer joins re-shuffles at every step).

    ``by_series`` deals the rows by series alone, which saves a second exchange
    for windows over a series. It is for a few hours of each series, not for
    whole histories, of which one could hold most rows."""
    measures = [m for f in raws for m in HOURLY_FEEDS[f]]
    parts = []
    for f, raw in raws.items():
        own = set(HOURLY_FEEDS[f])
        parts.append(raw.select(
            KEY, TS, F.lit(f).alias("_feed"), arrival_key().alias("_ord"),
            *[(nan_to_null(m) if m in own else F.lit(None).cast("double")).alias(m) for m in measures],
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = []
    for f in raws:
        mine = F.col("_feed") == f
        aggs += [F.min_by(m, F.when(mine, F.col("_ord"))).alias(m) for m in HOURLY_FEEDS[f]]
        aggs.append(F.max(mine).alias(present_flag(f)))
    if by_series:
        union = union.repartition(KEY)
    return union.groupBy(KEY, TS).agg(*aggs)


def align_feeds(raws: dict[str, DataFrame | None], by_series: bool = False) -> DataFrame:
    """``keep_landings_wide`` of the feeds that are there; absent ones (None) have
    NULL measures and no hour."""
    out = keep_landings_wide({f: r for f, r in raws.items() if r is not None}, by_series)
    for f, raw in raws.items():
        if raw is None:
            out = out.withColumns({m: F.lit(None).cast("double") for m in HOURLY_FEEDS[f]} | {present_flag(f): F.lit(False)})
    return out


def start_of_latest(raws: dict[str, DataFrame | None], rows: int, before: Column | None = None) -> dt.datetime | None:
    """The first UTC midnight from which on every series has its latest ``rows``
    hours of each feed, or all it has; None without any row. ``before`` leaves out
    later hours.

    Only the keys are read. Each day's hours are one number with a bit per hour,
    which the scan's tasks combine, so repeated landings count once and about a
    twenty-fourth of the rows is exchanged."""
    keys = reduce(DataFrame.union, (raw.select(KEY, F.lit(f).alias("feed"), TS) for f, raw in raws.items() if raw is not None))
    if before is not None:
        keys = keys.where(F.col(TS) < before)
    days = keys.groupBy(KEY, "feed", F.date_trunc("day", TS).alias("day")).agg(F.bit_or(F.expr(f"shiftleft(1, hour({TS}))")).alias("hours"))
    newest_first = Window.partitionBy(KEY, "feed").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.sum(F.bit_count("hours")).over(newest_first), F.lit(0))
    return days.withColumn("later", later).where(F.col("later") < rows).agg(F.min("day")).first()[0]
