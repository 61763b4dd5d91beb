"""Hourly grids: regridding a series, and the hours of one local day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import KEY, LOCAL_ZONE, TS
from gridcast.functions.timefn import hours_between, local_day_bounds

ONE_HOUR = "INTERVAL 1 HOUR"


def fill_hour_gaps(df: DataFrame, marker: str = "observed", keys=(KEY,), order: str = TS) -> DataFrame:
    """Complete hourly grid from each series' first to last row.

    ``df`` holds at most one row per whole hour. Each row is followed by the
    missing hours up to the next row (found with ``lead``); those rows get
    NULL in every other column and ``marker`` false. One sort, no join."""
    w = Window.partitionBy(*keys).orderBy(order)
    gap = F.coalesce(hours_between(F.col(order), F.lead(order).over(w)), F.lit(1))
    others = [c for c in df.columns if c not in (*keys, order)]
    spread = df.withColumn("_gap", F.greatest(gap, F.lit(1)))
    spread = spread.select(*keys, order, *others, F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)).alias("_k"))
    first = F.col("_k") == 0
    return spread.select(
        *keys,
        (F.col(order) + F.make_dt_interval(F.lit(0), F.col("_k"))).alias(order),
        *[F.when(first, F.col(c)).alias(c) for c in others],
        first.alias(marker),
    )


def resample_hourly(clean: DataFrame, cols=("price",)) -> DataFrame:
    """Mean of each column per whole hour, on a complete hourly grid per
    series; ``observed`` marks hours that had a row."""
    hourly = clean.groupBy(KEY, F.date_trunc("hour", TS).alias(TS)).agg(*[F.avg(c).alias(c) for c in cols])
    return fill_hour_gaps(hourly)


def day_grid(series: DataFrame, day: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The hours of local ``day`` (as UTC instants) for every series row.

    Built from consecutive local midnights, so a daylight-saving day in a
    region zone gets 23 or 25 hours."""
    lo, hi = local_day_bounds(day, zone)
    hours = F.sequence(lo, hi - F.expr(ONE_HOUR), F.expr(ONE_HOUR))
    return series.select(KEY, F.explode(hours).alias(TS))
