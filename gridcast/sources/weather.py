"""Weather payloads: archive responses to hourly site rows, site means per
series, and the target day's forecast weather per series.

A payload is a struct of parallel arrays; each output row carries one
element of each array, never the whole payload.
"""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_WEATHER, KEY, LOCAL_ZONE, TS, WEATHER_ARRAYS, WEATHER_MEASURES
from gridcast.functions.timefn import local_day_bounds, parse_local_wall
from gridcast.operators.fills import fill_forward_backward
from gridcast.operators.grid import day_grid


def site_hours(payloads: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Archive payloads to one row per (site_id, ts): earliest fetch wins,
    ties to the smaller payload_id. Elements with a NULL time are dropped.

    ``arrays_zip`` pairs element i of every array (a NULL measure array is
    read as empty, so its elements come out NULL), and ``explode`` emits one
    row per element; both are native, code-generated expressions."""
    h = F.col("hourly")
    arrays = [F.coalesce(h["time"], F.array().cast("array<string>")).alias("t")]
    arrays += [F.coalesce(h[a], F.array().cast("array<double>")).alias(c) for a, c in WEATHER_ARRAYS.items()]
    arch = payloads.where(F.col("kind") == "archive")
    rows = arch.select("site_id", "fetched_at", "payload_id", F.explode(F.arrays_zip(*arrays)).alias("e"))
    rows = rows.select(
        "site_id",
        parse_local_wall(F.col("e.t"), zone).alias(TS),
        "fetched_at",
        "payload_id",
        *[F.col(f"e.{c}").alias(c) for c in WEATHER_MEASURES],
    ).where(F.col(TS).isNotNull())
    first = fetch_key()
    return rows.groupBy("site_id", TS).agg(*[F.min_by(c, first).alias(c) for c in WEATHER_MEASURES])


def fetch_key() -> Column:
    """(fetched_at, payload_id) packed into one exact DECIMAL(38,0) with the
    same order, so the earliest fetch is a hash-aggregate ``min_by``."""
    micros = F.unix_micros("fetched_at").cast("decimal(38,0)")
    return micros * F.lit(Decimal(2**64)) + (F.col("payload_id").cast("decimal(38,0)") + F.lit(Decimal(2**63)))


def exact_mean(c: str) -> Column:
    """Mean summed in exact decimal arithmetic, so the result does not depend
    on the order rows reach the aggregate (replays give identical values)."""
    return F.avg(F.col(c).cast("decimal(30,12)")).cast("double")


def site_mean(hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean of each measure's non-NULL values over a series' sites per hour.

    ``sites`` has a few rows per series; the join lets adaptive execution
    broadcast it only while its measured size stays under the threshold."""
    assigned = hours.join(sites.select("site_id", KEY), "site_id")
    return assigned.groupBy(KEY, TS).agg(*[exact_mean(c).alias(c) for c in WEATHER_MEASURES])


def default_weather(series: DataFrame, day: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The fixed default weather on every hour of local ``day`` for each series."""
    grid = day_grid(series.select(KEY).distinct(), day, zone)
    return grid.select(KEY, TS, *[F.lit(v).alias(c) for c, v in DEFAULT_WEATHER.items()], F.lit(True).alias("is_default"))


def forecast_weather(payloads: DataFrame, sites: DataFrame, day: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hourly weather of local ``day`` per series in ``sites``.

    The usable forecast (all five arrays present) of the primary site with
    the latest fetch (ties to the larger payload_id) is placed on the day's
    hours, by ``time[i]`` or, without a time array, by position. Gaps are
    filled within the day; a series without a usable payload gets defaults.
    """
    lo, hi = local_day_bounds(day, zone)
    usable = payloads.where(
        (F.col("kind") == "forecast")
        & F.col("hourly").isNotNull()
        & reduce(operator.and_, [F.col(f"hourly.{a}").isNotNull() for a in WEATHER_ARRAYS])
    )
    primary = sites.where(F.col("is_primary")).select("site_id", KEY)
    best = (
        usable.join(primary, "site_id")
        .groupBy(KEY)
        .agg(F.max(F.struct("fetched_at", "payload_id", "hourly")).alias("_p"))
    )
    hourly = F.col("_p.hourly")
    n = F.when(hourly.time.isNotNull(), F.size(hourly.time)).otherwise(F.greatest(*[F.size(hourly[a]) for a in WEATHER_ARRAYS]))
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))

    def hour_of(i):
        by_pos = lo + F.make_dt_interval(F.lit(0), i)
        return F.when(hourly.time.isNull(), by_pos).otherwise(parse_local_wall(F.try_element_at(hourly.time, i + 1), zone))

    elems = F.transform(
        idx,
        lambda i: F.struct(
            hour_of(i).alias("t"),
            *[F.try_element_at(hourly[a], i + 1).alias(c) for a, c in WEATHER_ARRAYS.items()],
        ),
    )
    placed = (
        best.where(n > 0)
        .select(KEY, F.explode(elems).alias("e"))
        .select(KEY, F.col("e.t").alias(TS), *[F.col(f"e.{c}").alias(c) for c in WEATHER_MEASURES])
        .where((F.col(TS) >= lo) & (F.col(TS) < hi))
        .groupBy(KEY, TS)
        .agg(*[F.first(c, True).alias(c) for c in WEATHER_MEASURES])
    )
    series = sites.select(KEY).distinct()
    grid = day_grid(series, day, zone)
    has = best.select(KEY, F.lit(True).alias("_has"))
    out = grid.join(placed, [KEY, TS], "left").join(has, KEY, "left")
    out = fill_forward_backward(out, WEATHER_MEASURES)
    is_default = F.col("_has").isNull()
    return out.select(
        KEY,
        TS,
        *[F.when(is_default, F.lit(v)).otherwise(F.col(c)).alias(c) for c, v in DEFAULT_WEATHER.items()],
        is_default.alias("is_default"),
    )
