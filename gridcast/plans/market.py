"""The hourly market table: nine feeds aligned on (series_id, ts).

All joins are equi-joins on (series_id, ts). After the landing dedup every
input is already hash-partitioned on those keys, so the joins reuse that
partitioning; the only other exchange is the per-series window of the fill.
Optional feeds (weather, gas, reserves) have about as many hours as the market
itself, however small the files they come from, so they are merge-joined and
never gathered on the driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import operator
from functools import reduce

from gridcast.config import HOURLY_FEEDS, KEY, REQUIRED_FEEDS, TS, WEATHER_MEASURES
from gridcast.operators.fills import fill_forward_backward
from gridcast.operators.grid import fill_hour_gaps
from gridcast.plans.inputs import Landings
from gridcast.sources.landing import present_flag

REQUIRED_COLUMNS = ("price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen")
OPTIONAL_COLUMNS = (
    "smp", "actual_total_gen", "price_independent_sales", "gas_price", *WEATHER_MEASURES, "sfk_price", "pfk_price",
)
MARKET_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
OUTER_COLUMNS = tuple(m for f in HOURLY_FEEDS for m in HOURLY_FEEDS[f])


def _null_cols(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.lit(None).cast("double") for c in cols if c not in df.columns})


def join_required(price: DataFrame, load: DataFrame, gen: DataFrame) -> DataFrame:
    """Hours present in all three required feeds, with their measures."""
    out = price.join(load, [KEY, TS]).join(gen, [KEY, TS])
    return out.select(KEY, TS, *REQUIRED_COLUMNS)


def join_optional(spine: DataFrame, sides: list[DataFrame | None]) -> DataFrame:
    """Left-join each available side on (series_id, ts); absent sides add NULL columns."""
    out = spine
    for side in sides:
        if side is not None:
            out = out.join(side.hint("merge"), [KEY, TS], "left")
    out = _null_cols(out, MARKET_COLUMNS)
    return out.select(KEY, TS, *MARKET_COLUMNS)


def _has_required():
    return reduce(operator.and_, [F.col(present_flag(f)) for f in REQUIRED_FEEDS])


def _wide_required(land: Landings) -> DataFrame:
    """All hourly feeds aligned in one aggregate, kept where the required
    feeds all have the hour."""
    return land.wide_feeds().where(_has_required())


def required_spine(land: Landings) -> DataFrame:
    """Hours present in price, load plan and generation plan, with their measures."""
    wide = land.wide_feeds(REQUIRED_FEEDS)
    return wide.where(_has_required()).select(KEY, TS, *REQUIRED_COLUMNS)


def joined_feeds(land: Landings) -> DataFrame:
    """Required-feed hours with all optional feeds attached, unfilled. The
    other hourly feeds come out of the same aggregate; gas, weather and
    reserves are left-joined on (series_id, ts)."""
    res = land.reserves()
    sides = [
        land.gas_hourly(),
        land.weather_mean(),
        None if res is None else res.select(KEY, TS, "sfk_price", "pfk_price"),
    ]
    spine = _wide_required(land).select(KEY, TS, *REQUIRED_COLUMNS, *OUTER_COLUMNS[len(REQUIRED_COLUMNS):])
    return join_optional(spine, sides)


def market_table(land: Landings, regrid: bool = False) -> DataFrame:
    """The training table: joined feeds, filled forward then backward per series.

    Lags count rows, as the model was trained. With ``regrid`` every series
    is first put on a complete hourly grid (missing hours become rows to be
    filled), so that row-counted lags equal hour-counted ones."""
    joined = joined_feeds(land)
    if regrid:
        joined = fill_hour_gaps(joined, marker="_observed").drop("_observed")
    return fill_forward_backward(joined, MARKET_COLUMNS)


def outer_feeds(land: Landings) -> DataFrame:
    """Hours present in any market feed, every feed's measures side by side,
    from one grouped aggregate over all raw landings."""
    return land.wide_feeds().select(KEY, TS, *OUTER_COLUMNS)


def join_outer(feeds: dict[str, DataFrame | None]) -> DataFrame:
    """Hours present in any of the given cleaned feeds, measures side by side."""
    out = None
    for f, df in feeds.items():
        if df is None:
            continue
        out = df if out is None else out.join(df, [KEY, TS], "full")
    out = _null_cols(out, OUTER_COLUMNS)
    return out.select(KEY, TS, *OUTER_COLUMNS)
