"""Model features of the market table: calendar, lags, rolling statistics,
ratios and gas terms, computed in one per-series window pass.

Lags and frames count rows, not hours, like the training data the model
learns from. All window columns share one partitioning and ordering, so the
whole derivation costs one shuffle and one sort per series.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import KEY, TS, WEATHER_MEASURES
from gridcast.functions.calendar import calendar_columns

FEED_COLUMNS = (
    "price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen",
    "price_independent_sales", "gas_price", *WEATHER_MEASURES, "sfk_price", "pfk_price",
)
CALENDAR_COLUMNS = ("hour", "day_of_week", "month", "is_weekend", "is_holiday")
LAG_COLUMNS = (
    "price_lag_24", "price_lag_48", "price_lag_168", "smp_lag_24", "sfk_lag_24", "pfk_lag_24", "gen_deviation_lag_24",
)
ROLLING_COLUMNS = ("price_volatility_24h", "price_momentum_24h", "price_rolling_24h_mean", "price_rolling_168h_mean")
RATIO_COLUMNS = ("demand_supply_ratio", "pi_offer_ratio", "gas_price_lag_24", "elec_gas_ratio")
FEATURE_COLUMNS = FEED_COLUMNS + CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS + RATIO_COLUMNS

TARGET = "price"
# Same-hour reserve prices are not known before the market clears.
NOT_INPUTS = (TARGET, "sfk_price", "pfk_price")
MODEL_INPUTS = tuple(c for c in FEATURE_COLUMNS if c not in NOT_INPUTS)

WARMUP_ROWS = 191  # longest look-back: the 168-row mean ending 24 rows back


def series_window(keys=(KEY,)):
    return Window.partitionBy(*keys).orderBy(TS)


def _complete_mean(c: str, lo: int, hi: int, w) -> tuple[Column, Column]:
    """Mean and sample deviation over rows lo..hi back, NULL unless the whole
    frame exists and is non-NULL."""
    frame = w.rowsBetween(-hi, -lo)
    width = hi - lo + 1
    full = F.count(c).over(frame) == width
    return (
        F.when(full, F.avg(c).over(frame)),
        F.when(full, F.stddev_samp(c).over(frame)),
    )


def lag_columns(w=None) -> dict[str, Column]:
    w = w or series_window()
    return {
        "price_lag_24": F.lag("price", 24).over(w),
        "price_lag_48": F.lag("price", 48).over(w),
        "price_lag_168": F.lag("price", 168).over(w),
        "smp_lag_24": F.lag("smp", 24).over(w),
        "sfk_lag_24": F.lag("sfk_price", 24).over(w),
        "pfk_lag_24": F.lag("pfk_price", 24).over(w),
        "gas_price_lag_24": F.lag("gas_price", 24).over(w),
    }


def deviation_column(w=None) -> Column:
    """Realised minus planned total generation, 24 rows back."""
    w = w or series_window()
    return F.lag(F.col("actual_total_gen") - F.col("planned_total_gen"), 24).over(w)


RUNNING = ("_run_sum", "_run_count")


def running_totals(w=None) -> dict[str, Column]:
    """Running sum and count of price per series (an incremental frame)."""
    w = w or series_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "_run_sum": F.coalesce(F.sum("price").over(run), F.lit(0.0)),
        "_run_count": F.count("price").over(run),
    }


def _long_mean(lo: int, hi: int, w) -> Column:
    """Mean of price over rows lo..hi back from running totals: two lags
    instead of a sliding frame that re-aggregates hi - lo + 1 rows per row.
    NULL unless the whole frame exists and is non-NULL."""
    width = hi - lo + 1
    count = F.lag("_run_count", lo).over(w) - F.coalesce(F.lag("_run_count", hi + 1).over(w), F.lit(0))
    total = F.lag("_run_sum", lo).over(w) - F.coalesce(F.lag("_run_sum", hi + 1).over(w), F.lit(0.0))
    return F.when(count == width, total / width)


def rolling_columns(w=None) -> dict[str, Column]:
    """Needs the columns of ``running_totals`` for the 168-row mean."""
    w = w or series_window()
    mean24, std24 = _complete_mean("price", 24, 47, w)
    mean168 = _long_mean(24, 191, w)
    return {
        "price_volatility_24h": std24,
        "price_momentum_24h": F.lag("price", 24).over(w) - F.lag("price", 48).over(w),
        "price_rolling_24h_mean": mean24,
        "price_rolling_168h_mean": mean168,
    }


def ratio_columns() -> dict[str, Column]:
    denom = F.col("planned_total_gen") + 1.0
    return {
        "demand_supply_ratio": F.try_divide(F.col("load_plan"), denom),
        "pi_offer_ratio": F.try_divide(F.col("price_independent_sales"), denom),
    }


def gas_ratio(w=None) -> Column:
    """Power price over gas price (plus one), both 24 rows back."""
    w = w or series_window()
    return F.try_divide(F.lag("price", 24).over(w), F.lag("gas_price", 24).over(w) + 1.0)


def with_features(market: DataFrame) -> DataFrame:
    """Market rows with all feature columns added (no rows dropped)."""
    w = series_window()
    market = market.withColumns(running_totals(w))
    cols = dict(calendar_columns(F.col(TS)))
    cols.update(lag_columns(w))
    cols["gen_deviation_lag_24"] = deviation_column(w)
    cols.update(rolling_columns(w))
    cols.update(ratio_columns())
    cols["elec_gas_ratio"] = gas_ratio(w)
    return market.withColumns(cols).drop(*RUNNING)


def drop_incomplete(df: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any column, ignoring columns that are NULL on
    every row of the row's series (a feed that series does not have)."""
    whole = Window.partitionBy(KEY)
    present = {f"_n_{c}": F.count(c).over(whole) for c in cols}
    ok = [F.col(c).isNotNull() | (F.col(f"_n_{c}") == 0) for c in cols]
    return df.withColumns(present).where(reduce(operator.and_, ok)).drop(*present)


def feature_table(market: DataFrame) -> DataFrame:
    """The training table: 35 columns after (series_id, ts), warm-up and
    incomplete rows dropped; same-hour balancing price and realised
    generation (known only afterwards) are not output."""
    return drop_incomplete(with_features(market).select(KEY, TS, *FEATURE_COLUMNS))


def model_inputs(columns) -> list[str]:
    """Model inputs in feature order: every feature column except the target
    and same-hour reserve prices."""
    cols = [c for c in columns if c not in (KEY, TS)]
    return [c for c in cols if c not in NOT_INPUTS]


class MissingInputsError(ValueError):
    """A table to be scored lacks model input columns."""


def check_inputs(df: DataFrame, inputs=MODEL_INPUTS) -> None:
    missing = [c for c in inputs if c not in df.columns]
    if missing:
        raise MissingInputsError(f"missing model input columns: {', '.join(missing)}")


def holdout_split(features: DataFrame, days: int = 30) -> DataFrame:
    """Per series cutoff = latest ts minus ``days``; rows after it are the test set."""
    cutoff = F.max(TS).over(Window.partitionBy(KEY)) - F.make_dt_interval(F.lit(days))
    out = features.withColumn("cutoff", cutoff)
    return out.withColumn("is_test", F.col(TS) > F.col("cutoff"))
