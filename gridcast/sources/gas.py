"""Daily gas reference prices: raw payload rows to a clean daily table, and
the daily price spread onto hours (an as-of join expressed as a generator)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import KEY, TS
from gridcast.functions.timefn import parse_offset_time
from gridcast.sources.landing import keep_landing


def parsed_gas_days(raw: DataFrame) -> DataFrame:
    return raw.select(
        KEY,
        parse_offset_time(F.col("gas_day")).alias(TS),
        F.col("weighted_average").alias("gas_price"),
        "run_id",
        "run_row",
    )


def clean_gas_days(raw: DataFrame) -> DataFrame:
    """(series_id, ts, gas_price): ts is the instant of local midnight; the
    earliest landing wins even with a NULL price; outliers stay."""
    parsed = parsed_gas_days(raw).where(F.col(TS).isNotNull())
    return keep_landing(parsed, ["gas_price"])


def unparsed_gas_rows(raw: DataFrame) -> DataFrame:
    """One-row count of payload rows whose time text has no accepted shape."""
    return parsed_gas_days(raw).agg(F.count(F.when(F.col(TS).isNull(), 1)).alias("unparsed_rows"))


def spread_daily_to_hours(daily: DataFrame, value: str = "gas_price", since: dt.datetime | None = None) -> DataFrame:
    """Each hour from a series' first to last daily stamp takes the latest
    daily value at or before it. The last stamp yields one hour only.

    A ``lead`` over the (small) daily table gives each stamp its successor;
    the hours in between are generated in place, so no join is needed. Days
    that end before ``since``, if given, are left out.
    """
    w = Window.partitionBy(KEY).orderBy(TS)
    nxt = F.lead(TS).over(w)
    span = daily.select(KEY, TS, value, nxt.alias("_next"))
    if since is not None:
        span = span.where(F.coalesce("_next", TS) >= F.lit(since))
    hours = F.sequence(
        F.col(TS),
        F.greatest(F.col(TS), F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), F.col(TS))),
        F.expr("INTERVAL 1 HOUR"),
    )
    return span.select(KEY, F.explode(hours).alias(TS), value)
