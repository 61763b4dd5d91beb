"""Six-month scenario projection from monthly means and a year-over-year trend.

Everything a series needs (base-year monthly means, the all-time mean, the
current-year monthly means and the trend terms) comes out of a single
grouped aggregate; months and scenarios are then generated per series row,
so there is no join and no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import HEAT, HYDROLOGY, KEY, TS
from gridcast.functions import labels

MONTHS = range(1, 13)


def scenario_factor(hydrology: str, heat: str) -> float:
    return HYDROLOGY[hydrology] * HEAT[heat]


def _series_stats(clean: DataFrame, as_of: dt.date, base_year: int, trend_months=(1, 2, 3, 4)) -> DataFrame:
    y, m, p = F.year(TS), F.month(TS), F.col("price")
    cur_year = as_of.year
    in_trend = m.isin(*trend_months)
    aggs = [F.avg(F.when((y == base_year) & (m == k), p)).alias(f"_b{k}") for k in MONTHS]
    aggs += [F.avg(F.when((y == cur_year) & (m == k), p)).alias(f"_c{k}") for k in MONTHS]
    aggs += [
        F.avg(p).alias("_all"),
        F.avg(F.when((y == cur_year) & in_trend, p)).alias("_cur"),
        F.avg(F.when((y == base_year) & in_trend, p)).alias("_base"),
    ]
    out = clean.groupBy(KEY).agg(*aggs)
    trend = F.when(F.col("_base").isNull() | (F.col("_base") <= 0), F.lit(1.0)).otherwise(F.col("_cur") / F.col("_base"))
    return out.withColumn("_trend", trend)


def _projected_months(stats: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    first = F.trunc(F.lit(as_of.isoformat()).cast("date"), "month")
    month_start = F.add_months(first, F.col("_i"))
    base_by_month = F.array(*[F.col(f"_b{k}") for k in MONTHS])
    rows = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
    rows = rows.withColumn("month_start", month_start)
    base = F.coalesce(F.element_at(base_by_month, F.month("month_start")), F.col("_all"))
    return rows.withColumn("_base_price", base * F.col("_trend"))


def _as_date(as_of) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def scenario_projection(clean: DataFrame, as_of="2026-04-15", base_year: int = 2025, hydrology: str = "normal",
                        heat: str = "normal", horizon: int = 6) -> DataFrame:
    """Per series and each of the ``horizon`` months after the as-of month:
    base-year mean of that month (else all-time mean) x trend x scenario."""
    as_of = _as_date(as_of)
    rows = _projected_months(_series_stats(clean, as_of, base_year), as_of, horizon)
    return rows.select(
        KEY,
        "month_start",
        labels.month_label(F.col("month_start")).alias("month_label"),
        (F.col("_base_price") * F.lit(scenario_factor(hydrology, heat))).alias("price"),
    )


def scenario_table() -> Column:
    """The nine (hydrology, heat, factor) scenarios as a literal array."""
    return F.array(
        *[
            F.struct(F.lit(h).alias("hydrology"), F.lit(t).alias("heat"), F.lit(hv * tv).alias("factor"))
            for h, hv in HYDROLOGY.items()
            for t, tv in HEAT.items()
        ]
    )


def scenario_projection_grid(clean: DataFrame, as_of="2026-04-15", base_year: int = 2025, horizon: int = 6) -> DataFrame:
    as_of = _as_date(as_of)
    rows = _projected_months(_series_stats(clean, as_of, base_year), as_of, horizon)
    rows = rows.select(KEY, "month_start", "_base_price", F.explode(scenario_table()).alias("_s"))
    return rows.select(
        KEY,
        F.col("_s.hydrology").alias("hydrology"),
        F.col("_s.heat").alias("heat"),
        "month_start",
        (F.col("_base_price") * F.col("_s.factor")).alias("price"),
    )


def actual_and_projection(clean: DataFrame, as_of="2026-04-15", base_year: int = 2025, hydrology: str = "normal",
                          heat: str = "normal", horizon: int = 6) -> DataFrame:
    """This year's actual monthly means up to the as-of month, then the
    projected months; each row tagged 'actual' or 'projected'."""
    as_of = _as_date(as_of)
    stats = _series_stats(clean, as_of, base_year)
    cur = F.array(*[F.col(f"_c{k}") for k in MONTHS])
    actual = stats.select(KEY, cur.alias("_cur_m"), F.explode(F.sequence(F.lit(1), F.lit(as_of.month))).alias("_k"))
    actual = actual.select(
        KEY,
        F.make_date(F.lit(as_of.year), F.col("_k"), F.lit(1)).alias("month_start"),
        F.lit("actual").alias("kind"),
        F.element_at("_cur_m", F.col("_k")).alias("price"),
    ).where(F.col("price").isNotNull())
    proj = _projected_months(stats, as_of, horizon).select(
        KEY,
        "month_start",
        F.lit("projected").alias("kind"),
        (F.col("_base_price") * F.lit(scenario_factor(hydrology, heat))).alias("price"),
    )
    return actual.unionByName(proj)
