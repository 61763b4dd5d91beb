"""Reference SQL (DuckDB dialect) for the market table, its features, the
day-back forecast summaries and the projections, over the raw tables
registered as views under their names."""

from __future__ import annotations

from gridcast.config import HOURLY_FEEDS, holiday_dates
from gridcast.operators.sql import PRICES, U
from gridcast.sources.sql import (
    GAS_HOURLY_SQL, LOCAL_OFFSET, RESERVES_SQL, WEATHER_MEAN_SQL, clean_feed_sql,
)

REQ = ("price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen")
OPT = ("smp", "actual_total_gen", "price_independent_sales", "gas_price", "temperature", "wind_speed",
       "solar_radiation", "precipitation", "cloud_cover", "sfk_price", "pfk_price")

JOIN_REQUIRED_FEEDS_SQL = (
    f"SELECT series_id, ts, {', '.join(REQ)} FROM ({clean_feed_sql('dam_prices')}) "
    f"JOIN ({clean_feed_sql('load_plans')}) USING (series_id, ts) "
    f"JOIN ({clean_feed_sql('generation_plans')}) USING (series_id, ts)"
)

JOIN_OPTIONAL_FEEDS_SQL = (
    f"SELECT series_id, ts, {', '.join(REQ + OPT)} FROM ({JOIN_REQUIRED_FEEDS_SQL}) "
    f"LEFT JOIN ({clean_feed_sql('balancing_prices')}) USING (series_id, ts) "
    f"LEFT JOIN ({clean_feed_sql('realised_generation')}) USING (series_id, ts) "
    f"LEFT JOIN ({clean_feed_sql('offer_volumes')}) USING (series_id, ts) "
    f"LEFT JOIN ({GAS_HOURLY_SQL}) USING (series_id, ts) "
    f"LEFT JOIN ({WEATHER_MEAN_SQL}) USING (series_id, ts) "
    f"LEFT JOIN (SELECT series_id, ts, sfk_price, pfk_price FROM ({RESERVES_SQL})) USING (series_id, ts)"
)

_RUN = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _fill(c: str) -> str:
    return f"coalesce(last_value({c} IGNORE NULLS) {_RUN}, first_value({c} IGNORE NULLS) {_ALL}) AS {c}"


MARKET_TABLE_SQL = f"SELECT series_id, ts, {', '.join(_fill(c) for c in REQ + OPT)} FROM ({JOIN_OPTIONAL_FEEDS_SQL})"

_OUTER = tuple(m for f in HOURLY_FEEDS for m in HOURLY_FEEDS[f])
JOIN_OUTER_FEEDS_SQL = (
    f"SELECT series_id, ts, {', '.join(_OUTER)} FROM "
    + " FULL JOIN ".join(f"({clean_feed_sql(f)})" + ("" if i == 0 else " USING (series_id, ts)")
                         for i, f in enumerate(HOURLY_FEEDS))
)


def with_market(body: str) -> str:
    return f"WITH market AS ({MARKET_TABLE_SQL}) {body}"


W = "OVER (PARTITION BY series_id ORDER BY ts)"


def _snap(p: str) -> str:
    load = "CASE WHEN load_plan = 0 THEN 1.0 ELSE load_plan END"
    ren = f"((planned_wind_gen + planned_solar_gen) / ({load}))"
    pio = f"(price_independent_sales / ({load}))"
    new = f"CAST({U} AS DATE) >= DATE '2026-04-04'"
    high, snap, cap = (f"CASE WHEN {new} THEN {b} ELSE {a} END" for a, b in ((2600, 2800), (2900, 3200), (3400, 4500)))
    inner = (
        f"CASE WHEN {p} < 150 THEN 0.0 WHEN {p} < 500 AND {ren} > 0.35 THEN 0.0 WHEN {p} > {snap} THEN {cap} "
        f"WHEN {p} > {high} AND {pio} < 0.20 THEN {cap} ELSE {p} END"
    )
    branch = (
        f"CASE WHEN {p} IS NULL THEN 'null' WHEN {p} < 150 THEN 'below_150' "
        f"WHEN {p} < 500 AND {ren} > 0.35 THEN 'floor_renewables' WHEN {p} < 500 THEN 'low_kept' "
        f"WHEN {p} > {snap} THEN 'above_snap' WHEN {p} > {high} AND {pio} < 0.20 THEN 'cap_by_offers' "
        f"WHEN {p} > {high} THEN 'high_kept' ELSE 'middle' END"
    )
    return f"CASE WHEN {p} IS NULL THEN NULL ELSE least(greatest({inner}, 0.0), {cap}) END", branch


_SNAPPED, _BRANCH = _snap("predicted_price")
_PRED = f"SELECT *, lag(price, 24) {W} AS predicted_price FROM market"

SNAP_PRICES_SQL = with_market(f"SELECT series_id, ts, predicted_price, {_SNAPPED} AS snapped_price FROM ({_PRED})")
SNAP_RULE_COUNTS_SQL = with_market(f"SELECT series_id, {_BRANCH} AS branch, count(*) AS hours FROM ({_PRED}) GROUP BY 1, 2")


def accuracy_sql(source: str, actual: str = "price", predicted: str = "snapped_price") -> str:
    return (
        "SELECT series_id, rows, actual_mean, predicted_mean, mae, "
        "CASE WHEN actual_mean > 0 THEN greatest(0.0, (1 - mae / actual_mean) * 100) ELSE 0.0 END AS accuracy FROM ("
        f"SELECT series_id, count(*) AS rows, avg({actual}) AS actual_mean, avg({predicted}) AS predicted_mean, "
        f"avg(abs({actual} - {predicted})) AS mae FROM ({source}) "
        f"WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL GROUP BY series_id)"
    )


NAIVE_FORECAST_ACCURACY_SQL = with_market(
    accuracy_sql(f"SELECT price, {_SNAPPED} AS snapped_price, series_id FROM ({_PRED})")
)

FORECAST_ERROR_METRICS_SQL = with_market(
    "SELECT series_id, count(*) AS rows, avg(abs(y - f)) AS mae, sqrt(avg((y - f) * (y - f))) AS rmse, "
    "100 * avg(abs(y - f) / greatest(abs(y), pow(2, -52))) AS raw_mape, "
    "100 * avg(CASE WHEN abs(y) >= 1 THEN abs(y - f) / abs(y) END) AS safe_mape "
    f"FROM (SELECT series_id, price AS y, lag(price, 24) {W} AS f FROM market) "
    "WHERE y IS NOT NULL AND f IS NOT NULL GROUP BY series_id"
)

_HOLIDAYS = "[" + ", ".join(f"DATE '{d.isoformat()}'" for d in holiday_dates()) + "]"
_CAL = (
    f"CAST(hour({U}) AS INTEGER) AS hour, CAST(isodow({U}) - 1 AS INTEGER) AS day_of_week, "
    f"CAST(month({U}) AS INTEGER) AS month, CASE WHEN isodow({U}) >= 6 THEN 1 ELSE 0 END AS is_weekend, "
    f"CASE WHEN list_contains({_HOLIDAYS}, CAST({U} AS DATE)) THEN 1 ELSE 0 END AS is_holiday"
)


def _window_mean(lo: int, hi: int) -> tuple[str, str, str]:
    frame = f"OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN {hi} PRECEDING AND {lo} PRECEDING)"
    full = f"count(price) {frame} = {hi - lo + 1}"
    return (f"CASE WHEN {full} THEN avg(price) {frame} END", f"CASE WHEN {full} THEN stddev_samp(price) {frame} END")


_M24, _S24 = _window_mean(24, 47)
_M168, _ = _window_mean(24, 191)
FEATURES_SELECT = (
    f"SELECT series_id, ts, price, load_plan, planned_total_gen, planned_wind_gen, planned_solar_gen, planned_gas_gen, "
    f"price_independent_sales, gas_price, temperature, wind_speed, solar_radiation, precipitation, cloud_cover, "
    f"sfk_price, pfk_price, {_CAL}, "
    f"lag(price, 24) {W} AS price_lag_24, lag(price, 48) {W} AS price_lag_48, lag(price, 168) {W} AS price_lag_168, "
    f"lag(smp, 24) {W} AS smp_lag_24, lag(sfk_price, 24) {W} AS sfk_lag_24, lag(pfk_price, 24) {W} AS pfk_lag_24, "
    f"lag(actual_total_gen - planned_total_gen, 24) {W} AS gen_deviation_lag_24, "
    f"{_S24} AS price_volatility_24h, lag(price, 24) {W} - lag(price, 48) {W} AS price_momentum_24h, "
    f"{_M24} AS price_rolling_24h_mean, {_M168} AS price_rolling_168h_mean, "
    "load_plan / NULLIF(planned_total_gen + 1, 0) AS demand_supply_ratio, "
    "price_independent_sales / NULLIF(planned_total_gen + 1, 0) AS pi_offer_ratio, "
    f"lag(gas_price, 24) {W} AS gas_price_lag_24, "
    f"lag(price, 24) {W} / NULLIF(lag(gas_price, 24) {W} + 1, 0) AS elec_gas_ratio FROM market"
)
FEATURE_NAMES = (
    "price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen",
    "price_independent_sales", "gas_price", "temperature", "wind_speed", "solar_radiation", "precipitation",
    "cloud_cover", "sfk_price", "pfk_price", "hour", "day_of_week", "month", "is_weekend", "is_holiday",
    "price_lag_24", "price_lag_48", "price_lag_168", "smp_lag_24", "sfk_lag_24", "pfk_lag_24",
    "gen_deviation_lag_24", "price_volatility_24h", "price_momentum_24h", "price_rolling_24h_mean",
    "price_rolling_168h_mean", "demand_supply_ratio", "pi_offer_ratio", "gas_price_lag_24", "elec_gas_ratio",
)


def _project(cols) -> str:
    return with_market(f"SELECT series_id, ts, {', '.join(cols)} FROM ({FEATURES_SELECT})")


CALENDAR_FEATURES_SQL = _project(["hour", "day_of_week", "month", "is_weekend", "is_holiday"])
LAG_FEATURES_SQL = _project(["price_lag_24", "price_lag_48", "price_lag_168", "smp_lag_24", "sfk_lag_24",
                             "pfk_lag_24", "gas_price_lag_24"])
ROLLING_PRICE_FEATURES_SQL = _project(["price_volatility_24h", "price_momentum_24h", "price_rolling_24h_mean",
                                       "price_rolling_168h_mean"])
PLAN_DEVIATION_LAG_SQL = _project(["gen_deviation_lag_24"])
POWER_GAS_RATIO_SQL = _project(["gas_price_lag_24", "elec_gas_ratio"])
SUPPLY_RATIOS_SQL = _project(["demand_supply_ratio", "pi_offer_ratio"])

_KEEP = " AND ".join(f"({c} IS NOT NULL OR count({c}) OVER (PARTITION BY series_id) = 0)" for c in FEATURE_NAMES)
FEATURE_TABLE_SQL = with_market(
    f"SELECT series_id, ts, {', '.join(FEATURE_NAMES)} FROM ({FEATURES_SELECT}) QUALIFY {_KEEP}"
)
PREVIEW_ROWS_SQL = (
    "SELECT series_id, ts, price, price_independent_sales, is_holiday, gen_deviation_lag_24, price_volatility_24h, price_momentum_24h "
    f"FROM ({FEATURE_TABLE_SQL}) QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts) <= 3"
)
TIME_HOLDOUT_SPLIT_SQL = (
    f"SELECT series_id, ts, timezone('UTC', last_u - INTERVAL 30 DAY) AS cutoff, "
    f"{U} > last_u - INTERVAL 30 DAY AS is_test FROM ("
    f"SELECT series_id, ts, max({U}) OVER (PARTITION BY series_id) AS last_u FROM ({FEATURE_TABLE_SQL}))"
)

EXPORT_HOURLY_REPORT_SQL = with_market(
    f"SELECT series_id, strftime({U} + {LOCAL_OFFSET}, '%Y-%m-%d %H:00') AS local_time, "
    + ", ".join(f"round({c}, 2) AS {c}" for c in ("price", "load_plan", "planned_total_gen", "planned_wind_gen",
                                                   "planned_solar_gen", "price_independent_sales"))
    + " FROM market"
)

# ---------------------------------------------------------------- projections
_SCEN = "(VALUES " + ", ".join(
    f"('{h}', '{t}', {hv * tv!r})"
    for h, hv in (("wet", 0.85), ("normal", 1.0), ("dry", 1.15))
    for t, tv in (("normal", 1.0), ("hot", 1.05), ("extreme", 1.12))
) + ") AS sc(hydrology, heat, factor)"

_STATS = (
    f"WITH p AS ({PRICES}), "
    f"s AS (SELECT series_id, avg(price) AS all_mean, "
    f"avg(CASE WHEN year({U}) = 2026 AND month({U}) IN (1, 2, 3, 4) THEN price END) AS cur, "
    f"avg(CASE WHEN year({U}) = 2025 AND month({U}) IN (1, 2, 3, 4) THEN price END) AS base FROM p GROUP BY 1), "
    f"b AS (SELECT series_id, month({U}) AS m, avg(price) AS bm FROM p WHERE year({U}) = 2025 GROUP BY 1, 2), "
    "pm AS (SELECT s.series_id, CAST(DATE '2026-04-01' + to_months(i) AS DATE) AS month_start, "
    "CASE WHEN base IS NULL OR base <= 0 THEN 1.0 ELSE cur / base END AS trend, all_mean "
    "FROM s, range(1, 7) AS r(i)), "
    "proj AS (SELECT pm.series_id, month_start, coalesce(bm, all_mean) * trend AS base_price FROM pm "
    "LEFT JOIN b ON b.series_id = pm.series_id AND b.m = month(pm.month_start)) "
)
SCENARIO_PROJECTION_SQL = _STATS + (
    "SELECT series_id, month_start, strftime(month_start, '%Y-%m') AS month_label, base_price * 1.0 AS price FROM proj"
)
SCENARIO_PROJECTION_GRID_SQL = _STATS + (
    f"SELECT series_id, hydrology, heat, month_start, base_price * factor AS price FROM proj, {_SCEN}"
)
ACTUAL_AND_PROJECTION_SQL = _STATS + (
    f"SELECT series_id, CAST(date_trunc('month', {U}) AS DATE) AS month_start, 'actual' AS kind, avg(price) AS price "
    f"FROM p WHERE year({U}) = 2026 AND month({U}) <= 4 GROUP BY 1, 2 HAVING count(price) > 0 "
    "UNION ALL SELECT series_id, month_start, 'projected' AS kind, base_price AS price FROM proj"
)

# ---------------------------------------------------------------- day-ahead serving
from gridcast.sources.sql import FORECAST_WEATHER_SQL, INGEST_DAY_PLANS_SQL

HIST = ("price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen",
        "smp", "actual_total_gen", "price_independent_sales", "gas_price", "sfk_price", "pfk_price")
PLAN = ("load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen", "planned_gas_gen",
        "price_independent_sales")
WX = ("temperature", "wind_speed", "solar_radiation", "precipitation", "cloud_cover")
DAY_START = "2026-04-15 21:00:00"  # local midnight of the target day 2026-04-16, in UTC
WEEK_AGO = ("2026-04-08 21:00:00", "2026-04-09 21:00:00")
TARGET_WEEKDAY = 3  # 2026-04-16 is a Thursday


def _trimmed(feed: str) -> str:
    return (f"(SELECT * FROM ({clean_feed_sql(feed)}) "
            "QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 360)")


RECENT_HISTORY_SQL = (
    f"SELECT series_id, ts, {', '.join(_fill(c) for c in HIST)} FROM ("
    f"SELECT series_id, ts, {', '.join(HIST)} FROM "
    + " FULL JOIN ".join(_trimmed(f) + ("" if i == 0 else " USING (series_id, ts)") for i, f in enumerate(HOURLY_FEEDS))
    + f" LEFT JOIN ({GAS_HOURLY_SQL}) USING (series_id, ts) "
    f"LEFT JOIN (SELECT series_id, ts, sfk_price, pfk_price FROM ({RESERVES_SQL})) USING (series_id, ts))"
)

_LH = f"hour({U} + {LOCAL_OFFSET})"


def week_ago_sql(cols) -> str:
    return (
        f"WITH h AS ({RECENT_HISTORY_SQL}), "
        f"prior AS (SELECT series_id, {_LH} AS lh, {', '.join(cols)} FROM h "
        f"WHERE {U} >= TIMESTAMP '{WEEK_AGO[0]}' AND {U} < TIMESTAMP '{WEEK_AGO[1]}'), "
        "grid AS (SELECT series_id, h AS lh FROM (SELECT DISTINCT series_id FROM prior), range(24) AS r(h)) "
        f"SELECT grid.series_id, timezone('UTC', TIMESTAMP '{DAY_START}' + to_hours(grid.lh)) AS ts, "
        f"{', '.join(cols)} FROM grid LEFT JOIN prior USING (series_id, lh)"
    )


ALIGN_WEEK_AGO_SQL = week_ago_sql(("price",) + PLAN)

_DAY_RUN = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _blend(c: str) -> str:
    terms = ((f"w.{c}", 0.40), (f"{c}_m3", 0.25), (f"{c}_mw", 0.25), (f"{c}_m14", 0.10))
    num = " + ".join(f"coalesce({t} * {w}, 0)" for t, w in terms)
    den = " + ".join(f"CASE WHEN {t} IS NOT NULL THEN {w} ELSE 0 END" for t, w in terms)
    return f"({num}) / NULLIF({den}, 0) AS {c}"


SEASONAL_BLEND_IMPUTE_SQL = (
    f"WITH w AS ({week_ago_sql(PLAN)}), "
    f"h AS (SELECT *, {U} AS u, max({U}) OVER (PARTITION BY series_id) AS last_u FROM ({RECENT_HISTORY_SQL})), "
    f"prof AS (SELECT series_id, hour(u + {LOCAL_OFFSET}) AS lh, "
    + ", ".join(
        f"avg(CASE WHEN u >= last_u - INTERVAL 3 DAY THEN {c} END) AS {c}_m3, avg({c}) AS {c}_m14, "
        f"avg(CASE WHEN isodow(u + {LOCAL_OFFSET}) - 1 = {TARGET_WEEKDAY} THEN {c} END) AS {c}_mw"
        for c in PLAN
    )
    + " FROM h WHERE u >= last_u - INTERVAL 14 DAY GROUP BY 1, 2), "
    f"b AS (SELECT w.series_id, w.ts, {', '.join(_blend(c) for c in PLAN)} FROM w "
    f"LEFT JOIN prof ON prof.series_id = w.series_id AND prof.lh = hour(timezone('UTC', w.ts) + {LOCAL_OFFSET})) "
    f"SELECT series_id, ts, {', '.join(_fill(c) for c in PLAN)} FROM b"
)

_FLAGS = (
    "SELECT series_id, bool_or(has_load_plan) AS l, bool_or(has_generation_plan) AS g, bool_or(has_offers) AS o "
    f"FROM ({INGEST_DAY_PLANS_SQL}) GROUP BY series_id"
)
INPUT_PROVENANCE_SQL = (
    f"SELECT series_id, NOT (coalesce(l, false) AND coalesce(g, false) AND coalesce(o, false)) AS is_estimated, "
    "concat_ws(', ', CASE WHEN NOT coalesce(l, false) THEN 'load' END, "
    "CASE WHEN NOT coalesce(g, false) THEN 'generation' END, CASE WHEN NOT coalesce(o, false) THEN 'offers' END) "
    f"AS imputed FROM (SELECT DISTINCT series_id FROM ({ALIGN_WEEK_AGO_SQL})) LEFT JOIN ({_FLAGS}) USING (series_id)"
)

_GROUP_FLAG = {"load_plan": "l", "planned_total_gen": "g", "planned_wind_gen": "g", "planned_solar_gen": "g",
               "planned_gas_gen": "g", "price_independent_sales": "o"}
FUTURE_INPUTS_SQL = (
    f"WITH grid AS (SELECT DISTINCT series_id, ts FROM ({ALIGN_WEEK_AGO_SQL})), "
    f"pub AS (SELECT series_id, ts, {', '.join(_fill(c) for c in PLAN)} FROM ("
    f"SELECT grid.series_id, grid.ts, {', '.join('p.' + c + ' AS ' + c for c in PLAN)} FROM grid "
    f"LEFT JOIN ({INGEST_DAY_PLANS_SQL}) p USING (series_id, ts))), "
    f"bl AS ({SEASONAL_BLEND_IMPUTE_SQL}), fl AS ({_FLAGS}), pr AS ({INPUT_PROVENANCE_SQL}), "
    f"wx AS ({FORECAST_WEATHER_SQL}) "
    "SELECT pub.series_id, pub.ts, "
    + ", ".join(f"CASE WHEN coalesce(fl.{_GROUP_FLAG[c]}, false) THEN pub.{c} ELSE bl.{c} END AS {c}" for c in PLAN)
    + ", " + ", ".join(f"wx.{c}" for c in WX)
    + ", pr.is_estimated, pr.imputed FROM pub LEFT JOIN bl USING (series_id, ts) LEFT JOIN fl USING (series_id) "
    "LEFT JOIN pr USING (series_id) LEFT JOIN wx USING (series_id, ts)"
)

_HIST_ONLY = ("price", "smp", "actual_total_gen", "gas_price", "sfk_price", "pfk_price")
_OVERLAY = _HIST_ONLY + PLAN + WX
_FF = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
OVERLAY_FUTURE_SQL = (
    f"WITH h AS ({RECENT_HISTORY_SQL}), f AS ({FUTURE_INPUTS_SQL}), "
    "j AS (SELECT series_id, ts, "
    + ", ".join(f"CASE WHEN f.ts IS NOT NULL THEN NULL ELSE h.{c} END AS {c}" for c in _HIST_ONLY) + ", "
    + ", ".join(f"CASE WHEN f.ts IS NOT NULL THEN f.{c} ELSE h.{c} END AS {c}" for c in PLAN) + ", "
    + ", ".join(f"f.{c} AS {c}" for c in WX)
    + " FROM h FULL JOIN f USING (series_id, ts)) "
    f"SELECT series_id, ts, {', '.join(f'last_value({c} IGNORE NULLS) {_FF} AS {c}' for c in _OVERLAY)} FROM j"
)

# ---------------------------------------------------------------- model outputs: the parts fixed by the data
from gridcast.operators.sql import interpolate_sql

_FU = "(SELECT *, timezone('UTC', ts) AS u FROM feats)"
BACKTEST_ACTUALS_SQL = (
    f"WITH feats AS ({FEATURE_TABLE_SQL}), "
    f"g AS (SELECT series_id, unnest(generate_series(min(u), max(u), INTERVAL 1 HOUR)) AS u FROM {_FU} GROUP BY 1), "
    f"j AS (SELECT g.series_id, timezone('UTC', g.u) AS ts, f.price, f.u IS NULL AS is_interpolated "
    f"FROM g LEFT JOIN {_FU} f USING (series_id, u)), "
    f"i AS ({interpolate_sql('SELECT * FROM j', ['price'], ['series_id', 'ts', 'is_interpolated'])}) "
    f"SELECT series_id, ts, price, is_interpolated, "
    f"{U} > max({U}) OVER (PARTITION BY series_id) - INTERVAL 30 DAY AS is_test FROM i"
)
ACCURACY_ACTUALS_SQL = (
    f"SELECT series_id, count(*) AS rows, avg(price) AS actual_mean FROM ("
    f"SELECT *, CAST({U} + {LOCAL_OFFSET} AS DATE) AS d, "
    f"max(CAST({U} + {LOCAL_OFFSET} AS DATE)) OVER (PARTITION BY series_id) AS last_d FROM ({BACKTEST_ACTUALS_SQL})) "
    "WHERE d >= last_d - INTERVAL 7 DAY AND price IS NOT NULL GROUP BY series_id"
)
MONTHLY_ACTUALS_SQL = (
    f"SELECT series_id, strftime({U}, '%Y-%m') AS month_label, avg(price) AS actual_mean "
    f"FROM ({BACKTEST_ACTUALS_SQL}) GROUP BY 1, 2"
)
HOLDOUT_NAIVE_SQL = (
    f"SELECT series_id, count(*) AS test_rows, avg(abs(price - price_lag_24)) AS naive_mae FROM ("
    f"SELECT *, {U} > max({U}) OVER (PARTITION BY series_id) - INTERVAL 30 DAY AS is_test FROM ({FEATURE_TABLE_SQL})) "
    "WHERE is_test GROUP BY series_id"
)
PERIOD_ACTUALS_SQL = (
    f"SELECT series_id, period, count(*) AS rows, CASE WHEN period = 'month' THEN avg(price) END AS actual_mean FROM ("
    f"SELECT series_id, price, 'day' AS period FROM ({FEATURE_TABLE_SQL}) WHERE CAST({U} AS DATE) = DATE '2026-04-14' "
    f"UNION ALL SELECT series_id, price, 'week' FROM ({FEATURE_TABLE_SQL}) "
    f"WHERE {U} BETWEEN TIMESTAMP '2026-04-08 00:00:00' AND TIMESTAMP '2026-04-14 00:00:00' "
    f"UNION ALL SELECT series_id, price, 'month' FROM ({FEATURE_TABLE_SQL}) "
    f"WHERE {U} BETWEEN TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-04-14 00:00:00') GROUP BY 1, 2"
)
