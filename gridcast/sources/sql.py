"""Reference SQL (DuckDB dialect) for the landing jobs, over the raw tables
registered as views under their table names. Tests compare each job with
its statement. Times are handled as naive UTC (``timezone('UTC', ts)``) so
the statements do not depend on the DuckDB session zone."""

from __future__ import annotations

from gridcast.config import HOURLY_FEEDS

LOCAL_OFFSET = "INTERVAL 3 HOUR"  # local time is UTC+3


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def clean_feed_sql(feed: str, desc: bool = False, extra: str = "") -> str:
    """One row per (series_id, ts): the earliest (or latest) landing."""
    ms = HOURLY_FEEDS[feed]
    d = " DESC" if desc else ""
    cols = ", ".join(f"{nan_null(m)} AS {m}" for m in ms)
    return (
        f"SELECT series_id, ts, {', '.join(ms)}{extra} FROM ("
        f"SELECT series_id, ts, {cols}, run_id, row_number() OVER "
        f"(PARTITION BY series_id, ts ORDER BY run_id{d}, run_row{d}) AS _rn FROM {feed}) WHERE _rn = 1"
    )


def offset_time_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"coalesce(try_strptime({t}, '%Y-%m-%dT%H:%M:%S%z'), try_strptime({t}, '%Y-%m-%dT%H:%M%z'), "
        f"try_strptime({t}, '%Y-%m-%d %H:%M:%S%z'))"
    )


CLEAN_GAS_SQL = (
    "SELECT series_id, ts, gas_price FROM ("
    f"SELECT series_id, {offset_time_sql('gas_day')} AS ts, {nan_null('weighted_average')} AS gas_price, "
    "run_id, run_row FROM gas_days) WHERE ts IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY run_id, run_row) = 1"
)

GAS_HOURLY_SQL = (
    "SELECT series_id, timezone('UTC', h) AS ts, gas_price FROM ("
    "SELECT series_id, gas_price, unnest(generate_series(u, greatest(u, coalesce(nu - INTERVAL 1 HOUR, u)), "
    "INTERVAL 1 HOUR)) AS h FROM ("
    "SELECT series_id, timezone('UTC', ts) AS u, gas_price, "
    "lead(timezone('UTC', ts)) OVER (PARTITION BY series_id ORDER BY ts) AS nu "
    f"FROM ({CLEAN_GAS_SQL})))"
)

SITE_HOURS_SQL = (
    "SELECT site_id, ts, temperature, wind_speed, solar_radiation, precipitation, cloud_cover FROM ("
    "SELECT site_id, fetched_at, payload_id, "
    f"timezone('UTC', try_strptime(trim(t), '%Y-%m-%dT%H:%M') - {LOCAL_OFFSET}) AS ts, "
    "hourly.temperature_2m[i + 1] AS temperature, hourly.windspeed_10m[i + 1] AS wind_speed, "
    "hourly.direct_radiation[i + 1] AS solar_radiation, hourly.precipitation[i + 1] AS precipitation, "
    "hourly.cloudcover[i + 1] AS cloud_cover FROM ("
    "SELECT site_id, fetched_at, payload_id, hourly, unnest(hourly.time) AS t, "
    "unnest(range(len(hourly.time))) AS i FROM weather_payloads WHERE kind = 'archive') WHERE t IS NOT NULL) "
    "WHERE ts IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY fetched_at, payload_id) = 1"
)

WEATHER_MEAN_SQL = (
    "SELECT s.series_id, h.ts, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed, "
    "avg(solar_radiation) AS solar_radiation, avg(precipitation) AS precipitation, "
    f"avg(cloud_cover) AS cloud_cover FROM ({SITE_HOURS_SQL}) h JOIN weather_sites s USING (site_id) "
    "GROUP BY s.series_id, h.ts"
)

RESERVE_FEED_NAMES = ("sfk_price", "sfk_amount", "pfk_price", "pfk_amount")


def _reserves_sql() -> str:
    feeds = ", ".join(f"'{f}'" for f in RESERVE_FEED_NAMES)
    pivot = ", ".join(f"max(CASE WHEN feed = '{f}' THEN value END) AS {f}" for f in RESERVE_FEED_NAMES)
    run = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    filled = ", ".join(f"coalesce(last_value({f} IGNORE NULLS) {run}, 0) AS {f}" for f in RESERVE_FEED_NAMES)
    parsed = (
        f"SELECT series_id, feed, {offset_time_sql('date')} AS ts, {nan_null('value')} AS value, run_id, run_row "
        "FROM reserve_feeds"
    )
    kept = (
        f"SELECT * FROM ({parsed}) WHERE ts IS NOT NULL AND feed IN ({feeds}) "
        "QUALIFY row_number() OVER (PARTITION BY series_id, feed, ts ORDER BY run_id, run_row) = 1"
    )
    pivoted = f"SELECT series_id, ts, {pivot} FROM ({kept}) GROUP BY series_id, ts"
    return f"SELECT series_id, ts, {filled} FROM ({pivoted})"


RESERVES_SQL = _reserves_sql()

INGEST_MARKET_BATCHES_SQL = (
    "SELECT series_id, ts, price, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year "
    f"FROM ({clean_feed_sql('dam_prices')})"
)
DEDUP_KEEP_LAST_SQL = clean_feed_sql("dam_prices", desc=True, extra=", run_id")
INGEST_GAS_PRICES_SQL = CLEAN_GAS_SQL
ASOF_DAILY_TO_HOURLY_SQL = GAS_HOURLY_SQL
INGEST_WEATHER_JSON_SQL = SITE_HOURS_SQL
WEATHER_SITE_MEAN_SQL = WEATHER_MEAN_SQL
MERGE_RESERVE_FEEDS_SQL = RESERVES_SQL


def day_plans_sql(day_start_utc: str = "2026-04-15 21:00:00", day_end_utc: str = "2026-04-16 21:00:00") -> str:
    def part(feed, flag):
        return (
            f"(SELECT *, true AS {flag} FROM ({clean_feed_sql(feed)}) "
            f"WHERE timezone('UTC', ts) >= TIMESTAMP '{day_start_utc}' AND timezone('UTC', ts) < TIMESTAMP '{day_end_utc}')"
        )

    flags = ("has_load_plan", "has_generation_plan", "has_offers")
    win = "OVER (PARTITION BY series_id)"
    return (
        "SELECT series_id, ts, load_plan, planned_total_gen, planned_wind_gen, planned_solar_gen, planned_gas_gen, "
        "price_independent_sales, "
        + ", ".join(f"coalesce(bool_or({f}) {win}, false) AS {f}" for f in flags)
        + f" FROM {part('load_plans', 'has_load_plan')} l "
        f"FULL JOIN {part('generation_plans', 'has_generation_plan')} g USING (series_id, ts) "
        f"FULL JOIN {part('offer_volumes', 'has_offers')} o USING (series_id, ts)"
    )


INGEST_DAY_PLANS_SQL = day_plans_sql()

_WX = ("temperature", "wind_speed", "solar_radiation", "precipitation", "cloud_cover")
_WX_ARRAYS = ("temperature_2m", "windspeed_10m", "direct_radiation", "precipitation", "cloudcover")
_DEFAULT_WX = (15.0, 10.0, 0.0, 0.0, 50.0)


def forecast_weather_sql(day_start_utc: str = "2026-04-15 21:00:00", day_end_utc: str = "2026-04-16 21:00:00") -> str:
    usable = " AND ".join(f"p.hourly.{a} IS NOT NULL" for a in _WX_ARRAYS)
    elems = ", ".join(f"hourly.{a}[i + 1] AS {c}" for a, c in zip(_WX_ARRAYS, _WX))
    run = "OVER (PARTITION BY series_id ORDER BY u ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    whole = "OVER (PARTITION BY series_id ORDER BY u ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    filled = ", ".join(
        f"CASE WHEN has IS NULL THEN {d} ELSE coalesce(last_value({c} IGNORE NULLS) {run}, "
        f"first_value({c} IGNORE NULLS) {whole}) END AS {c}"
        for c, d in zip(_WX, _DEFAULT_WX)
    )
    return (
        "WITH best AS (SELECT s.series_id, p.fetched_at, p.payload_id, p.hourly FROM weather_payloads p "
        "JOIN weather_sites s USING (site_id) "
        f"WHERE p.kind = 'forecast' AND s.is_primary AND p.hourly IS NOT NULL AND {usable} "
        "QUALIFY row_number() OVER (PARTITION BY s.series_id ORDER BY p.fetched_at DESC, p.payload_id DESC) = 1), "
        "el AS (SELECT series_id, CASE WHEN hourly.time IS NULL "
        f"THEN TIMESTAMP '{day_start_utc}' + to_hours(i) "
        f"ELSE try_strptime(trim(hourly.time[i + 1]), '%Y-%m-%dT%H:%M') - {LOCAL_OFFSET} END AS u, {elems} "
        "FROM (SELECT *, unnest(range(CASE WHEN hourly.time IS NULL THEN len(hourly.temperature_2m) "
        "ELSE len(hourly.time) END)) AS i FROM best)), "
        "placed AS (SELECT series_id, u, " + ", ".join(f"first({c}) AS {c}" for c in _WX) + " FROM el "
        f"WHERE u >= TIMESTAMP '{day_start_utc}' AND u < TIMESTAMP '{day_end_utc}' GROUP BY series_id, u), "
        f"grid AS (SELECT series_id, TIMESTAMP '{day_start_utc}' + to_hours(h) AS u "
        "FROM (SELECT DISTINCT series_id FROM weather_sites), range(24) AS r(h)) "
        f"SELECT series_id, timezone('UTC', u) AS ts, {filled}, has IS NULL AS is_default "
        "FROM grid LEFT JOIN placed USING (series_id, u) "
        "LEFT JOIN (SELECT series_id, true AS has FROM best) USING (series_id)"
    )


FORECAST_WEATHER_SQL = forecast_weather_sql()
