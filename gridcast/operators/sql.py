"""Reference SQL (DuckDB dialect) for the price filters, regrids, fills and
summaries, over the raw tables registered as views under their names."""

from __future__ import annotations

from gridcast.config import HOURLY_FEEDS, MONTH_NAMES_TR
from gridcast.sources.sql import LOCAL_OFFSET, clean_feed_sql

PRICES = clean_feed_sql("dam_prices")
U = "timezone('UTC', ts)"  # naive UTC wall time
LOCAL = f"({U} + {LOCAL_OFFSET})"  # naive local wall time

FILTER_LOCAL_DAY_SQL = (
    f"SELECT series_id, ts, price FROM ({PRICES}) "
    f"WHERE {U} >= TIMESTAMP '2026-04-14 21:00:00' AND {U} < TIMESTAMP '2026-04-15 21:00:00'"
)

FILTER_LOCAL_RANGE_SQL = (
    f"SELECT series_id, ts, price FROM (SELECT *, CAST({LOCAL} AS DATE) AS d, "
    f"max(CAST({LOCAL} AS DATE)) OVER (PARTITION BY series_id) AS last_d FROM ({PRICES})) "
    "WHERE d >= last_d - INTERVAL 7 DAY"
)

FILTER_UTC_RANGE_SQL = (
    f"SELECT series_id, ts, price FROM ({PRICES}) "
    f"WHERE {U} BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'"
)

FILTER_TRAILING_DAYS_SQL = (
    f"SELECT series_id, ts, price FROM (SELECT *, max({U}) OVER (PARTITION BY series_id) AS last_u FROM ({PRICES})) "
    f"WHERE {U} >= last_u - INTERVAL 14 DAY"
)

FILTER_YEAR_MONTHS_SQL = (
    f"SELECT series_id, ts, price FROM ({PRICES}) WHERE year({U}) = 2026 AND month({U}) IN (1, 2, 3, 4)"
)

LATEST_ROWS_SQL = (
    f"SELECT series_id, ts, price FROM ({PRICES}) "
    "QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 360"
)

DAILY_PRICE_STATS_SQL = (
    f"SELECT series_id, CAST({LOCAL} AS DATE) AS local_date, avg(price) AS mean_price, max(price) AS max_price, "
    f"min(price) AS min_price, count(*) AS hours FROM ({PRICES}) GROUP BY 1, 2"
)

_NAMES = "[" + ", ".join(f"'{n}'" for n in MONTH_NAMES_TR) + "]"
MONTHLY_MEAN_SQL = (
    "WITH p AS (" + PRICES + "), "
    f"m AS (SELECT series_id, date_trunc('month', {U}) AS m, avg(price) AS price FROM p GROUP BY 1, 2), "
    "g AS (SELECT series_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM m GROUP BY 1) "
    "SELECT g.series_id, last_day(g.m) AS month_end, strftime(g.m, '%Y-%m') AS month_label, "
    f"{_NAMES}[month(g.m)] || ' ' || CAST(year(g.m) AS VARCHAR) AS month_name, m.price "
    "FROM g LEFT JOIN m USING (series_id, m)"
)

HOUR_OF_DAY_PROFILE_SQL = (
    "WITH p AS (SELECT *, max(timezone('UTC', ts)) OVER (PARTITION BY series_id) AS last_u FROM (" + PRICES + ")), "
    f"r AS (SELECT series_id, hour({LOCAL}) AS h, isodow({LOCAL}) - 1 AS wd, {U} AS u, last_u, price FROM p "
    f"WHERE {U} >= last_u - INTERVAL 14 DAY), "
    "a AS (SELECT series_id, h, avg(CASE WHEN u >= last_u - INTERVAL 3 DAY THEN price END) AS mean_3d, "
    "avg(price) AS mean_14d, avg(CASE WHEN wd = 3 THEN price END) AS mean_same_weekday FROM r GROUP BY 1, 2), "
    "g AS (SELECT DISTINCT series_id, unnest(range(24)) AS h FROM p) "
    "SELECT g.series_id, CAST(g.h AS INTEGER) AS local_hour, mean_3d, mean_14d, mean_same_weekday "
    "FROM g LEFT JOIN a USING (series_id, h)"
)

YEAR_OVER_YEAR_TREND_SQL = (
    "SELECT series_id, current_mean, base_mean, CASE WHEN base_mean IS NULL OR base_mean <= 0 THEN 1.0 "
    "ELSE current_mean / base_mean END AS trend FROM ("
    f"SELECT series_id, avg(CASE WHEN year({U}) = 2026 AND month({U}) IN (1, 2, 3, 4) THEN price END) AS current_mean, "
    f"avg(CASE WHEN year({U}) = 2025 AND month({U}) IN (1, 2, 3, 4) THEN price END) AS base_mean "
    f"FROM ({PRICES}) GROUP BY series_id)"
)

RESAMPLE_HOURLY_SQL = (
    f"WITH h AS (SELECT series_id, date_trunc('hour', {U}) AS u, avg(price) AS price FROM ({PRICES}) GROUP BY 1, 2), "
    "g AS (SELECT series_id, unnest(generate_series(min(u), max(u), INTERVAL 1 HOUR)) AS u FROM h GROUP BY 1) "
    "SELECT g.series_id, timezone('UTC', g.u) AS ts, h.price, h.u IS NOT NULL AS observed "
    "FROM g LEFT JOIN h USING (series_id, u)"
)

_RUN = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_NEXT = "OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"


def ffill_bfill(c: str) -> str:
    return f"coalesce(last_value({c} IGNORE NULLS) {_RUN}, first_value({c} IGNORE NULLS) {_ALL})"


FORWARD_BACKWARD_FILL_SQL = f"SELECT series_id, ts, {ffill_bfill('price')} AS price FROM ({RESAMPLE_HOURLY_SQL})"


def interpolate_sql(source: str, cols: list[str], keep: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {_RUN} AS pp_{c}, "
            f"last_value({c} IGNORE NULLS) {_RUN} AS pv_{c}, "
            f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {_NEXT} AS np_{c}, "
            f"first_value({c} IGNORE NULLS) {_NEXT} AS nv_{c}"
        )
    outs = [
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN pp_{c} IS NULL THEN NULL WHEN np_{c} IS NULL THEN pv_{c} "
        f"ELSE pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) END AS {c}"
        for c in cols
    ]
    return (
        f"SELECT {', '.join(keep + outs)} FROM (SELECT *, {', '.join(parts)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS pos FROM ({source})))"
    )


INTERPOLATE_LINEAR_SQL = interpolate_sql(RESAMPLE_HOURLY_SQL, ["price"], ["series_id", "ts"])


def _coverage(feed: str) -> str:
    ms = HOURLY_FEEDS[feed]
    any_null = " OR ".join(f"{m} IS NULL" for m in ms)
    return (
        f"SELECT '{feed}' AS feed, series_id, count(*) AS hours, min(ts) AS first_ts, max(ts) AS last_ts, "
        f"CAST(greatest(date_diff('hour', min({U}), max({U})) + 1 - count(*), 0) AS BIGINT) AS missing_hours, "
        f"count(*) FILTER (WHERE {any_null}) AS null_rows FROM ({clean_feed_sql(feed)}) GROUP BY series_id"
    )


def _gaps(feed: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, series_id, timezone('UTC', pu + INTERVAL 1 HOUR) AS gap_start, "
        f"timezone('UTC', u - INTERVAL 1 HOUR) AS gap_end, CAST(date_diff('hour', pu, u) - 1 AS BIGINT) AS hours "
        f"FROM (SELECT series_id, {U} AS u, lag({U}) OVER (PARTITION BY series_id ORDER BY ts) AS pu "
        f"FROM ({clean_feed_sql(feed)})) WHERE pu IS NOT NULL AND date_diff('hour', pu, u) > 1"
    )


DATA_COVERAGE_SQL = " UNION ALL ".join(_coverage(f) for f in HOURLY_FEEDS)
FEED_GAPS_SQL = " UNION ALL ".join(_gaps(f) for f in HOURLY_FEEDS)

# The exact columns of the price distribution; percentiles are approximate.
PRICE_DISTRIBUTION_COUNTS_SQL = (
    "SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE price = 0) AS zero_hours, "
    f"count(*) FILTER (WHERE price = CASE WHEN CAST({U} AS DATE) >= DATE '2026-04-04' THEN 4500 ELSE 3400 END) "
    f"AS cap_hours FROM ({PRICES}) WHERE price IS NOT NULL GROUP BY series_id"
)
