"""Reference SQL by job name, for checking jobs against DuckDB."""

from __future__ import annotations

from gridcast.operators import sql as op_sql
from gridcast.plans import sql as plan_sql
from gridcast.sources import sql as src_sql

ORACLE_SQL = {
    "ingest_market_batches": src_sql.INGEST_MARKET_BATCHES_SQL,
    "dedup_keep_last": src_sql.DEDUP_KEEP_LAST_SQL,
    "ingest_gas_prices": src_sql.INGEST_GAS_PRICES_SQL,
    "asof_daily_to_hourly": src_sql.ASOF_DAILY_TO_HOURLY_SQL,
    "ingest_weather_json": src_sql.INGEST_WEATHER_JSON_SQL,
    "weather_site_mean": src_sql.WEATHER_SITE_MEAN_SQL,
    "merge_reserve_feeds": src_sql.MERGE_RESERVE_FEEDS_SQL,
    "ingest_day_plans": src_sql.INGEST_DAY_PLANS_SQL,
    "filter_local_day": op_sql.FILTER_LOCAL_DAY_SQL,
    "filter_local_range": op_sql.FILTER_LOCAL_RANGE_SQL,
    "filter_utc_range": op_sql.FILTER_UTC_RANGE_SQL,
    "filter_trailing_days": op_sql.FILTER_TRAILING_DAYS_SQL,
    "filter_year_months": op_sql.FILTER_YEAR_MONTHS_SQL,
    "latest_rows": op_sql.LATEST_ROWS_SQL,
    "daily_price_stats": op_sql.DAILY_PRICE_STATS_SQL,
    "monthly_mean": op_sql.MONTHLY_MEAN_SQL,
    "hour_of_day_profile": op_sql.HOUR_OF_DAY_PROFILE_SQL,
    "year_over_year_trend": op_sql.YEAR_OVER_YEAR_TREND_SQL,
    "resample_hourly": op_sql.RESAMPLE_HOURLY_SQL,
    "forward_backward_fill": op_sql.FORWARD_BACKWARD_FILL_SQL,
    "interpolate_linear": op_sql.INTERPOLATE_LINEAR_SQL,
    "data_coverage": op_sql.DATA_COVERAGE_SQL,
    "feed_gaps": op_sql.FEED_GAPS_SQL,
    "join_required_feeds": plan_sql.JOIN_REQUIRED_FEEDS_SQL,
    "join_optional_feeds": plan_sql.JOIN_OPTIONAL_FEEDS_SQL,
    "join_outer_feeds": plan_sql.JOIN_OUTER_FEEDS_SQL,
    "market_table": plan_sql.MARKET_TABLE_SQL,
    "snap_prices": plan_sql.SNAP_PRICES_SQL,
    "snap_rule_counts": plan_sql.SNAP_RULE_COUNTS_SQL,
    "naive_forecast_accuracy": plan_sql.NAIVE_FORECAST_ACCURACY_SQL,
    "forecast_error_metrics": plan_sql.FORECAST_ERROR_METRICS_SQL,
    "calendar_features": plan_sql.CALENDAR_FEATURES_SQL,
    "lag_features": plan_sql.LAG_FEATURES_SQL,
    "rolling_price_features": plan_sql.ROLLING_PRICE_FEATURES_SQL,
    "plan_deviation_lag": plan_sql.PLAN_DEVIATION_LAG_SQL,
    "power_gas_ratio": plan_sql.POWER_GAS_RATIO_SQL,
    "supply_ratios": plan_sql.SUPPLY_RATIOS_SQL,
    "feature_table": plan_sql.FEATURE_TABLE_SQL,
    "preview_rows": plan_sql.PREVIEW_ROWS_SQL,
    "time_holdout_split": plan_sql.TIME_HOLDOUT_SPLIT_SQL,
    "export_hourly_report": plan_sql.EXPORT_HOURLY_REPORT_SQL,
    "scenario_projection": plan_sql.SCENARIO_PROJECTION_SQL,
    "scenario_projection_grid": plan_sql.SCENARIO_PROJECTION_GRID_SQL,
    "actual_and_projection": plan_sql.ACTUAL_AND_PROJECTION_SQL,
    "forecast_weather": src_sql.FORECAST_WEATHER_SQL,
    "recent_history": plan_sql.RECENT_HISTORY_SQL,
    "align_week_ago": plan_sql.ALIGN_WEEK_AGO_SQL,
    "seasonal_blend_impute": plan_sql.SEASONAL_BLEND_IMPUTE_SQL,
    "input_provenance": plan_sql.INPUT_PROVENANCE_SQL,
    "future_inputs": plan_sql.FUTURE_INPUTS_SQL,
    "overlay_future": plan_sql.OVERLAY_FUTURE_SQL,
}
