"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that keep tables write them under the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a fresh sub-folder per run, and
return what they wrote read back from storage.
"""

from __future__ import annotations

import hashlib
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config, session
from gridcast.config import DEFAULT_LAST_DAY, DEFAULT_TARGET_DAY, HOURLY_FEEDS, KEY, TS
from gridcast.functions.labels import local_hour_label
from gridcast.operators import aggregates, filters, quality
from gridcast.operators.fills import fill_forward_backward, interpolate_linear as interpolate
from gridcast.operators.grid import resample_hourly as resample
from gridcast.plans import backtest as bt
from gridcast.plans import features as ft
from gridcast.plans import market as mk
from gridcast.plans import model as ml
from gridcast.plans import naive, past, projection, serving
from gridcast.plans.inputs import FileLandings, Landings
from gridcast.sources import day_plans, gas, published, weather
from gridcast.sources.landing import latest_landing, read_table
from gridcast.sources.reserves import merge_reserve_feeds as merge_reserves
from gridcast.sources.sinks import materialise, write_and_reload, write_table


def _land(spark: SparkSession, data_dir: str) -> Landings:
    session.prepare(spark)
    return Landings(spark, data_dir)


def _home(spark: SparkSession, data_dir: str, job: str) -> str:
    """The one place for a job's tables of a data folder; a rerun overwrites them."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{session.output_dir(spark, job, fresh=False)}/{key}"


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land(spark, data_dir).clean("dam_prices")


# ---------------------------------------------------------------- landing

def ingest_market_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all hourly feeds that have landed into year-partitioned tables; returns the price table."""
    land = _land(spark, data_dir)
    out = _home(spark, data_dir, "clean_feeds")
    for feed in HOURLY_FEEDS:
        clean = land.clean(feed, with_year=True)
        if clean is not None:
            write_table(clean, f"{out}/{feed}", partition_by=["year"])
    return spark.read.parquet(f"{out}/dam_prices").select(KEY, TS, "price", F.col("year").cast("int"))


def ingest_gas_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily gas table, plus a count of payload rows whose time did not parse."""
    land = _land(spark, data_dir)
    out = session.output_dir(spark, "gas")
    write_table(gas.unparsed_gas_rows(land.needed("gas_days")), f"{out}/unparsed")
    return write_and_reload(spark, land.gas_daily(), f"{out}/gas_daily")


def ingest_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive weather payloads as one row per site and hour in UTC; written and returned."""
    land = _land(spark, data_dir)
    land.needed("weather_payloads")
    return write_and_reload(spark, land.site_hours(), f"{session.output_dir(spark, 'weather')}/site_hours")


def weather_site_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per series: the mean of each measure over the series' sites."""
    return _land(spark, data_dir).weather_mean()


def merge_reserve_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reserve feeds merged per series and hour, filled forward then with 0; written."""
    land = _land(spark, data_dir)
    return write_and_reload(spark, merge_reserves(land.needed("reserve_feeds")),
                            f"{session.output_dir(spark, 'reserves')}/reserves")


def ingest_day_plans(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Published load, generation and offer plans of the target local day, with presence flags."""
    land = _land(spark, data_dir)
    return day_plans.day_plans({f: land.raw(f) for f in config.PLAN_FEEDS}, day)


def forecast_weather(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Target-day weather per series from its primary site's latest usable forecast, else defaults."""
    land = _land(spark, data_dir)
    return weather.forecast_weather(land.raw("weather_payloads"), land.raw("weather_sites"), day)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landing of each series and hour of the price feed, with its run id."""
    land = _land(spark, data_dir)
    return latest_landing(land.raw("dam_prices"), ["price"])


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly feed and series: kept hours, first and last hour, missing hours and NULL rows."""
    land = _land(spark, data_dir)
    return quality.coverage_wide(land.wide_feeds(), [f for f in HOURLY_FEEDS if land.raw(f) is not None])


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing hours inside each series' span, per hourly feed."""
    land = _land(spark, data_dir)
    return quality.gaps_wide(land.wide_feeds(), [f for f in HOURLY_FEEDS if land.raw(f) is not None])


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the hourly feeds that a later run corrected and the clean tables keep as it was."""
    land = _land(spark, data_dir)
    raws = {f: land.raw(f) for f in HOURLY_FEEDS}
    return reduce(DataFrame.unionByName, (quality.feed_revisions(r, f) for f, r in raws.items() if r is not None))


# ---------------------------------------------------------------- market table

def market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled hourly market table of all feeds; written and returned."""
    land = _land(spark, data_dir)
    return write_and_reload(spark, mk.market_table(land), f"{session.output_dir(spark, 'market')}/market_table")


def market_table_from_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """The market table from yearly CSV files per feed (``<feed>/year=<year>/``); written and returned."""
    session.prepare(spark)
    table = mk.market_table(FileLandings(spark, files_dir))
    return write_and_reload(spark, table, f"{session.output_dir(spark, 'market')}/market_table")


def join_required_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours present in price, load plan and generation plan, with their measures."""
    return mk.required_spine(_land(spark, data_dir))


def join_optional_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required-feed hours with balancing price, realised generation, offers, gas, weather and reserves attached."""
    return mk.joined_feeds(_land(spark, data_dir))


def join_outer_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours present in any hourly market feed, every feed's measures side by side."""
    return mk.outer_feeds(_land(spark, data_dir))


def asof_daily_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' daily gas price spread onto every hour from its first to its last gas stamp."""
    return _land(spark, data_dir).gas_hourly()


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices on a complete hourly grid per series, with an observed flag."""
    return resample(_prices(spark, data_dir))


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices with gaps filled forward, and leading gaps backward."""
    return fill_forward_backward(resample(_prices(spark, data_dir)), ["price"]).select(KEY, TS, "price")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices with interior gaps interpolated linearly and trailing gaps held."""
    return interpolate(resample(_prices(spark, data_dir)), ["price"]).select(KEY, TS, "price")


def latest_rows(spark: SparkSession, data_dir: str, n: int = config.HISTORY_ROWS) -> DataFrame:
    """The latest n price rows of each series."""
    return filters.latest_rows(_prices(spark, data_dir), n)


# ---------------------------------------------------------------- features

def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.market_table(_land(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's training table (features, leaking columns and warm-up rows dropped); written and returned."""
    out = session.output_dir(spark, "features")
    market = write_and_reload(spark, _market(spark, data_dir), f"{out}/market_table")
    return write_and_reload(spark, ft.feature_table(market), f"{out}/feature_table")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first rows of each series in the feature table, to check a build at a glance."""
    return filters.preview_rows(ft.feature_table(_market(spark, data_dir)), n).select(
        KEY, TS, "price", "price_independent_sales", "is_holiday", "gen_deviation_lag_24", "price_volatility_24h", "price_momentum_24h")


def _market_features(spark, data_dir, cols) -> DataFrame:
    return ft.with_features(_market(spark, data_dir)).select(KEY, TS, *cols)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday, month, weekend and holiday flags of each market hour."""
    return _market_features(spark, data_dir, ft.CALENDAR_COLUMNS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, balancing price, reserve price and gas values a fixed number of rows back."""
    return _market_features(spark, data_dir, [
        "price_lag_24", "price_lag_48", "price_lag_168", "smp_lag_24", "sfk_lag_24", "pfk_lag_24", "gas_price_lag_24",
    ])


def rolling_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean, volatility and momentum of past prices ending a day back."""
    return _market_features(spark, data_dir, ft.ROLLING_COLUMNS)


def plan_deviation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised minus planned total generation, 24 rows back."""
    return _market_features(spark, data_dir, ["gen_deviation_lag_24"])


def power_gas_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged gas price and the lagged power-to-gas price ratio."""
    return _market_features(spark, data_dir, ["gas_price_lag_24", "elec_gas_ratio"])


def supply_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and price-independent offers over planned supply."""
    return _market_features(spark, data_dir, ["demand_supply_ratio", "pi_offer_ratio"])


def time_holdout_split(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each feature row marked as training or held-out test by a per-series cutoff."""
    return ft.holdout_split(ft.feature_table(_market(spark, data_dir)), days).select(KEY, TS, "cutoff", "is_test")


# ---------------------------------------------------------------- price filters and reports

def filter_local_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Price rows of one local calendar day."""
    return filters.filter_local_day(_prices(spark, data_dir), day)


def filter_local_range(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Price rows within an inclusive range of local dates (default: each series' last eight)."""
    return filters.filter_local_range(_prices(spark, data_dir), start, end)


def filter_utc_range(spark: SparkSession, data_dir: str, lo: str = "2026-03-01 00:00:00",
                     hi: str = "2026-03-31 00:00:00") -> DataFrame:
    """Price rows between two instants, both ends included."""
    return filters.filter_utc_range(_prices(spark, data_dir), lo, hi)


def filter_trailing_days(spark: SparkSession, data_dir: str, days: int = 14, weekday: int | None = None) -> DataFrame:
    """Price rows within the last n days of each series, optionally on one local weekday."""
    return filters.filter_trailing_days(_prices(spark, data_dir), days, weekday)


def filter_year_months(spark: SparkSession, data_dir: str, year: int = 2026, months=(1, 2, 3, 4)) -> DataFrame:
    """Price rows of given UTC months of one year."""
    return filters.filter_year_months(_prices(spark, data_dir), year, months)


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per series and UTC month, every month of the span, with labels."""
    return aggregates.monthly_mean(_prices(spark, data_dir))


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, highest and lowest price of each local day per series."""
    return aggregates.daily_price_stats(_prices(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Per series and local hour: 3-day, 14-day and same-weekday mean prices."""
    return aggregates.hour_of_day_profile(_prices(spark, data_dir), ["price"], day)


def year_over_year_trend(spark: SparkSession, data_dir: str, current_year: int = 2026, base_year: int = 2025) -> DataFrame:
    """Ratio of this year's January-April mean price to last year's, per series."""
    return aggregates.year_over_year_trend(_prices(spark, data_dir), current_year, base_year)


def price_distribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles with exact zero and capped hour counts, per series."""
    return aggregates.price_distribution(_prices(spark, data_dir))


REPORT_COLUMNS = ("price", "load_plan", "planned_total_gen", "planned_wind_gen", "planned_solar_gen",
                  "price_independent_sales")


def hourly_report(market: DataFrame) -> DataFrame:
    """Local-time labels and amounts rounded half away from zero to 2 decimals."""
    return market.select(KEY, local_hour_label(F.col(TS)).alias("local_time"),
                         *[F.round(c, 2).alias(c) for c in REPORT_COLUMNS])


def export_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one CSV file set per series (``series_id=<id>/``) and returns the report."""
    return _write_report(spark, hourly_report(_market(spark, data_dir)), "hourly")


# ---------------------------------------------------------------- naive forecast

def snap_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-back price snapped to the market floor and cap."""
    return naive.snap_day_back(_market(spark, data_dir)).select(KEY, TS, "predicted_price", "snapped_price")


def snap_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per series in each branch of the snapping rules."""
    return naive.snap_rule_counts(_market(spark, data_dir))


def naive_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of yesterday's snapped price as a forecast, per series."""
    return naive.naive_forecast_accuracy(_market(spark, data_dir))


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, raw and safe MAPE of the unsnapped day-back forecast, per series."""
    return naive.day_back_error_metrics(_market(spark, data_dir))


# ---------------------------------------------------------------- projection

def scenario_projection(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_LAST_DAY, base_year: int = 2025,
                        hydrology: str = "normal", heat: str = "normal") -> DataFrame:
    """Six-month price projection per series under one hydrology and heat scenario."""
    return projection.scenario_projection(_prices(spark, data_dir), as_of, base_year, hydrology, heat)


def scenario_projection_grid(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_LAST_DAY,
                             base_year: int = 2025) -> DataFrame:
    """Six-month price projection per series under all nine scenarios."""
    return projection.scenario_projection_grid(_prices(spark, data_dir), as_of, base_year)


def actual_and_projection(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_LAST_DAY,
                          base_year: int = 2025) -> DataFrame:
    """This year's actual monthly means followed by the six projected months, tagged."""
    return projection.actual_and_projection(_prices(spark, data_dir), as_of, base_year)


# ---------------------------------------------------------------- day-ahead serving

def _history(land: Landings) -> DataFrame:
    """Recent history, materialised once in the shared checkpoint folder."""
    session.shared_root(land.spark)
    return materialise(serving.recent_history(land))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving history: the latest rows of each market feed with gas and reserves, gap-filled."""
    return serving.recent_history(_land(spark, data_dir))


def align_week_ago(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """The week-ago day's values placed on the target day's hours by local hour."""
    return serving.align_week_ago(_history(_land(spark, data_dir)), day)


def seasonal_blend_impute(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Blended estimates of the target day's plans from week-ago and recent profiles."""
    return serving.seasonal_blend(_history(_land(spark, data_dir)), day)


def _day_plans(land: Landings, day: str) -> DataFrame:
    return day_plans.day_plans({f: land.raw(f) for f in config.PLAN_FEEDS}, day)


def input_provenance(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Per series, whether and which target-day plan groups were estimated."""
    land = _land(spark, data_dir)
    week = serving.align_week_ago(_history(land), day)
    return serving.input_provenance(_day_plans(land, day), week)


def _future(land: Landings, day: str, history: DataFrame | None = None) -> DataFrame:
    history = history if history is not None else _history(land)
    payloads, sites = land.raw("weather_payloads"), land.raw("weather_sites")
    if payloads is None or sites is None:
        wx = weather.default_weather(history, day)
    else:
        wx = weather.forecast_weather(payloads, sites, day)
    return serving.future_inputs(history, _day_plans(land, day), wx, day)


def future_inputs(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """The target day's model inputs: published or estimated plans, and forecast weather."""
    return _future(_land(spark, data_dir), day)


def overlay_future(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Recent history with the target day's inputs overlaid, filled forward."""
    land = _land(spark, data_dir)
    history = _history(land)
    return serving.overlay_future(history, _future(land, day, history))


# ---------------------------------------------------------------- model

def train(spark: SparkSession, data_dir: str, out: str, params: ml.BoostingParams = ml.BoostingParams(),
          holdout_days: int = 30, validation_days: int | None = None) -> DataFrame:
    """Market and feature tables, the pooled model and its training record,
    all written under ``out``; returns the record. Early stopping watches the
    test period, or with ``validation_days`` a validation period cut from
    the end of the training rows."""
    land = _land(spark, data_dir)
    market = write_and_reload(spark, mk.market_table(land), f"{out}/market_table")
    feats = write_and_reload(spark, ft.feature_table(market), f"{out}/feature_table")
    split = ft.holdout_split(feats, holdout_days)
    if validation_days:
        fit = ml.fit_price_model(*ml.validation_split(split, validation_days), params)
    else:
        fit = ml.fit_price_model(split.where(~F.col("is_test")), split.where(F.col("is_test")), params)
    ml.save_model(spark, fit, f"{out}/model")
    scored = write_and_reload(spark, ml.score(fit.model, split), f"{out}/scored_split")
    record = ml.training_record(scored, len(ml.model_inputs_of(fit.model)))
    write_table(record.coalesce(1), f"{out}/record", fmt="json")
    return spark.read.schema(record.schema).json(f"{out}/record")


def retrain(spark: SparkSession, data_dir: str, params: ml.BoostingParams = ml.BoostingParams()) -> DataFrame:
    """Market and feature tables, the pooled model and its training record. Once all
    are written they serve the data folder's model jobs; until then, and if the
    training stops midway, the training before does."""
    home = _home(spark, data_dir, "models")
    folder = published.new_folder(home)
    record = train(spark, data_dir, folder, params)
    published.publish(spark, home, folder)
    return record


def _model_home(spark: SparkSession, data_dir: str) -> str:
    """Where the training is kept that serves the data folder; runs one if there is none."""
    home = _home(spark, data_dir, "models")
    if published.current(spark, home) is None:
        retrain(spark, data_dir)
    return published.current(spark, home)


def restore_training(spark: SparkSession, data_dir: str, version: int) -> None:
    """Puts an earlier training back into service; ``stored_training_records`` lists them."""
    home = _home(spark, data_dir, "models")
    row = published.versions(spark, home).where(F.col("version") == version).first()
    if row is None:
        raise ValueError(f"no training {version} of {data_dir}")
    published.publish(spark, home, row["folder"])


def _scored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's feature rows, marked as training or test, with the stored model's prices."""
    model = ml.load_model(f"{_model_home(spark, data_dir)}/model")
    split = ft.holdout_split(ft.feature_table(_market(spark, data_dir)))
    return write_and_reload(spark, ml.score(model, split), f"{session.output_dir(spark, 'scored')}/scored")


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's price for every row of the current feature table; written."""
    return _scored_split(spark, data_dir).select(KEY, TS, "price", "predicted_price")


def holdout_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout loss after each boosting round, and the round kept."""
    return spark.read.parquet(f"{_model_home(spark, data_dir)}/model/curve").orderBy("round")


def holdout_errors_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series holdout errors of the model beside the day-back baseline."""
    return bt.holdout_errors_by_series(_scored_split(spark, data_dir))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All history scored, regridded, interpolated, filled and then snapped."""
    return bt.backtest(_scored_split(spark, data_dir))


def accuracy_summary(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Backtest accuracy per series over a local date range."""
    return bt.accuracy_summary(backtest(spark, data_dir), start, end)


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actual and predicted mean price per series, with the deviation of the means."""
    return bt.monthly_comparison(backtest(spark, data_dir))


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction for a day, a week and a month, and the month's actual mean; written."""
    out = bt.period_averages(_scored_split(spark, data_dir))
    return write_and_reload(spark, out, f"{session.output_dir(spark, 'periods')}/period_averages")


def forecast_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Snapped forecast of the target day for every series with a week-ago day; written and returned."""
    land = _land(spark, data_dir)
    model = ml.load_model(f"{_model_home(spark, data_dir)}/model")
    history = _history(land)
    future = materialise(_future(land, day, history))
    overlay = serving.overlay_future(history, future)
    fc = serving.forecast_day(overlay, future, model, day)
    return write_and_reload(spark, fc, f"{session.output_dir(spark, 'forecast')}/forecast")


def daily_forecast_stats(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """Mean, highest and lowest forecast price of the target day per series."""
    return serving.daily_forecast_stats(forecast_day(spark, data_dir, day))


# ---------------------------------------------------------------- downloads

def _write_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    out = f"{session.output_dir(spark, 'reports')}/{name}"
    report = materialise(report)
    write_table(report.repartition(KEY).sortWithinPartitions(KEY, "local_time"), out, partition_by=[KEY], fmt="csv", rebalance=False)
    return report


def export_backtest_report(spark: SparkSession, data_dir: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Actual and snapped predicted price per local hour of a date range
    (default each series' last eight local dates), as CSV per series."""
    rows = filters.filter_local_range(backtest(spark, data_dir), start, end)
    report = rows.select(
        KEY, local_hour_label(F.col(TS)).alias("local_time"),
        F.round("price", 2).alias("price"), F.round("snapped_price", 2).alias("predicted_price"),
        "is_interpolated",
    )
    return _write_report(spark, report, "backtest")


def export_forecast_report(spark: SparkSession, data_dir: str, day: str = DEFAULT_TARGET_DAY) -> DataFrame:
    """The target day's forecast and its inputs per local hour, as CSV per series."""
    fc = forecast_day(spark, data_dir, day)
    amounts = ["predicted_price", *serving.FORECAST_INPUTS]
    report = fc.select(KEY, local_hour_label(F.col(TS)).alias("local_time"),
                       *[F.round(c, 2).alias(c) for c in amounts], "is_estimated", "imputed")
    return _write_report(spark, report, "forecast")


# ---------------------------------------------------------------- past forecasts and trainings

def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past day-ahead forecast beside the price that cleared later."""
    return past.forecast_vs_actual(read_table(spark, data_dir, "issued_forecasts"), _prices(spark, data_dir))


def tune_snap_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series the snapping thresholds that would have brought past forecasts closest to the cleared prices."""
    return past.tune_snap_rules(read_table(spark, data_dir, "issued_forecasts"), _prices(spark, data_dir), _market(spark, data_dir))


def training_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable training records, newest first within each model folder; the
    number of unreadable ones is written beside them."""
    records = past.parse_records(read_table(spark, data_dir, "training_records"))
    out = session.output_dir(spark, "records")
    write_table(past.unreadable_records(records), f"{out}/unreadable")
    return past.record_history(records)


def stored_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all trainings that served the data folder, newest first, read
    like any others; record_id is the training's version."""
    _model_home(spark, data_dir)
    home = _home(spark, data_dir, "models")
    written = spark.read.text(f"{home}/versions/*/record").select(
        F.regexp_extract("_metadata.file_path", r"/versions/(\w+)/record/", 1).alias("name"), F.col("value").alias("record"))
    served = published.versions(spark, home).select("version", F.element_at(F.split("folder", "/"), -1).alias("name"))
    texts = written.join(served, "name").select(F.col("version").alias("record_id"), F.lit(home).alias("model_folder"), "record")
    return past.record_history(past.parse_records(texts))
