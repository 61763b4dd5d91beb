"""Model jobs on sf0.01: model-free columns against SQL, rules on the rest."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.plans import sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    return f"{data_root()}/sf0.01"


def _check(got, d, statement):
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(d), statement, got.columns))


def test_backtest_actuals(spark, d):
    bt = jobs.backtest(spark, d)
    _check(bt.select("series_id", "ts", "price", "is_interpolated", "is_test"), d, sql.BACKTEST_ACTUALS_SQL)
    cap = F.when(F.to_date("ts") >= F.lit("2026-04-04").cast("date"), 4500.0).otherwise(3400.0)
    assert bt.where(F.col("snapped_price").isNull() | (F.col("snapped_price") < 0)
                    | (F.col("snapped_price") > cap)).count() == 0


def test_summaries_fixed_parts(spark, d):
    _check(jobs.accuracy_summary(spark, d).select("series_id", "rows", "actual_mean"), d, sql.ACCURACY_ACTUALS_SQL)
    _check(jobs.monthly_comparison(spark, d).select("series_id", "month_label", "actual_mean"), d,
           sql.MONTHLY_ACTUALS_SQL)
    _check(jobs.holdout_errors_by_series(spark, d).select("series_id", "test_rows", "naive_mae"), d,
           sql.HOLDOUT_NAIVE_SQL)
    _check(jobs.period_averages(spark, d).select("series_id", "period", "rows", "actual_mean"), d,
           sql.PERIOD_ACTUALS_SQL)


def test_forecast_day_rules(spark, d):
    fc = jobs.forecast_day(spark, d)
    future = jobs.future_inputs(spark, d)
    assert fc.count() == future.count() == 24 * future.select("series_id").distinct().count()
    inputs = [c for c in future.columns]
    assert fc.select(*inputs).exceptAll(future).count() == 0
    assert fc.where(F.col("predicted_price").isNull() | (F.col("predicted_price") < 0)
                    | (F.col("predicted_price") > 4500)).count() == 0
    stats = jobs.daily_forecast_stats(spark, d)
    assert stats.where((F.col("min_price") > F.col("mean_price")) | (F.col("mean_price") > F.col("max_price"))
                       | (F.col("hours") != 24)).count() == 0


def test_scored_table_and_curve(spark, d):
    scored = jobs.score_feature_table(spark, d)
    feats = spark.read.parquet(f"{jobs._model_home(spark, d)}/feature_table")
    assert scored.count() == feats.count() and scored.where(F.col("predicted_price").isNull()).count() == 0
    curve = jobs.holdout_loss_curve(spark, d).collect()
    kept = [r for r in curve if r.is_kept]
    assert len(kept) == 1 and kept[0].holdout_loss == min(r.holdout_loss for r in curve[: kept[0].round])
    rec = spark.read.json(f"{jobs._model_home(spark, d)}/record").first()
    assert rec.feature_count == 32 and rec.rows == rec.train_rows + rec.test_rows
