"""Plan shape: native expressions only, and every window partitioned."""

import re

import pytest

from gridcast import jobs
from tests.conftest import data_root

JOBS = [
    "market_table", "naive_forecast_accuracy", "snap_rule_counts", "interpolate_linear", "monthly_mean",
    "hour_of_day_profile", "price_distribution_quantiles", "scenario_projection_grid", "future_inputs",
    "data_coverage", "feed_gaps", "weather_site_mean", "merge_reserve_feeds", "forecast_weather",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native_and_partitioned(spark, name, capsys):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert not any(p in plan for p in PYTHON_NODES)
    # A Window node prints its partition spec second; an empty one would gather all rows in one task.
    assert not re.search(r"\bWindow \[.*\], \[\], \[", plan)
