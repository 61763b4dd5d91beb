"""Issued forecasts and training records; all rows are made up for the tests."""

import datetime as dt
import itertools
import json
import os
import random

from gridcast import jobs
from tests.conftest import data_root


def test_inputs_without_optional_feeds(spark, tmp_path):
    for name in ("dam_prices", "load_plans", "generation_plans"):
        os.symlink(f"{data_root()}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = jobs.future_inputs(spark, str(tmp_path)).collect()
    assert rows and all("offers" in r.imputed and r.is_estimated and r.temperature is not None for r in rows)
