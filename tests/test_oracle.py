"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from gridcast import jobs
from gridcast.oracle import ORACLE_SQL
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    want = rows_of_duck(duck(data_dir), ORACLE_SQL[name], got.columns)
    assert_same_rows(rows_of_spark(got), want)
