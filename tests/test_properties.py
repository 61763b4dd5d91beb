"""Property tests over generated inputs (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from gridcast.plans import features as ft

prices = st.one_of(st.none(), st.floats(min_value=-1000, max_value=10000, allow_nan=False))
shares = st.one_of(st.none(), st.floats(min_value=0, max_value=3, allow_nan=False))


def _market(spark, values):
    base = dt.datetime(2026, 1, 1)
    rows = [("s", base + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, price double")
    for c in ("smp", "sfk_price", "pfk_price", "gas_price", "actual_total_gen", "planned_total_gen", "load_plan",
              "price_independent_sales"):
        df = df.withColumn(c, F.lit(1.0))
    return df


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=239), st.floats(min_value=-500, max_value=5000, allow_nan=False))
def test_changing_a_price_keeps_features_of_that_row_and_next_23(spark, i, new_price):
    values = [float((k * 53) % 97) for k in range(240)]
    changed = list(values)
    changed[i] = new_price
    cols = list(ft.LAG_COLUMNS + ft.ROLLING_COLUMNS + ("elec_gas_ratio",))
    a = ft.with_features(_market(spark, values)).orderBy("ts").select(*cols).collect()
    b = ft.with_features(_market(spark, changed)).orderBy("ts").select(*cols).collect()
    for k in range(i, min(i + 24, 240)):
        assert a[k] == b[k]
