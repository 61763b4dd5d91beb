"""Price percentiles: exact counts against SQL, percentiles by their rank rule."""

import bisect

from gridcast import jobs
from gridcast.plans.features import MODEL_INPUTS
from gridcast.operators import sql
from gridcast.plans.inputs import Landings
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root


def test_counts_and_percentile_ranks(spark):
    d = f"{data_root()}/sf0.01"
    got = jobs.price_distribution_quantiles(spark, d)
    counts = got.select("series_id", "rows", "zero_hours", "cap_hours")
    assert_same_rows(rows_of_spark(counts), rows_of_duck(duck(d), sql.PRICE_DISTRIBUTION_COUNTS_SQL, counts.columns))
    prices = {}
    for r in Landings(spark, d).clean("dam_prices").where("price IS NOT NULL").collect():
        prices.setdefault(r.series_id, []).append(r.price)
    for r in got.collect():
        ps = sorted(prices[r.series_id])
        n = len(ps)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(ps, v), bisect.bisect_right(ps, v)
            assert lo < hi, "percentile is not one of the series' prices"
            # some rank of that value lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_model_inputs_list():
    assert len(MODEL_INPUTS) == 32 and MODEL_INPUTS[0] == "load_plan" and MODEL_INPUTS[-1] == "elec_gas_ratio"
    assert not {"price", "sfk_price", "pfk_price", "series_id", "ts"} & set(MODEL_INPUTS)
