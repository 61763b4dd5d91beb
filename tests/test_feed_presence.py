"""An absent optional feed leaves NULL columns; an absent required feed fails."""

import pytest

from gridcast.plans import market as mk
from gridcast.plans.inputs import Landings, MissingFeedError
from tests.conftest import data_root

ALL = ("dam_prices", "load_plans", "generation_plans", "balancing_prices", "realised_generation", "offer_volumes",
       "gas_days", "reserve_feeds", "weather_sites", "weather_payloads")


def _copy(spark, tmp_path, tables):
    for t in tables:
        spark.read.parquet(f"{data_root()}/sf0.001/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    return str(tmp_path)


def test_absent_optional_feeds_give_null_columns(spark, tmp_path):
    d = _copy(spark, tmp_path, ("dam_prices", "load_plans", "generation_plans", "balancing_prices"))
    market = mk.market_table(Landings(spark, d))
    full = mk.market_table(Landings(spark, f"{data_root()}/sf0.001"))
    assert market.count() == full.count()
    for c in ("gas_price", "temperature", "sfk_price", "price_independent_sales", "actual_total_gen"):
        assert market.where(market[c].isNotNull()).count() == 0
    assert market.where(market["smp"].isNotNull()).count() > 0


def test_absent_required_feed_fails(spark, tmp_path):
    d = _copy(spark, tmp_path, ("dam_prices", "generation_plans"))
    with pytest.raises(MissingFeedError, match="load_plans"):
        mk.market_table(Landings(spark, d))
