"""gridcast: hourly day-ahead power price analytics on Spark.

Every job is a plain DataFrame transform keyed by ``series_id`` (a market,
bidding zone or meter), so thousands of series are cleaned, aligned,
featurised, scored and reported in one distributed plan.
"""

__version__ = "0.1.0"
