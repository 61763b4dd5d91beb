"""Yearly feed files: reading, renaming, keeping the first row of an hour."""

import datetime as dt

import pytest
from gridcast.operators.quality import feed_revisions


def _write_csv(path, lines):
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def test_revised_values(spark):
    hour = dt.datetime(2025, 1, 1)
    rows = [("a", hour, 1, 0, 5.0), ("a", hour, 2, 0, None), ("a", hour, 2, 0, None), ("b", hour, 1, 0, 5.0), ("b", hour, 3, 0, 5.0),
            ("c", hour, 1, 0, float("nan")), ("c", hour, 2, 0, 1.0), ("c", hour, 3, 0, 7.0), ("d", hour, 1, 0, 4.0)]
    raw = spark.createDataFrame(rows, "series_id string, ts timestamp, run_id long, run_row int, price double")
    got = {r.series_id: (r.measure, r.kept_value, r.latest_value, r.landings) for r in feed_revisions(raw, "dam_prices").collect()}
    assert got == {"a": ("price", 5.0, None, 2), "c": ("price", None, 7.0, 3)}
