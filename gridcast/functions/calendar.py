"""Calendar features of an hour, taken in UTC like the model expects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.config import holiday_dates


def is_holiday(ts: Column, dates=None) -> Column:
    """1 when the UTC date of ``ts`` is a public holiday, else 0 (an InSet test)."""
    days = [F.lit(d) for d in (dates if dates is not None else holiday_dates())]
    return F.when(F.to_date(ts).isin(*days), 1).otherwise(0).cast("int")


def calendar_columns(ts: Column, dates=None) -> dict[str, Column]:
    dow = F.weekday(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "is_holiday": is_holiday(ts, dates),
    }
