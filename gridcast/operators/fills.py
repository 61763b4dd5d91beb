"""Gap filling within a series, in time order.

Frames count rows. A series' window holds one row per hour of its span
(after landing dedup), so its size is bounded by time, not by data volume.
Backward filling uses an unbounded whole-partition frame (evaluated once per
partition) or a descending sort, never the quadratic
current-to-unbounded-following frame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import KEY, TS


def _w(partition: Iterable[str], order: str):
    return Window.partitionBy(*partition).orderBy(order)


def forward_fill(df: DataFrame, cols: Iterable[str], partition: Iterable[str] = (KEY,), order: str = TS) -> DataFrame:
    """Each NULL takes the last non-NULL value at or before its row, without limit."""
    run = _w(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, True).over(run) for c in cols})


def fill_forward_backward(
    df: DataFrame, cols: Iterable[str], partition: Iterable[str] = (KEY,), order: str = TS
) -> DataFrame:
    """Forward fill, then leading NULLs take the first non-NULL value after them.

    After a forward fill only leading NULLs remain, and their backward fill
    is the partition's first non-NULL value: one sort serves both frames."""
    w = _w(partition, order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({c: F.coalesce(F.last(c, True).over(run), F.first(c, True).over(whole)) for c in cols})


def interpolate_linear(
    df: DataFrame, cols: Iterable[str], partition: Iterable[str] = (KEY,), order: str = TS
) -> DataFrame:
    """Interior NULLs lie on the straight line between neighbouring known
    values by row position; trailing NULLs repeat the last known value;
    leading NULLs stay NULL; known values never change."""
    cols = list(cols)
    w = _w(partition, order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy(*partition).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = df.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.col("_pos"))
        out = out.withColumns(
            {
                f"_pp_{c}": F.last(known, True).over(run),
                f"_pv_{c}": F.last(c, True).over(run),
                f"_np_{c}": F.last(known, True).over(back),
                f"_nv_{c}": F.last(c, True).over(back),
            }
        )
    filled = {}
    for c in cols:
        pp, pv, np_, nv = (F.col(f"_{k}_{c}") for k in ("pp", "pv", "np", "nv"))
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pp.isNull(), F.lit(None).cast("double"))
            .when(np_.isNull(), pv)
            .otherwise(pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp))
        )
    out = out.withColumns(filled)
    return out.drop("_pos", *[f"_{k}_{c}" for c in cols for k in ("pp", "pv", "np", "nv")])
