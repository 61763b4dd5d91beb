"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) of every node in
    ``links`` (a, b), two columns of one type.

    Every round joins each node to its smallest neighbour and keeps the links
    between what was joined; chains shrink by at least half."""
    left = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")), "steps")
        # the smallest neighbour may itself have moved on
        onward = step.select(F.col("from").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(onward, "to").select("from", F.col("next").alias("to")), "steps")
        if roots is None:
            roots = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            moved = roots.join(step, F.col("root") == F.col("from"), "left")
            roots = stored(moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        ends = (step.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        for end in ends:
            left = left.join(end, end.columns[0])
        left = left.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct()
        left = stored(left, "links")
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
