"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its
share of the corpus. Every document then draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the document. The draw needs no state and no
coordination, and a rerun or a lost executor repeats it exactly. The copies
are finally shuffled over the whole data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import let, read_documents, stored

#: A Poisson mean above this is split into equal parts, drawn apart and summed.
PART = 16.0
#: Counts tabulated for one part; the chance to exceed them is below 1e-30.
TABLE = 96
#: Up to so many sources, their tables (under 1 kB each) are sent to the documents rather than joined by a shuffle.
FEW_SOURCES = 10_000


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + 0.5) * F.lit(2.0 ** -52)


def source_rates(docs: DataFrame, temperature: float = 0.7, weights: DataFrame | None = None,
                 total: float = 1.0) -> DataFrame:
    """Mean copies per document of each source, such that the mix is ``total``
    times the corpus in characters.

    Target shares are the given ``weights`` (source, weight; sources without one
    get none), or else the sources' sizes raised to ``temperature``, which lifts
    small sources without letting them dominate. Documents without a source form
    a source of their own."""
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        shares = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"))
    sums = shares.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not sums["weight"]:
        return shares.select("source", F.lit(0.0).alias("rate"))
    return shares.select("source", (F.col("weight") * (total * sums["size"] / sums["weight"]) / F.col("size")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson mean up to ``PART``."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE)), start,
        lambda acc, k: let(acc["p"] * mean / k, lambda p: F.struct(
            p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))),
        lambda acc: acc["sums"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: rows of ``docs``, each as often as its draw says, in random order.

    Takes any columns and returns the same ones. Identical rows draw alike; NULL
    texts and ids are drawn like others. A source missing from ``rates`` (source,
    rate) gets no copies."""
    rates = stored(rates, "source_rates")
    parts = F.greatest(F.ceil(F.col("rate") / PART).cast("int"), F.lit(1))
    tables = rates.select(F.col("source").alias("_source"), parts.alias("_parts"), "rate").select(
        "_source", "_parts", poisson_table(F.col("rate") / F.col("_parts")).alias("_table"))
    if rates.count() <= FEW_SOURCES:
        tables = F.broadcast(tables)
    rows = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_of"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    drawn = rows.join(tables, F.col("_of").eqNullSafe(F.col("_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, part: n + let(uniform(F.col("_key"), part), lambda u: F.size(F.filter("_table", lambda c: c < u))))
    return (
        drawn.select("_row", "_key", copies.alias("_copies")).where("_copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"), "_key")
        .select("_row", F.xxhash64("_key", "_copy", F.lit("order")).alias("_order"))
        .repartition("_order").sortWithinPartitions("_order").select("_row.*")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to tempered source weights, one corpus size in all."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, source_rates(docs))
