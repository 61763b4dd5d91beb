"""Rule-based quality filtering with a verdict on whole hosts.

Every document is measured and checked against fixed rules. The share of
documents that fail is then taken per host, pulled towards the corpus mean
by a beta prior fitted to all hosts (a host with three documents says little
about itself), and a host whose shrunken share is too high loses all its
documents. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import SPACES, let, read_documents, stored

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda z: F.filter(
            z, lambda x, k: (F.get(z, k - 1)["h"] == x["h"]) | (F.get(z, k + 1)["h"] == x["h"])))
        start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(F.transform(twins, lambda x: x["i"])), start,
            lambda acc, i: F.struct((acc["total"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("total"), i.alias("last")),
            lambda acc: acc["total"])

    def of(w: Column) -> Column:
        word_hashes = F.transform(w, lambda x: F.xxhash64(x))
        windows = let(word_hashes, lambda h: F.transform(
            F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
        return F.when(F.size(w) > WINDOW, let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))).otherwise(F.lit(0).cast("long"))

    return let(words, of)


def measures(text: Column) -> list[Column]:
    """The five measures of a text; a NULL text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return [
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ]


def host_rates(checked: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure share under a beta prior.

    The prior's mean is the overall share; its weight comes from how much the
    hosts' shares differ beyond what chance alone explains. If they don't
    differ, the prior outweighs every host."""
    hosts = checked.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    f, n = F.col("n_failed"), F.col("n_docs")
    p = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"),
                  F.sum(f * f / n).alias("ff"), F.sum(n * n.cast("double")).alias("nn")).first()
    if not p["n"]:
        return hosts.withColumn("failure_rate", F.lit(None).cast("double"))
    mean = p["f"] / p["n"]
    spread = p["ff"] - p["f"] ** 2 / p["n"] - (p["hosts"] - 1) * mean * (1 - mean)
    scale = p["n"] - p["nn"] / p["n"]
    between = spread / scale if scale > 0 else 0.0
    weight = max(1.0, mean * (1 - mean) / between - 1) if between > 0 else float(p["n"])
    return hosts.withColumn("failure_rate", (f + mean * weight) / (n + weight))


def filter_by_rules(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                    max_host_failure: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the measures, ``base_failed`` (too few words
    or too many in repeated windows), ``kept`` and the host's ``failure_rate``.

    An empty or NULL text has no words and fails. A NULL host gets no verdict, so
    its documents stand on their own. Repeated rows each count and each return."""
    checked = docs.select("doc_id", F.col(host).alias("host"), *measures(F.col("text"))).withColumn(
        "failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    checked = stored(checked, "rule_measures")
    rates = host_rates(checked).select("host", "failure_rate")
    rejected = F.coalesce(F.col("failure_rate") > max_host_failure, F.lit(False))
    return checked.join(rates, "host", "left").select(
        "doc_id", *MEASURES, F.col("failed").alias("base_failed"),
        (~F.col("failed") & ~rejected).alias("kept"), "failure_rate")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of every document."""
    return filter_by_rules(read_documents(spark, data_dir))
