import math

from pyspark.sql import functions as F

from gridcast.llm.mixing import mix_sources, poisson_table, source_rates


def test_poisson_table(spark):
    for mean in (0.0, 0.3, 16.0):
        sums = spark.range(1).select(poisson_table(F.lit(mean))).first()[0]
        p, total = math.exp(-mean), math.exp(-mean)
        for k in range(1, 30):
            p *= mean / k
            total += p
            assert abs(sums[k] - total) < 1e-12


def test_copies_follow_the_rates(spark, documents):
    docs = documents([(i, f"text {i}", "ab"[i % 2]) for i in range(4000)] + [(9, None, None)], extra=("rate", "_parts"))
    rates = spark.createDataFrame([("a", 0.5), ("b", 40.0)], "source string, rate double")
    mixed = mix_sources(docs, rates)
    assert mixed.columns == docs.columns
    per_doc = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    a = [per_doc.get(i, 0) for i in range(0, 4000, 2)]
    b = [per_doc.get(i, 0) for i in range(1, 4000, 2)]
    assert abs(sum(a) / 2000 - 0.5) < 0.08 and abs(sum(x == 0 for x in a) / 2000 - math.exp(-0.5)) < 0.05
    assert abs(sum(b) / 2000 - 40) < 0.8 and abs(sum((x - 40) ** 2 for x in b) / 2000 - 40) < 6
    again = {r.doc_id: r["count"] for r in mix_sources(docs, rates).groupBy("doc_id").count().collect()}
    assert again == per_doc


def test_rates_reach_the_target_weights(spark, documents):
    docs = documents([(i, "x" * 10, "big" if i < 90 else "small") for i in range(100)] + [(200, None, None), (201, "", "big")])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    rates = {r.source: r.rate for r in source_rates(docs, weights=weights).collect()}
    assert rates[None] == 0 and abs(rates["small"] * 100 - rates["big"] * 901) < 1e-6
    tempered = {r.source: r.rate for r in source_rates(docs).collect()}
    assert tempered["big"] < 1 < tempered["small"]


def test_empty_table(documents):
    docs = documents([])
    assert mix_sources(docs, source_rates(docs)).count() == 0
