import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or (doc_id, text[, source]) rows."""

    def build(rows, extra=()):
        full = []
        for k, r in enumerate(rows):
            r = (k, r) if r is None or isinstance(r, str) else r
            full.append((r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or ""), *[1 for _ in extra]))
        schema = T.StructType(DOCUMENT.fields + [T.StructField(c, T.IntegerType()) for c in extra])
        return spark.createDataFrame(full, schema)

    return build
