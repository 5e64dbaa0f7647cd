"""The session and small tables that the tests of the text operators share."""

from __future__ import annotations

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])


def documents(spark, texts, lang="en", source="web"):
    """A documents table from a list of texts, numbered from 0, or from a dictionary by doc_id."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in items], DOCUMENTS)


