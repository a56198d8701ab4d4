"""Language references of the quality rules."""

import pytest
from pyspark.sql import functions as F

from kiln.llm.quality import language_references


def test_references_come_from_all_documents(spark):
    """Of 9,000 made-up texts with ever fewer letters, the reference has the letters of the middle one."""
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(
        F.repeat(F.lit("ab "), F.lit(50)), F.repeat(F.lit("9"), F.col("id").cast("int"))).alias("text"))
    [(lang, classes, _)] = language_references(docs)
    assert lang == "en"
    assert classes[0] == pytest.approx(100 / (150 + 4500), rel=0.004)
