"""Adaptive execution must be able to split a busy key."""

from pyspark.sql import functions as F

from kiln.operators.joins import anti_join

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB",
}


def test_rows_without_a_key_are_split_in_an_anti_join(spark):
    """Two thirds of the rows have no key and no partner; every one of them stays."""
    left = spark.range(0, 300_000, 1, 12).select(
        "id", F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("k"), F.sha2(F.col("id").cast("string"), 256))
    right = spark.range(0, 300_000, 2, 4).select(F.col("id").cast("string").alias("k"))
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    try:
        for key, value in SMALL_PARTITIONS.items():
            spark.conf.set(key, value)
        found = anti_join(left, right.unionByName(right), "k")
        assert len(found.collect()) == 200_000 + 50_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
