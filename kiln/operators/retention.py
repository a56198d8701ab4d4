"""Cohort retention: who comes back in the weeks after a first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_retention(activity: DataFrame, member: str, at: str) -> DataFrame:
    """Per cohort of members first active in one week, how many are active in each week from then to the last.

    Weeks are named by their Monday, in UTC. Rows are reduced to one per member and
    week before the shuffle. What follows has at most one row per pair of weeks, so the
    weeks without anyone are filled in within one map per cohort.
    """
    active = activity.select(member, F.to_date(F.date_trunc("week", at)).alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy(member)))
    counts = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyers"))
    counts = counts.withColumn("last_week", F.max("week").over(Window.partitionBy()))
    by_week = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "buyers"))).alias("found"), F.max("last_week").alias("last_week"))
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    filled = by_week.select("cohort_week", F.explode(weeks).alias("week"), "found").select(
        "cohort_week", "week", F.element_at("found", F.col("cohort_week")).alias("cohort_size"),
        F.coalesce(F.try_element_at("found", F.col("week")), F.lit(0)).alias("buyers"))
    return filled.withColumn("retention", F.col("buyers") / F.col("cohort_size"))
