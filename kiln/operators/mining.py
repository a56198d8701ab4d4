"""Market-basket mining: itemset counts and single-consequent rules.

Counting is level-wise (Apriori): a set can only be frequent if all its parts
are, so pairs are formed from frequent items and triples from frequent pairs that
share their first item. Each candidate is a row of its own, and one grouped count
per level with map-side partial aggregation counts them: neither a large basket
nor a popular item gathers its sets in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets_from_lines(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) pairs: an item repeated in a basket counts once."""
    return lines.select(basket, item).filter(F.col(item).isNotNull()).distinct()


def default_min_count(n_baskets: int, min_support: float = 0.0001, floor: int = 2) -> int:
    return max(floor, math.ceil(min_support * n_baskets))


def _pairs_within(lists: DataFrame, key: str) -> DataFrame:
    """Every two members x < y of the sorted array ``items``, one row for each pair, beside ``key``."""
    firsts = lists.select(key, "items", F.posexplode("items").alias("at", "x"))
    return firsts.select(key, "x", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("y"))


def _frequent_sets(candidates: DataFrame, members: list[str], min_count: int) -> DataFrame:
    counts = candidates.groupBy(*members).agg(F.count(F.lit(1)).alias("n_baskets"))
    return counts.filter(F.col("n_baskets") >= min_count).select(
        F.array(*members).alias("items"), F.lit(len(members)).alias("size"), "n_baskets")


def itemset_counts(pairs: DataFrame, basket: str, item: str, min_count: int,
                   max_size: int = 3) -> DataFrame:
    """Item sets of 1..max_size items held by at least ``min_count`` baskets.

    Columns: items (sorted array), size, n_baskets.
    """
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be between 1 and 3")
    item_counts = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("n_baskets"))
    frequent = item_counts.filter(F.col("n_baskets") >= min_count)
    singles = frequent.select(F.array(F.col(item)).alias("items"), F.lit(1).alias("size"),
                              "n_baskets")
    if max_size == 1:
        return singles
    kept = pairs.join(frequent.select(item), item, "left_semi")
    twos = _pairs_within(kept.groupBy(basket).agg(F.sort_array(F.collect_list(item)).alias("items")), basket)
    pair_counts = _frequent_sets(twos, ["x", "y"], min_count)
    if max_size == 2:
        return singles.unionByName(pair_counts)
    frequent_pairs = pair_counts.select(F.get("items", F.lit(0)).alias("x"), F.get("items", F.lit(1)).alias("y"))
    extensions = (twos.join(frequent_pairs, ["x", "y"], "left_semi")
                  .groupBy(basket, F.col("x").alias("first")).agg(F.sort_array(F.collect_list("y")).alias("items")))
    triples = _frequent_sets(_pairs_within(extensions, "first"), ["first", "x", "y"], min_count)
    return singles.unionByName(pair_counts).unionByName(triples)


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Rules S minus c -> c for every itemset S of two or more items.

    Confidence is n_baskets(S) / n_baskets(S minus c). The antecedent is itself
    frequent (support only shrinks as sets grow), so it is found among the
    itemsets by an equi-join on the sorted item array.
    """
    multi = itemsets.filter(F.col("size") >= 2)
    rules = multi.select(F.explode("items").alias("consequent"), "items", "n_baskets")
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    support = itemsets.select(F.col("items").alias("antecedent"), F.col("n_baskets").alias("_n_ant"))
    return (rules.join(support, "antecedent")
            .select("antecedent", "consequent", "n_baskets",
                    (F.col("n_baskets") / F.col("_n_ant")).alias("confidence")))


def recommendations(history: DataFrame, rules: DataFrame, user: str, item: str, n: int = 10) -> DataFrame:
    """The ``n`` items each user is most likely to add, by the rules whose antecedent lies in the user's history.

    ``history`` has distinct (user, item) pairs; antecedents have one or two items.
    An item's score is the highest confidence of a rule that suggests it. A rule is
    looked up by the item of its antecedent that fewer users have, so an item that
    everybody has brings few rules to every user.
    """
    users_of = history.groupBy(item).agg(F.count(F.lit(1)).alias("users"))
    ranked = rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias(item))
    ranked = ranked.join(users_of, item).groupBy("antecedent", "consequent").agg(
        F.max("confidence").alias("confidence"), F.min_by(item, F.struct("users", item)).alias(item))
    other = F.get(F.array_remove("antecedent", F.col(item)), F.lit(0))
    hits = history.join(ranked.select(item, other.alias("other"), "consequent", "confidence"), item)
    owned = history.select(user, F.col(item).alias("other"), F.lit(True).alias("owns_other"))
    fitting = hits.join(owned, [user, "other"], "left").filter(F.col("other").isNull() | F.col("owns_other"))
    scores = fitting.groupBy(user, F.col("consequent").alias(item)).agg(F.max("confidence").alias("score"))
    new = scores.join(history, [user, item], "left_anti")
    order = Window.partitionBy(user).orderBy(F.col("score").desc(), item)
    return (new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select(user, "rank", item, "score"))
