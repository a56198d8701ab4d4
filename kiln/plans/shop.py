"""Shop purchase jobs: joins with user homes, set operations and grouped reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import percent_text
from kiln.operators.joins import anti_join, cogroup, cross_product, distinct_set, left_join_default
from kiln.operators.mining import association_rules as mining_rules
from kiln.operators.mining import baskets_from_lines, default_min_count
from kiln.operators.mining import itemset_counts as mining_itemsets
from kiln.operators.mining import recommendations
from kiln.operators.ranking import top_n, top_n_distinct_totals, top_n_totals, with_global_position
from kiln.operators.relational import (keyed_sample, map_batches, partition_and_sort, resize_partitions,
                                       with_partition_index)
from kiln.operators.retention import weekly_retention
from kiln.operators.similarity import jaccard_pairs
from kiln.tables import purchase_lines, read_table, user_homes

UNKNOWN = "UNKNOWN"


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the distinct home locations of its buyers.

    A buyer with no home row (or a null user or null location) counts as the
    location UNKNOWN. Only distinct (product, user) pairs matter for a set of
    locations, so they are reduced before the join: a hot user ships one row
    per product it bought instead of one per line.
    """
    buyers = read_table(spark, data_dir, "purchases").select("product_id", "user_id").distinct()
    homes = user_homes(spark, data_dir)
    located = left_join_default(buyers, homes, "user_id", {"location_id": UNKNOWN})
    return (distinct_set(located, ["product_id"], "location_id", "locations", "n_locations")
            .select("product_id", "locations", F.col("n_locations").cast("int")))


PRODUCT_REACH_SQL = """
SELECT p.product_id,
       list(DISTINCT coalesce(h.location_id, 'UNKNOWN') ORDER BY coalesce(h.location_id, 'UNKNOWN')) AS locations,
       CAST(count(DISTINCT coalesce(h.location_id, 'UNKNOWN')) AS INTEGER) AS n_locations
FROM purchases p
LEFT JOIN (SELECT DISTINCT user_id, location_id FROM user_homes) h ON p.user_id = h.user_id
GROUP BY p.product_id
"""


def purchase_home_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of purchase lines to user homes; unknown buyers get 'UNKNOWN'.

    A matched home keeps its location as stored, null included, so the
    default applies only to lines without a match.
    """
    lines = purchase_lines(spark, data_dir, "product_id", "user_id")
    homes = user_homes(spark, data_dir).withColumn("_matched", F.lit(True))
    joined = lines.join(homes, "user_id", "left")
    location = F.when(F.col("_matched").isNull(), F.lit(UNKNOWN)).otherwise(F.col("location_id"))
    return joined.select("transaction_id", "line_no", "product_id", "user_id",
                         location.alias("location_id"))


PURCHASE_HOME_JOIN_SQL = """
SELECT p.transaction_id, p.line_no, p.product_id, p.user_id,
       CASE WHEN h.user_id IS NULL THEN 'UNKNOWN' ELSE h.location_id END AS location_id
FROM (SELECT DISTINCT * FROM purchases) p
LEFT JOIN (SELECT DISTINCT user_id, location_id FROM user_homes) h ON p.user_id = h.user_id
"""


def purchase_home_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of purchase lines with user homes (null users match nothing)."""
    lines = purchase_lines(spark, data_dir, "product_id", "user_id", "amount")
    return (lines.join(user_homes(spark, data_dir), "user_id", "inner")
            .select("transaction_id", "line_no", "product_id", "user_id", "amount", "location_id"))


PURCHASE_HOME_INNER_JOIN_SQL = """
SELECT p.transaction_id, p.line_no, p.product_id, p.user_id, p.amount, h.location_id
FROM (SELECT DISTINCT * FROM purchases) p
JOIN (SELECT DISTINCT user_id, location_id FROM user_homes) h ON p.user_id = h.user_id
"""


def purchases_without_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines whose buyer is null or has no home row: a left anti join."""
    lines = purchase_lines(spark, data_dir)
    return anti_join(lines, read_table(spark, data_dir, "user_homes"), "user_id").select(
        "transaction_id", "line_no", "product_id", "user_id", "quantity", "amount", "purchase_ts")


PURCHASES_WITHOUT_HOME_SQL = """
SELECT DISTINCT transaction_id, line_no, product_id, user_id, quantity, amount, purchase_ts
FROM purchases p
WHERE p.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_homes h WHERE h.user_id = p.user_id)
"""


def user_activity_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: home locations, bought lines and returned lines, as sorted lists."""
    lines = purchase_lines(spark, data_dir, "user_id", "quantity").filter(F.col("user_id").isNotNull())
    homes = user_homes(spark, data_dir).filter(F.col("user_id").isNotNull())
    grouped = cogroup({
        "homes": homes.select("user_id", F.col("location_id").alias("v")),
        "bought": lines.filter(F.col("quantity") > 0).select("user_id", F.col("transaction_id").alias("v")),
        "returned": lines.filter(F.col("quantity") < 0).select("user_id", F.col("transaction_id").alias("v")),
    }, "user_id", "v")
    return grouped.select("user_id", "homes", "bought", "returned")


USER_ACTIVITY_COGROUP_SQL = """
WITH homes AS (SELECT DISTINCT user_id, location_id FROM user_homes WHERE user_id IS NOT NULL),
lines AS (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL),
users AS (SELECT user_id FROM homes UNION SELECT user_id FROM lines
          WHERE quantity > 0 OR quantity < 0)
SELECT u.user_id,
  coalesce((SELECT list(location_id ORDER BY location_id) FROM homes h
            WHERE h.user_id = u.user_id AND location_id IS NOT NULL), []) AS homes,
  coalesce((SELECT list(transaction_id ORDER BY transaction_id) FROM lines l
            WHERE l.user_id = u.user_id AND quantity > 0), []) AS bought,
  coalesce((SELECT list(transaction_id ORDER BY transaction_id) FROM lines l
            WHERE l.user_id = u.user_id AND quantity < 0), []) AS returned
FROM users u
"""


def location_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (location, product) pair with the number of lines bought by residents.

    The result is a full cross product by definition, so its size is
    locations x products. Counts are computed by an equi-join and a grouped
    count first; the grid is then formed by replicating the (small) location
    list to every product partition, and the counts are joined onto it.
    """
    lines = purchase_lines(spark, data_dir, "product_id", "user_id")
    homes = user_homes(spark, data_dir).filter(F.col("location_id").isNotNull())
    counts = (lines.join(homes, "user_id")
              .groupBy("location_id", "product_id").agg(F.count(F.lit(1)).alias("n_lines")))
    locations = homes.select("location_id").distinct()
    products = read_table(spark, data_dir, "purchases").select("product_id").distinct()
    grid = cross_product(locations, products)
    return (grid.join(counts, ["location_id", "product_id"], "left")
            .select("location_id", "product_id",
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))


LOCATION_PRODUCT_GRID_SQL = """
WITH lines AS (SELECT DISTINCT transaction_id, line_no, product_id, user_id FROM purchases),
homes AS (SELECT DISTINCT user_id, location_id FROM user_homes WHERE location_id IS NOT NULL),
locs AS (SELECT DISTINCT location_id FROM homes),
prods AS (SELECT DISTINCT product_id FROM purchases),
counts AS (SELECT h.location_id, l.product_id, count(*) AS n FROM lines l JOIN homes h ON l.user_id = h.user_id
           GROUP BY 1, 2)
SELECT locs.location_id, prods.product_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_lines
FROM locs CROSS JOIN prods
LEFT JOIN counts c ON c.location_id = locs.location_id AND c.product_id = prods.product_id
"""


def user_id_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the user ids of purchases and user homes, tagged by source."""
    a = read_table(spark, data_dir, "purchases").select("user_id", F.lit("purchases").alias("source"))
    b = read_table(spark, data_dir, "user_homes").select("user_id", F.lit("user_homes").alias("source"))
    return a.unionByName(b)


USER_ID_UNION_SQL = """
SELECT user_id, 'purchases' AS source FROM purchases
UNION ALL SELECT user_id, 'user_homes' AS source FROM user_homes
"""


def common_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set intersection of non-null user ids of purchases and user homes."""
    a = read_table(spark, data_dir, "purchases").select("user_id").filter(F.col("user_id").isNotNull())
    b = read_table(spark, data_dir, "user_homes").select("user_id").filter(F.col("user_id").isNotNull())
    return a.intersect(b)


COMMON_USER_IDS_SQL = """
SELECT user_id FROM purchases WHERE user_id IS NOT NULL
INTERSECT SELECT user_id FROM user_homes WHERE user_id IS NOT NULL
"""


def distinct_user_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User homes with repeated rows removed (nulls compare equal)."""
    return read_table(spark, data_dir, "user_homes").select("user_id", "location_id").distinct()


DISTINCT_USER_HOMES_SQL = "SELECT DISTINCT user_id, location_id FROM user_homes"


def similar_buyers(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                   min_shared: int = 2) -> DataFrame:
    """User pairs with at least two common products and Jaccard similarity >= 0.5."""
    lines = read_table(spark, data_dir, "purchases").filter(F.col("user_id").isNotNull())
    pairs = jaccard_pairs(lines, "user_id", "product_id", threshold, min_shared)
    return pairs.select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"),
                        F.col("shared").cast("bigint"), "jaccard")


SIMILAR_BUYERS_SQL = """
WITH s AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE user_id IS NOT NULL),
sz AS (SELECT user_id, count(*) AS n FROM s GROUP BY 1),
ov AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
       FROM s a JOIN s b ON a.product_id = b.product_id AND a.user_id < b.user_id GROUP BY 1, 2)
SELECT user_a, user_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM ov JOIN sz sa ON sa.user_id = user_a JOIN sz sb ON sb.user_id = user_b
WHERE shared >= 2 AND shared / (sa.n + sb.n - shared) >= 0.5
"""


def top_lines_by_amount(spark: SparkSession, data_dir: str, n: int = 10,
                        direction: str = "top") -> DataFrame:
    """The n purchase lines with the largest (or smallest) amounts, ranked."""
    lines = purchase_lines(spark, data_dir, "product_id", "amount")
    return top_n(lines, "amount", ["transaction_id", "line_no"], n, direction).select(
        "rank", "transaction_id", "line_no", "product_id", "amount")


TOP_LINES_BY_AMOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transaction_id, line_no) AS INTEGER) AS rank,
       transaction_id, line_no, product_id, amount
FROM (SELECT DISTINCT transaction_id, line_no, product_id, amount FROM purchases)
ORDER BY amount DESC, transaction_id, line_no LIMIT 10
"""


def top_distinct_product_totals(spark: SparkSession, data_dir: str, n: int = 10,
                                direction: str = "top") -> DataFrame:
    """The n best distinct per-product amount totals, each with the greatest product."""
    lines = purchase_lines(spark, data_dir, "product_id", "amount")
    return top_n_distinct_totals(lines, "product_id", "amount", n, direction).select(
        "rank", F.col("total").cast("bigint"), "product_id")


TOP_DISTINCT_PRODUCT_TOTALS_SQL = """
WITH t AS (SELECT product_id, sum(amount) AS total
           FROM (SELECT DISTINCT transaction_id, line_no, product_id, amount FROM purchases) GROUP BY 1),
d AS (SELECT total, max(product_id) AS product_id FROM t GROUP BY total)
SELECT CAST(row_number() OVER (ORDER BY total DESC) AS INTEGER) AS rank, CAST(total AS BIGINT) AS total,
       product_id
FROM d ORDER BY total DESC LIMIT 10
"""


def top_product_totals(spark: SparkSession, data_dir: str, n: int = 10,
                       direction: str = "top") -> DataFrame:
    """The n products with the largest amount totals; tied products take separate ranks."""
    lines = purchase_lines(spark, data_dir, "product_id", "amount")
    return top_n_totals(lines, "product_id", "amount", n, direction).select(
        "rank", "product_id", F.col("total").cast("bigint"))


TOP_PRODUCT_TOTALS_SQL = """
WITH t AS (SELECT product_id, sum(amount) AS total
           FROM (SELECT DISTINCT transaction_id, line_no, product_id, amount FROM purchases) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_id) AS INTEGER) AS rank, product_id,
       CAST(total AS BIGINT) AS total
FROM t ORDER BY total DESC, product_id LIMIT 10
"""


def monthly_amounts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary sort: per user and UTC month, every line amount in ascending order.

    The result holds a whole group in one value by definition;
    ``partition_and_sort`` is the form that keeps groups out of single rows.
    """
    lines = purchase_lines(spark, data_dir, "user_id", "amount", "purchase_ts").filter(F.col("user_id").isNotNull())
    return (lines.groupBy("user_id", F.date_format("purchase_ts", "yyyy-MM").alias("month"))
            .agg(F.sort_array(F.collect_list("amount")).alias("amounts")))


MONTHLY_AMOUNTS_SORTED_SQL = """
SELECT user_id, strftime(timezone('UTC', purchase_ts), '%Y-%m') AS month, list(amount ORDER BY amount) AS amounts
FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def ranked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with its 1-based place by amount desc, transaction, line."""
    lines = purchase_lines(spark, data_dir, "amount")
    order = [F.col("amount").desc(), F.col("transaction_id").asc(), F.col("line_no").asc()]
    return with_global_position(lines, order).select("transaction_id", "line_no", "amount", "position")


RANKED_LINES_SQL = """
SELECT transaction_id, line_no, amount,
       row_number() OVER (ORDER BY amount DESC, transaction_id, line_no) AS position
FROM (SELECT DISTINCT transaction_id, line_no, amount FROM purchases)
"""


def partition_and_sort_lines(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Route each line to partition pmod(hash(user_id), n) and sort each partition.

    Within a partition rows are ordered by user, month and amount, which is a
    secondary sort that never gathers a group into a single row.
    """
    lines = purchase_lines(spark, data_dir)
    target = F.pmod(F.hash("user_id"), F.lit(n))
    sorted_ = partition_and_sort(lines.withColumn("target_partition", target), n,
                                 F.col("target_partition"),
                                 [F.col("user_id"), F.date_format("purchase_ts", "yyyy-MM"),
                                  F.col("amount"), F.col("transaction_id"), F.col("line_no")])
    return with_partition_index(sorted_)


def sample_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Repeatable Bernoulli sample of purchase lines, keyed by (transaction, line)."""
    lines = purchase_lines(spark, data_dir, "product_id", "user_id", "amount")
    return keyed_sample(lines, fraction, seed, ["transaction_id", "line_no"])


def resize_purchase_partitions(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The purchases table spread over ``n`` partitions, every row kept."""
    return resize_partitions(read_table(spark, data_dir, "purchases"), n)


RESIZE_PARTITIONS_SQL = "SELECT * FROM purchases"


def purchases_with_partition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows tagged with the number of the partition that holds them."""
    return with_partition_index(read_table(spark, data_dir, "purchases"))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: summed quantity (nulls skipped), summed amount and line count."""
    lines = purchase_lines(spark, data_dir, "product_id", "quantity", "amount")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.count(F.lit(1)).alias("n_lines"))


PRODUCT_TOTALS_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS n_lines
FROM (SELECT DISTINCT * FROM purchases) GROUP BY product_id
"""


def line_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase lines per user; null users form one group."""
    return purchase_lines(spark, data_dir, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))


LINE_COUNTS_BY_USER_SQL = """
SELECT user_id, count(*) AS n_lines FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id
"""


def amounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line amount grouped under its UTC purchase day, repeats kept, ascending."""
    lines = purchase_lines(spark, data_dir, "amount", "purchase_ts")
    return (lines.groupBy(F.to_date("purchase_ts").alias("day"))
            .agg(F.sort_array(F.collect_list("amount")).alias("amounts")))


AMOUNTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', purchase_ts) AS DATE) AS day, list(amount ORDER BY amount) AS amounts
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1
"""


def user_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted set of distinct products bought and its size."""
    lines = read_table(spark, data_dir, "purchases").filter(F.col("user_id").isNotNull())
    return (distinct_set(lines, ["user_id"], "product_id", "products", "n_products")
            .select("user_id", "products", F.col("n_products").cast("int")))


USER_DISTINCT_PRODUCTS_SQL = """
SELECT user_id, list(DISTINCT product_id ORDER BY product_id) AS products,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_products
FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
"""


def product_daily_peak_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the day's largest line quantity floored at zero, summed over days.

    The day is an explicit bucket column, so the result does not depend on how
    rows happen to be partitioned.
    """
    lines = purchase_lines(spark, data_dir, "product_id", "quantity", "purchase_ts")
    daily = (lines.groupBy("product_id", F.to_date("purchase_ts").alias("day"))
             .agg(F.greatest(F.coalesce(F.max("quantity"), F.lit(0)), F.lit(0)).alias("peak")))
    return daily.groupBy("product_id").agg(F.sum("peak").cast("bigint").alias("peak_sum"))


PRODUCT_DAILY_PEAK_SUM_SQL = """
SELECT product_id, CAST(sum(peak) AS BIGINT) AS peak_sum FROM (
  SELECT product_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS day, greatest(coalesce(max(quantity), 0), 0) AS peak
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1, 2) GROUP BY 1
"""


def product_return_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sold and returned quantity and the return share as '1,234.50%'."""
    lines = purchase_lines(spark, data_dir, "product_id", "quantity")
    totals = lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned"))
    return totals.withColumn("return_pct", percent_text(F.col("returned"), F.col("sold")))


PRODUCT_RETURN_PERCENT_SQL = """
WITH t AS (
  SELECT product_id,
         CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS sold,
         CAST(coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT) AS returned
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
q AS (SELECT *, CAST(returned AS HUGEINT) * 10000 // sold AS q0,
             CAST(returned AS HUGEINT) * 10000 % sold AS r FROM t WHERE sold > 0),
h AS (SELECT *, q0 + CASE WHEN 2 * r > sold OR (2 * r = sold AND q0 % 2 = 1) THEN 1 ELSE 0 END AS hq FROM q)
SELECT product_id, sold, returned,
       format('{:,}', CAST(hq // 100 AS BIGINT)) || '.' || lpad(CAST(hq % 100 AS VARCHAR), 2, '0') || '%' AS return_pct
FROM h
UNION ALL SELECT product_id, sold, returned, NULL FROM t WHERE sold = 0
"""


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large sales (quantity > 0, amount >= 100.00) with unit price and UTC day."""
    lines = purchase_lines(spark, data_dir, "product_id", "quantity", "amount", "purchase_ts")
    return (lines.filter((F.col("quantity") > 0) & (F.col("amount") >= 10000))
            .select("transaction_id", "line_no", "product_id", F.to_date("purchase_ts").alias("day"),
                    "quantity",
                    (F.col("amount").cast("double") / F.col("quantity") / 100.0).alias("unit_price")))


PRICED_LINES_SQL = """
SELECT transaction_id, line_no, product_id, CAST(timezone('UTC', purchase_ts) AS DATE) AS day, quantity,
       CAST(amount AS DOUBLE) / quantity / 100.0 AS unit_price
FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0 AND amount >= 10000
"""


def _basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_from_lines(read_table(spark, data_dir, "purchases"), "transaction_id", "product_id")


def _basket_min_count(spark: SparkSession, data_dir: str) -> int:
    n_baskets = read_table(spark, data_dir, "purchases").select("transaction_id").distinct().count()
    return default_min_count(n_baskets)


def itemset_counts(spark: SparkSession, data_dir: str, max_size: int = 3) -> DataFrame:
    """Product sets of up to three items held by at least max(2, ceil(0.0001 B)) baskets."""
    return mining_itemsets(_basket_pairs(spark, data_dir), "transaction_id", "product_id",
                           _basket_min_count(spark, data_dir), max_size)


ITEMSET_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT transaction_id, product_id FROM purchases),
mc AS (SELECT greatest(2, CAST(ceil(0.0001 * count(DISTINCT transaction_id)) AS BIGINT)) AS m FROM b),
i1 AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1 HAVING count(*) >= (SELECT m FROM mc)),
f AS (SELECT b.* FROM b JOIN i1 USING (product_id)),
i2 AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS n FROM f x JOIN f y
       ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id GROUP BY 1, 2
       HAVING count(*) >= (SELECT m FROM mc)),
i3 AS (SELECT x.product_id AS a, y.product_id AS c, z.product_id AS d, count(*) AS n FROM f x
       JOIN f y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
       JOIN f z ON y.transaction_id = z.transaction_id AND y.product_id < z.product_id
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM mc))
SELECT [product_id] AS items, 1 AS size, n AS n_baskets FROM i1
UNION ALL SELECT [a, c], 2, n FROM i2
UNION ALL SELECT [a, c, d], 3, n FROM i3
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent rules from the frequent itemsets, with true-division confidence."""
    return mining_rules(itemset_counts(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product.

    Sketches merge map-side, so a product bought by billions of users costs a
    fixed-size register array per partition, and repeated rows cannot change
    the estimate.
    """
    lines = read_table(spark, data_dir, "purchases").filter(F.col("user_id").isNotNull())
    return lines.groupBy("product_id").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers_est"))


def _scale_batches(batches):
    for pdf in batches:
        out = pdf[["transaction_id", "line_no", "product_id", "quantity", "amount"]].copy()
        qty = out["quantity"].astype("float64")
        out["unit_amount"] = (out["amount"].astype("float64") / qty.where(qty != 0)).astype("float64")
        yield out


def purchase_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function applied to every partition's batch: per-unit amount of each line."""
    lines = read_table(spark, data_dir, "purchases").select(
        "transaction_id", "line_no", "product_id", "quantity", "amount")
    return map_batches(lines, _scale_batches,
                       "transaction_id string, line_no int, product_id string, quantity int, "
                       "amount bigint, unit_amount double")


ASSOCIATION_RULES_SQL = """
WITH s AS (""" + ITEMSET_COUNTS_SQL + """),
r AS (SELECT list_filter(items, lambda x: x <> c) AS antecedent, c AS consequent, n_baskets
      FROM s, unnest(items) AS u(c) WHERE size >= 2)
SELECT r.antecedent, r.consequent, r.n_baskets, r.n_baskets / a.n_baskets AS confidence
FROM r JOIN s a ON a.items = r.antecedent
"""


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ten products each buyer has not bought yet, by the association rules that fit its history."""
    history = (read_table(spark, data_dir, "purchases").filter(F.col("user_id").isNotNull())
               .select("user_id", "product_id").distinct())
    return recommendations(history, association_rules(spark, data_dir), "user_id", "product_id", n)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH rules AS (""" + ASSOCIATION_RULES_SQL + """),
h AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE user_id IS NOT NULL),
fits AS (SELECT h.user_id, r.consequent AS product_id, r.confidence FROM h JOIN rules r ON r.antecedent[1] = h.product_id
         WHERE len(r.antecedent) = 1 OR EXISTS
           (SELECT 1 FROM h AS o WHERE o.user_id = h.user_id AND o.product_id = r.antecedent[2])),
s AS (SELECT user_id, product_id, max(confidence) AS score FROM fits ANTI JOIN h USING (user_id, product_id) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM s QUALIFY rank <= 10
"""


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the buyers who first bought in a given week, how many bought again in each later week; returns don't count."""
    bought = read_table(spark, data_dir, "purchases").filter(F.col("user_id").isNotNull() & (F.col("amount") > 0))
    return weekly_retention(bought, "user_id", "purchase_ts")


BUYER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', purchase_ts) AS DATE) AS week FROM purchases
           WHERE user_id IS NOT NULL AND amount > 0),
c AS (SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size FROM a GROUP BY user_id),
g AS (SELECT cohort_week, any_value(cohort_size) AS cohort_size,
             unnest(generate_series(cohort_week, (SELECT max(week) FROM a), INTERVAL 7 DAY)) AS week
      FROM c GROUP BY cohort_week)
SELECT g.cohort_week, CAST(g.week AS DATE) AS week, g.cohort_size, count(a.user_id) AS buyers,
       count(a.user_id) / g.cohort_size AS retention
FROM g JOIN c ON c.cohort_week = g.cohort_week LEFT JOIN a ON a.user_id = c.user_id AND a.week = g.week
GROUP BY g.cohort_week, g.week, g.cohort_size
"""
