from kiln.plans import shop
import pytest
from tests.oracle import assert_same


def test_product_reach_matches_sql(spark, sf):
    n = assert_same(shop.product_reach(spark, sf), sf, shop.PRODUCT_REACH_SQL)
    assert n > 0

import pytest

ORACLES = [
    "purchase_home_join", "purchase_home_inner_join", "purchases_without_home", "user_activity_cogroup",
    "location_product_grid", "user_id_union", "common_user_ids", "distinct_user_homes", "similar_buyers",
    "top_lines_by_amount", "top_distinct_product_totals", "top_product_totals", "monthly_amounts_sorted",
    "ranked_lines", "product_totals", "line_counts_by_user", "amounts_by_day", "user_distinct_products",
    "product_daily_peak_sum", "product_return_percent", "priced_lines", "itemset_counts", "buyer_retention",
]


@pytest.mark.parametrize("name", ORACLES)
def test_shop_query_matches_sql(spark, sf, name):
    fn = getattr(shop, name)
    sql = getattr(shop, name.upper() + "_SQL")
    assert_same(fn(spark, sf), sf, sql)


def test_association_rules_match_sql(spark, sf):
    assert assert_same(shop.association_rules(spark, sf), sf, shop.ASSOCIATION_RULES_SQL) > 0


def test_sample_is_repeatable_and_partition_independent(spark, sf):
    from pyspark.sql import functions as F
    a = shop.sample_lines(spark, sf)
    b = shop.sample_lines(spark, sf)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    from kiln.operators.relational import keyed_sample
    from kiln.tables import purchase_lines
    lines = purchase_lines(spark, sf).select("transaction_id", "line_no", "product_id", "user_id", "amount")
    repart = keyed_sample(lines.repartition(3, F.col("amount")), 0.01, 7, ["transaction_id", "line_no"])
    assert sorted(tuple(r) for r in repart.collect()) == rows_a
    n = lines.count()
    expected = n * 0.01
    assert abs(len(rows_a) - expected) <= 4 * (n * 0.01 * 0.99) ** 0.5
    keys = [(r[0], r[1]) for r in rows_a]
    assert len(keys) == len(set(keys))


def test_approx_distinct_buyers_within_bounds(spark, sf):
    from pyspark.sql import functions as F
    from kiln.tables import read_table
    est = {r.product_id: r.buyers_est for r in shop.approx_distinct_buyers(spark, sf).collect()}
    exact = {r.product_id: r.n for r in read_table(spark, sf, "purchases").filter(F.col("user_id").isNotNull())
             .groupBy("product_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - x) for k, x in exact.items()]
    assert all(e <= 0.15 * exact[k] + 2 for e, k in zip(errs, exact))
    good = sum(1 for e, k in zip(errs, exact) if e <= 0.05 * exact[k] + 2)
    assert good >= 0.95 * len(exact)


def test_ranked_lines_positions_are_dense(spark, sf):
    rows = shop.ranked_lines(spark, sf).collect()
    positions = sorted(r.position for r in rows)
    assert positions == list(range(1, len(rows) + 1))


def test_partition_and_sort_routes_by_key(spark, sf):
    from pyspark.sql import functions as F
    df = shop.partition_and_sort_lines(spark, sf, n=8)
    bad = df.filter(F.col("partition") != F.col("target_partition")).count()
    assert bad == 0
    assert df.count() == shop.purchase_lines(spark, sf).count()


def test_resize_keeps_every_row(spark, sf):
    df = shop.resize_purchase_partitions(spark, sf, 8)
    assert df.rdd.getNumPartitions() == 8
    assert_same(df, sf, shop.RESIZE_PARTITIONS_SQL)


def test_top_n_rejects_unknown_direction(spark, sf):
    with pytest.raises(ValueError):
        shop.top_lines_by_amount(spark, sf, direction="middle")


def test_bottom_direction_takes_smallest(spark, sf):
    rows = shop.top_product_totals(spark, sf, n=3, direction="bottom").collect()
    totals = [r.total for r in rows]
    assert totals == sorted(totals)


def test_map_batches_keeps_rows(spark, sf):
    df = shop.purchase_batches(spark, sf)
    assert df.count() == spark.read.parquet(sf + "/purchases.parquet").count()


def test_shop_jobs_run_on_odd_rows(spark, odd):
    for name in ORACLES + ["association_rules"]:
        fn = getattr(shop, name)
        assert_same(fn(spark, odd), odd, getattr(shop, name.upper() + "_SQL"))


def test_export_user_homes_replaces_folder(spark, sf, tmp_path):
    from kiln.plans.exports import export_user_homes
    out = tmp_path / "homes"
    out.mkdir()
    (out / "stale.csv").write_text("old\trow\n")
    got = export_user_homes(spark, sf, str(out))
    assert not (out / "stale.csv").exists()
    rows = spark.read.parquet(sf + "/user_homes.parquet").collect()
    want = sorted((r.user_id, r.location_id if r.location_id != "" else None) for r in rows)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_recommendations_match_sql(spark, sf, odd):
    assert assert_same(shop.product_recommendations(spark, sf), sf, shop.PRODUCT_RECOMMENDATIONS_SQL) > 0
    assert_same(shop.product_recommendations(spark, odd), odd, shop.PRODUCT_RECOMMENDATIONS_SQL)


def test_large_basket_forms_triples_from_frequent_pairs_only(spark):
    """A basket of 1,000 items has 166 million triples, but only four items are in any other basket together."""
    from kiln.operators.mining import itemset_counts
    rows = [("large", f"i{n:04}") for n in range(1000)] + [("small", f"i{n:04}") for n in range(4)]
    pairs = spark.createDataFrame(rows, "basket string, item string")
    found = itemset_counts(pairs, "basket", "item", min_count=2).groupBy("size").count().collect()
    assert {r["size"]: r["count"] for r in found} == {1: 4, 2: 6, 3: 4}
