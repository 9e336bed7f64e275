import pandas as pd

from marketlens.operators.dedup import distinct_rows, first_per_key, last_per_key
from marketlens.sources.catalog import read_table, table_path


def _rows(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_last_per_key_matches_file_order_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    got = _rows(last_per_key(read_table(spark, d, "market_orders", ordered=True), "order_id"), "order_id")
    raw = pd.read_parquet(table_path(d, "market_orders"))
    want = raw.groupby("order_id", sort=True).tail(1).sort_values("order_id").reset_index(drop=True)
    assert len(got) == raw.order_id.nunique()
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_first_per_key_matches_file_order_on_products(spark, data_root):
    d = f"{data_root}/odd"
    got = _rows(first_per_key(read_table(spark, d, "products", ordered=True), "product_id"), "product_id")
    raw = pd.read_parquet(table_path(d, "products"))
    want = raw.groupby("product_id", sort=True).head(1).sort_values("product_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_last_per_key_on_a_composite_key(spark, data_root):
    d = f"{data_root}/odd"
    keys = ["review_id", "order_id"]
    got = _rows(last_per_key(read_table(spark, d, "order_reviews", ordered=True), keys), keys)
    raw = pd.read_parquet(table_path(d, "order_reviews"))
    want = raw.groupby(keys, sort=True).tail(1).sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2.0), (None, None), (None, None), (0, -0.0), (0, 0.0)],
                               "a int, b double")
    assert distinct_rows(df).count() == 4
