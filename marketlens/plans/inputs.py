"""The current state of each raw table, as every marketplace job sees it.

- orders: the last version of each ``order_id`` in arrival order
- reviews: the last version of each (``review_id``, ``order_id``)
- order lines, payments: whole-row repeats removed
- products, customers, category names: the first listing of each key

Each helper takes the folder holding the raw tables and, optionally, the
columns a job needs, so that the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.dedup import distinct_rows, first_per_key, last_per_key
from marketlens.sources.catalog import FILE_COL, ROW_COL, ORDER_TIMESTAMPS, REVIEW_TIMESTAMPS, read_table


def _ordered(spark: SparkSession, data_dir: str, name: str, keys: list[str], cols) -> DataFrame:
    df = read_table(spark, data_dir, name, ordered=True)
    if cols is not None:
        keep = list(dict.fromkeys(list(keys) + [c for c in cols if c not in keys]))
        df = df.select(*keep, FILE_COL, ROW_COL)
    return df


def parse_columns(df: DataFrame, cols) -> DataFrame:
    """Replace each present text timestamp column by its parsed value."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present}) if present else df


def current_orders(spark: SparkSession, data_dir: str, cols=None, parse: bool = True) -> DataFrame:
    df = last_per_key(_ordered(spark, data_dir, "market_orders", ["order_id"], cols), "order_id")
    return parse_columns(df, ORDER_TIMESTAMPS) if parse else df


def current_reviews(spark: SparkSession, data_dir: str, cols=None, parse: bool = True) -> DataFrame:
    keys = ["review_id", "order_id"]
    df = last_per_key(_ordered(spark, data_dir, "order_reviews", keys, cols), keys)
    return parse_columns(df, REVIEW_TIMESTAMPS) if parse else df


def order_lines(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """``cols`` of every order line; lines equal in order and line number are copies of one line."""
    lines = read_table(spark, data_dir, "order_lines")
    return distinct_rows(lines.select(*dict.fromkeys(["order_id", "order_item_id", *cols]))).select(*cols)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "order_payments"))


def first_products(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    return first_per_key(_ordered(spark, data_dir, "products", ["product_id"], cols), "product_id")


def first_customers(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    return first_per_key(_ordered(spark, data_dir, "customers", ["customer_id"], cols), "customer_id")


def first_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(_ordered(spark, data_dir, "category_names", ["product_category_name"], None),
                         "product_category_name")
