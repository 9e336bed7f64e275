"""Sales reports over order lines: the monthly mart, baskets, and lines against payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import year_month
from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import PURCHASE
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr

ENGLISH = "product_category_name_english"
MART_KEYS = ["year_month", "category", "customer_state"]


def products_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id and English category; null where category or name is missing."""
    products = inp.first_products(spark, data_dir, ["product_category_name"])
    # The lookup is a fixed-size dimension (one row per category key).
    return products.join(F.broadcast(inp.first_categories(spark, data_dir)), "product_category_name", "left") \
        .select("product_id", F.col(ENGLISH).alias("category"))


def mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and revenue per month, category and state, without subtotals.

    ``first_orders`` counts each order in one of its categories only, so that it
    adds up over categories, as ``orders`` doesn't.
    """
    lines = inp.order_lines(spark, data_dir, ["order_id", "product_id", "price"])
    orders = inp.current_orders(spark, data_dir, ["customer_id", PURCHASE]).where(F.col(PURCHASE).isNotNull())
    orders = orders.join(inp.first_customers(spark, data_dir, ["customer_state"]), "customer_id", "left") \
        .select("order_id", year_month(PURCHASE).alias("year_month"), F.coalesce("customer_state", F.lit("Unknown")).alias("customer_state"))
    per_order = lines.join(products_in_english(spark, data_dir), "product_id", "left") \
        .withColumn("category", F.coalesce("category", F.lit("Unknown"))).join(orders, "order_id") \
        .groupBy("order_id", *MART_KEYS).agg(F.count("*").alias("lines"), F.sum("price").alias("revenue"))
    # An order has few lines, so this window never holds a large group.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    return per_order.withColumn("first", first).groupBy(*MART_KEYS).agg(
        F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
        F.count_if("first").alias("first_orders"))


def build_sales_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mart with every subtotal; a column that is summed over is null.

    The rows without subtotals are written below ``out_dir``, split by month.  A
    rerun replaces them whole, so nothing is counted twice.  Subtotals come from
    these few rows, not from the lines again.
    """
    out_dir = out_dir or f"{output_root(spark)}/sales_mart"
    wr.write_committed(mart_rows(spark, data_dir), out_dir, partition_by={None: ["year_month"]})
    # Folder names like 2021-01 may be read back as the first day of that month.
    mart = wr.read_committed(spark, out_dir).withColumn("year_month", F.substring(F.col("year_month").cast("string"), 1, 7))
    orders = F.when(F.grouping("category") == 1, F.sum("first_orders")).otherwise(F.sum("orders"))
    return mart.cube(*MART_KEYS).agg(F.sum("lines").alias("lines"), orders.alias("orders"), F.sum("revenue").alias("revenue")) \
        .select(*MART_KEYS, "lines", "orders", "revenue")


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that share orders, with both shares and the lift over chance.

    Each order's distinct categories are paired within its own row: there are
    no more of them than lines, and none is joined with other orders.
    """
    lines = inp.order_lines(spark, data_dir, ["order_id", "product_id"])
    baskets = lines.join(products_in_english(spark, data_dir).where("category is not null"), "product_id") \
        .groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("held"))
    # One row per set of categories: what follows no longer grows with the orders.
    baskets = materialize(baskets.groupBy("held").agg(F.count("*").alias("n")))
    single = baskets.select(F.explode("held").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("of"))
    pairs = baskets.where(F.size("held") > 1).select(F.posexplode("held").alias("at", "category_a"), "held", "n") \
        .select("category_a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("category_b"), "n") \
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("category").alias(f"category_{side}"), F.col("of").alias(f"of_{side}")), f"category_{side}")
    total = baskets.agg(F.sum("n").alias("all"))
    return pairs.withColumn("j", F.lit(1)).join(total.withColumn("j", F.lit(1)), "j").select(
        "category_a", "category_b", "orders", (F.col("orders") / F.col("of_a")).alias("share_of_a"),
        (F.col("orders") / F.col("of_b")).alias("share_of_b"),
        (F.col("orders") * F.col("all") / (F.col("of_a") * F.col("of_b"))).alias("lift"))


def whole_cents(amount: str):
    """The amount in cents as a long, halves away from zero, by its decimal digits rather than its binary fraction."""
    return (F.round(F.col(amount).cast("decimal(30,10)"), 2) * 100).cast("long")


def reconcile_order_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders whose lines cost something else than what was paid, with the issue and both sums in cents.

    Writes them to ``<out_dir>/unbalanced`` and the number of balanced and
    unbalanced orders to ``<out_dir>/summary``.
    """
    out_dir = out_dir or f"{output_root(spark)}/order_payments"
    lines = inp.order_lines(spark, data_dir, ["order_id", "price", "freight_value"])
    due = lines.groupBy("order_id").agg(F.sum(whole_cents("price") + whole_cents("freight_value")).alias("due"))
    paid = inp.payments(spark, data_dir).groupBy("order_id").agg(F.sum(whole_cents("payment_value")).alias("paid"))
    issue = F.when(F.col("paid").isNull(), "no_payment").when(F.col("due").isNull(), "no_lines") \
        .when(F.col("paid") < F.col("due"), "underpaid").when(F.col("paid") > F.col("due"), "overpaid")
    orders = materialize(due.join(paid, "order_id", "full").select(
        "order_id", issue.alias("issue"), F.coalesce("due", F.lit(0)).alias("due_cents"), F.coalesce("paid", F.lit(0)).alias("paid_cents")))
    unbalanced = orders.where("issue is not null")
    wr.write_committed(unbalanced, f"{out_dir}/unbalanced")
    wr.write_committed(orders.agg(F.count_if(F.col("issue").isNull()).alias("balanced"), F.count("issue").alias("unbalanced")), f"{out_dir}/summary")
    return unbalanced
