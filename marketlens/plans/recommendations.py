"""Products bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import inputs as inp
from marketlens.session import materialize

PLACES = 10


def most_similar(bought: DataFrame, places: int = PLACES) -> DataFrame:
    """The ``places`` most similar products of each, from distinct (person, product_id) without nulls.

    Similarity is the number of persons who bought both over those who bought
    either.  Ties go to more common buyers, then to the smaller id.  Most
    products have one buyer: their pairs all have that one in common, so only
    the best few in the buyer's basket can win a place, and pairs are counted
    among the other products alone.
    """
    bought = materialize(bought)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    bought = materialize(bought.join(buyers, "product_id"))
    often = bought.where("buyers > 1")
    left = often.select("person", "product_id", "buyers")
    right = often.select("person", F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    common = left.join(right, "person").where("product_id < other_product_id") \
        .groupBy("product_id", "other_product_id", "buyers", "other_buyers").agg(F.count("*").alias("common_buyers"))
    # From here on, a pair stands for both of its directions.
    both = common.select(F.inline(F.array(
        F.struct("product_id", "other_product_id", "buyers", "other_buyers", "common_buyers"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"),
                 F.col("other_buyers").alias("buyers"), F.col("buyers").alias("other_buyers"), "common_buyers"))))

    # One more than there are places, as a product may meet itself.
    by_buyers = Window.partitionBy("person").orderBy("buyers", "product_id")
    best = bought.withColumn("at", F.row_number().over(by_buyers)).where(F.col("at") <= places + 1) \
        .select("person", F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    once = bought.where("buyers = 1").join(best, "person").where("product_id != other_product_id")
    # The other direction: products of one buyer as partners of products with several.
    by_id = Window.partitionBy("person").orderBy("product_id")
    single = bought.where("buyers = 1").withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= places) \
        .select("person", F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    cols = ["product_id", "other_product_id", "buyers", "other_buyers"]
    one_common = once.select(*cols).unionAll(often.join(single, "person").select(*cols)).withColumn("common_buyers", F.lit(1).cast("bigint"))

    pairs = both.unionByName(one_common).withColumn(
        "similarity", F.col("common_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("common_buyers")))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_buyers"), "other_product_id")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places) \
        .select("product_id", "place", "other_product_id", "common_buyers", "similarity")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most often bought by the same people."""
    orders = inp.current_orders(spark, data_dir, ["customer_id"]) \
        .join(inp.first_customers(spark, data_dir, ["customer_unique_id"]), "customer_id") \
        .select("order_id", F.col("customer_unique_id").alias("person"))
    bought = inp.order_lines(spark, data_dir, ["order_id", "product_id"]).join(orders, "order_id") \
        .select("person", "product_id").dropna().distinct()
    return most_similar(bought)
