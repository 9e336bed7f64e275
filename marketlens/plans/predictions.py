"""Models applied to new orders: probably unhappy customers, and arrivals of orders still on their way."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between, weekday
from marketlens.ml import metrics as mt
from marketlens.ml.pipelines import fit_pipeline, saved_model
from marketlens.plans import features as fe
from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import DELIVERED, ESTIMATE, PURCHASE
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr
from marketlens.sources.catalog import read_table

SATISFACTION_NUMBERS = [c for c in fe.FEATURE_COLUMNS if c not in ("order_id", "review_score", "review_delay")]


def _model_path(spark: SparkSession, given: str | None, job: str) -> str:
    return f"{given or output_root(spark)}/{job}/model-{uuid.uuid4().hex}"


def score_unreviewed_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted chance of satisfaction for every order without a review score.

    A logistic model learns from reviewed orders (satisfied: a score of 4 or
    more), is saved with its preprocessing, and scores as read back.  A fifth of
    the reviewed orders takes no part in fitting; ``satisfaction_holdout`` reports
    the area under the curve there, beside that of ranking by delivery_diff alone.
    """
    orders = materialize(fe.order_features(spark, data_dir, fill=False))
    labelled = fe.label_satisfaction(orders)
    labelled = materialize(fe.assign_holdout(labelled, "order_id", 0.2, 42, stratify="satisfied"))
    model = fit_pipeline(labelled.where("split = 'train'"), SATISFACTION_NUMBERS, [],
                         LogisticRegression(labelCol="satisfied", regParam=1e-3, maxIter=200))
    model = saved_model(model, _model_path(spark, out_dir, "satisfaction"))

    def scored(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("probability", vector_to_array("probability")[1])
    held = scored(labelled.where("split = 'test'"))
    areas = [(name, mt.roc_auc(held, "satisfied", column)) for name, column in (("model", "probability"), ("delivery_diff", "delivery_diff"))]
    wr.write_committed(spark.createDataFrame(areas, "ranking string, area_under_curve double"),
                       f"{out_dir or output_root(spark)}/reports/satisfaction_holdout")
    return scored(orders.where("review_score is null")) \
        .select("order_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("satisfied"))


DELIVERY_NUMBERS = ["estimated_days", "purchase_weekday", "purchase_month", "lines", "price", "freight_value", "weight", "volume"]
DELIVERY_CATEGORIES = ["customer_state", "seller_state", "product_category_name"]


def delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current order with a line: what is known of it at purchase, its status and its times."""
    products = inp.first_products(spark, data_dir, ["product_category_name", *fe.SIZE_MEASURES]).withColumn(
        "volume", F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
    sellers = read_table(spark, data_dir, "sellers").select("seller_id", "seller_state")
    lines = inp.order_lines(spark, data_dir, ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]) \
        .join(products, "product_id", "left").join(sellers, "seller_id", "left")
    first = F.min(F.struct("order_item_id", "seller_state", "product_category_name"))
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"),
        F.sum("product_weight_g").alias("weight"), F.sum("volume").alias("volume"), first.alias("first"))
    orders = inp.current_orders(spark, data_dir, ["customer_id", "order_status", PURCHASE, DELIVERED, ESTIMATE], parse=False)
    orders = inp.parse_columns(orders.withColumn("arrived", F.col(DELIVERED).isNotNull()), [PURCHASE, DELIVERED, ESTIMATE]) \
        .join(inp.first_customers(spark, data_dir, ["customer_state"]), "customer_id", "left")
    return orders.join(per_order, "order_id").select(
        "order_id", F.lower(F.trim("order_status")).alias("status"), PURCHASE, ESTIMATE, "arrived",
        days_between(DELIVERED, PURCHASE).alias("delivery_time"), days_between(ESTIMATE, PURCHASE).alias("estimated_days"),
        weekday(PURCHASE).alias("purchase_weekday"), F.month(PURCHASE).alias("purchase_month"),
        "lines", "price", "freight_value", "weight", "volume", "customer_state", "first.seller_state", "first.product_category_name")


def forecast_open_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted delivery days of every open order, and whether it will probably be late.

    A forest learns from delivered orders what was known at their purchase, is
    saved with its preprocessing, and scores as read back.  A fifth of them takes
    no part in fitting; ``delivery_holdout`` reports the root mean square error
    there, beside that of each customer state's mean.
    """
    facts = materialize(delivery_facts(spark, data_dir))
    known = materialize(fe.assign_holdout(facts.where("delivery_time is not null"), "order_id", 0.2, 42))
    train, test = known.where("split = 'train'"), known.where("split = 'test'")
    model = fit_pipeline(train, DELIVERY_NUMBERS, DELIVERY_CATEGORIES,
                         RandomForestRegressor(labelCol="delivery_time", numTrees=40, maxDepth=8, minInstancesPerNode=5, seed=42))
    model = saved_model(model, _model_path(spark, out_dir, "delivery"))
    means = train.groupBy("customer_state").agg(F.avg("delivery_time").alias("prediction"))
    mean = train.agg(F.avg("delivery_time")).first()[0]
    by_state = test.join(means, test["customer_state"].eqNullSafe(means["customer_state"]), "left").fillna({"prediction": mean or 0.0})
    errors = [(name, mt.regression_metrics(df, "delivery_time")["RMSE"]) for name, df in (("model", model.transform(test)), ("state_means", by_state))]
    wr.write_committed(spark.createDataFrame(errors, "prediction string, root_mean_square_error double"),
                       f"{out_dir or output_root(spark)}/reports/delivery_holdout")
    # Open: nothing says that the order arrived or never will.
    still_open = facts.where(f"not arrived and {PURCHASE} is not null and status not in ('delivered', 'canceled', 'unavailable')")
    seconds = (F.col("prediction") * 86400).cast("long")
    return model.transform(still_open).select(
        "order_id", F.col("prediction").alias("predicted_days"),
        (F.timestamp_add("SECOND", seconds, F.col(PURCHASE)) > F.col(ESTIMATE)).alias("predicted_late"))
