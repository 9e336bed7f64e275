"""How far the model features of each month have moved from those of earlier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import year_month
from marketlens.operators import stats as st
from marketlens.plans.features import FEATURE_COLUMNS, order_features
from marketlens.plans.marketplace import PURCHASE
from marketlens.session import materialize


def running_counts(values: DataFrame, months: list[str]) -> DataFrame:
    """Per feature and distinct value x: how many values up to x each month and those before it have.

    ``values`` holds (year_month, feature, value) without nulls.  Column ``c<i>``
    counts values of the first i + 1 months.  Distinct values are dealt to
    partitions by range, so each partition sums its own and adds the totals of
    those before it; no feature has to fit in one task.
    """
    counts = [f"c{i}" for i in range(len(months))]
    per_value = values.groupBy("feature", "value").agg(*[F.count_if(F.col("year_month") <= m).alias(c) for c, m in zip(counts, months)])
    per_value = materialize(per_value.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and feature.
    before = per_value.groupBy("feature", "part").agg(*[F.sum(c).alias(c) for c in counts]) \
        .select("feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts])
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return per_value.select("feature", "part", "value", *[F.sum(c).over(within).alias(c) for c in counts]) \
        .join(before, ["feature", "part"]).select("feature", "value", *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in counts])


def monthly_drift(values: DataFrame, months: list[str]) -> DataFrame:
    """The Kolmogorov-Smirnov distance between each month's values and all earlier ones, per feature.

    Null where the month or the time before it has no value.
    """
    counts = materialize(running_counts(values, months))
    totals = counts.groupBy("feature").agg(*[F.max(f"c{i}").alias(f"t{i}") for i in range(len(months))])

    def distance(i: int):
        month = F.try_divide(F.col(f"c{i}") - F.col(f"c{i - 1}"), F.col(f"t{i}") - F.col(f"t{i - 1}"))
        return F.max(F.abs(month - F.try_divide(F.col(f"c{i - 1}"), F.col(f"t{i - 1}"))))

    first = F.struct(F.lit(months[0]).alias("year_month"), F.lit(None).cast("double").alias("drift"))
    later = [F.struct(F.lit(m).alias("year_month"), distance(i).alias("drift")) for i, m in enumerate(months) if i]
    return counts.join(totals, "feature").groupBy("feature").agg(F.array(first, *later).alias("months")) \
        .select("feature", F.inline("months"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and feature: values, share of orders without one, and drift.

    Drift is the greatest difference, over all x, between the share of the
    month's values up to x and that share among all earlier months.  High
    values tell that models fitted before should be fitted anew.
    """
    names = [c for c in FEATURE_COLUMNS if c != "order_id"]
    orders = order_features(spark, data_dir, fill=False, purchase=True).where(F.col(PURCHASE).isNotNull()) \
        .select(year_month(PURCHASE).alias("year_month"), *[F.round(F.col(c).cast("double"), 6).alias(c) for c in names])
    orders = materialize(orders)
    held = orders.groupBy("year_month").agg(F.count("*").alias("orders"), *[F.count(c).alias(c) for c in names])
    held = materialize(held.unpivot(["year_month", "orders"], names, "feature", "non_null"))
    # The calendar bounds this list, not the number of orders.
    months = [r[0] for r in held.select("year_month").distinct().orderBy("year_month").collect()]
    shares = held.select("year_month", "feature", "non_null", (1 - F.col("non_null") / F.col("orders")).alias("null_share"))
    if not months:
        return shares.withColumn("drift", F.lit(None).cast("double"))
    values = st.to_long(orders, names, name="feature", keep=["year_month"])
    return shares.join(monthly_drift(values, months), ["year_month", "feature"], "left")
