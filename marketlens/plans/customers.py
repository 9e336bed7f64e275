"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import PURCHASE
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr

MEASURES = ["recency_days", "orders", "spend"]
PERSONS_PER_PARTITION = 500_000


def buying_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person with an order: days since the latest purchase, number of orders, and money spent."""
    orders = inp.current_orders(spark, data_dir, ["customer_id", PURCHASE]).where(F.col(PURCHASE).isNotNull())
    # Exact decimals: the sum doesn't depend on the order in which lines arrive.
    spent = inp.order_lines(spark, data_dir, ["order_id", "price"]).groupBy("order_id").agg(F.sum(F.col("price").cast("decimal(18,4)")).alias("spend"))
    persons = orders.join(inp.first_customers(spark, data_dir, ["customer_unique_id"]), "customer_id").join(spent, "order_id", "left") \
        .groupBy("customer_unique_id").agg(F.max(PURCHASE).alias("last"), F.count("*").alias("orders"),
                                           F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("spend"))
    persons = materialize(persons)
    latest = persons.agg(F.max("last")).first()[0]
    return persons.select("customer_unique_id", F.floor(F.timestamp_diff("SECOND", F.col("last"), F.lit(latest).cast("timestamp_ntz")) / 86400)
                          .alias("recency_days"), "orders", "spend")


def segments(persons: DataFrame, count: int = 4, seed: int = 42) -> DataFrame:
    """``persons`` with a column segment, 1 to ``count``, by falling mean spend.

    k-means on the three measures, each centred and scaled to unit variance.  Its
    starting points are drawn partition by partition, so persons are dealt to
    partitions by id and sorted there: a rerun, or a table stored in other
    pieces, gives the same segments.
    """
    stats = persons.agg(F.count("*").alias("rows"), *[f(c).alias(f"{k}_{c}") for c in MEASURES for k, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    if not stats["rows"]:
        return persons.withColumn("segment", F.lit(None).cast("int"))
    # Rounded, as the last digits of a mean depend on the order of the sums.
    scaled = [((F.col(c) - round(stats[f"mean_{c}"], 6)) / (round(stats[f"std_{c}"], 6) or 1.0)).alias(f"_{c}") for c in MEASURES]
    points = VectorAssembler(inputCols=[f"_{c}" for c in MEASURES], outputCol="features").transform(persons.select("*", *scaled))
    parts = -(-stats["rows"] // PERSONS_PER_PARTITION)
    points = materialize(points.repartition(parts, "customer_unique_id").sortWithinPartitions("customer_unique_id")
                         .select("customer_unique_id", *MEASURES, "features"))
    model = KMeans(k=count, seed=seed, maxIter=300, tol=1e-6, initSteps=5).fit(points)
    found = materialize(model.transform(points).select("customer_unique_id", *MEASURES, "prediction"))
    spend = found.groupBy("prediction").agg(F.avg("spend").alias("spend")).orderBy(F.desc("spend"), "prediction").collect()
    number = F.create_map(*[F.lit(x) for k, r in enumerate(spend, 1) for x in (r["prediction"], k)])
    return found.select("customer_unique_id", *MEASURES, number[F.col("prediction")].alias("segment"))


def segment_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four segments of persons, segment 1 spending most; writes each one's size and mean measures."""
    found = segments(buying_behaviour(spark, data_dir))
    sizes = found.groupBy("segment").agg(F.count("*").alias("persons"), *[F.avg(c).alias(f"mean_{c}") for c in MEASURES])
    wr.write_committed(sizes, out_dir or f"{output_root(spark)}/reports/customer_segments")
    return found
