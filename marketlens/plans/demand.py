"""Weekly demand per product category, and its forecast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import PURCHASE
from marketlens.plans.sales import products_in_english
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr

AHEAD = 8  # weeks to forecast
YEAR = 52
METHODS = ["repeated_mean", "share", "season", "combined"]


def weekly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per category and week of purchase (its Monday), with the latest purchase date of each."""
    orders = inp.current_orders(spark, data_dir, [PURCHASE]).where(F.col(PURCHASE).isNotNull()) \
        .select("order_id", F.col(PURCHASE).cast("date").alias("day"))
    return inp.order_lines(spark, data_dir, ["order_id", "product_id"]).join(orders, "order_id") \
        .join(products_in_english(spark, data_dir), "product_id", "left") \
        .groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"), F.date_sub("day", F.weekday("day")).alias("week_start")) \
        .agg(F.count("*").alias("lines"), F.max("day").alias("latest"))


def forecasts(history: DataFrame) -> DataFrame:
    """After each week of ``history`` (category, week_start, lines): what every method expects of the next eight.

    Each method has a column with its eight expectations; ``next`` holds the
    weeks that did follow.

    - ``repeated_mean``: the category's mean of the last eight weeks
    - ``share``: the same mean over all categories, times the category's share of the last year
    - ``season``: as ``share``, but following the course that all categories
      took a year ago; the same as ``share`` while there is no such year
    - ``combined``: halfway between the last two
    """
    weeks = Window.partitionBy("category").orderBy("week_start")
    rows = history.withColumn("all_lines", F.sum("lines").over(Window.partitionBy("week_start")))

    def mean(column: str, span: int, ago: int = 0):
        return F.avg(column).over(weeks.rowsBetween(1 - span - ago, -ago))

    share = F.coalesce(F.try_divide(mean("lines", YEAR), mean("all_lines", YEAR)), F.lit(0.0))
    rows = rows.select(
        "category", "week_start", F.collect_list("lines").over(weeks.rowsBetween(1, AHEAD)).alias("next"),
        F.array_repeat(mean("lines", AHEAD), AHEAD).alias("repeated_mean"),
        F.array_repeat(share * mean("all_lines", AHEAD), AHEAD).alias("share"), mean("all_lines", AHEAD, YEAR).alias("year_ago"),
        F.collect_list("all_lines").over(weeks.rowsBetween(1 - YEAR, AHEAD - YEAR)).alias("course"))
    known = (F.size("course") == AHEAD) & (F.col("year_ago") > 0)
    season = F.when(known, F.zip_with("course", "share", lambda x, y: x / F.col("year_ago") * y)).otherwise(F.col("share"))
    return rows.withColumn("season", season).select(
        "category", "week_start", "next", "repeated_mean", "share", "season",
        F.zip_with("share", "season", lambda x, y: (x + y) / 2).alias("combined"))


def squared_errors(made: DataFrame) -> dict[str, float]:
    """Each method's squared errors, summed over the forecasts whose eight weeks are all known."""
    def error(method: str):
        return F.aggregate(F.zip_with(method, "next", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, x: a + x)
    row = made.where(F.size("next") == AHEAD).agg(*[F.sum(error(m)).alias(m) for m in METHODS]).first()
    return {m: row[m] or 0.0 for m in METHODS}


def best_method(made: DataFrame, week) -> str:
    """The method with the least errors in forecasts of a year that were complete by ``week``."""
    latest = week - timedelta(weeks=AHEAD)
    errors = squared_errors(made.where(F.col("week_start").between(latest - timedelta(weeks=YEAR), latest)))
    return min(METHODS, key=lambda m: (round(errors[m], 6), m != "repeated_mean"))


def forecast_category_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected lines per category in each of the eight weeks after the last full one.

    The method is the one that did best in the past year.  Writes a test to
    ``out_dir``: the last eight full weeks forecast from earlier weeks alone,
    with the squared error beside that of repeating the mean of eight weeks.
    """
    weekly = materialize(weekly_lines(spark, data_dir))
    seen = weekly.agg(F.min("week_start").alias("first"), F.max("latest").alias("latest")).first()
    if seen["latest"] is None:
        return weekly.select("category", "week_start", F.col("lines").cast("double").alias("expected_lines"))
    # Monday of the last week whose Sunday has been reached.
    last = seen["latest"] - timedelta(days=(seen["latest"].weekday() + 1) % 7 + 6)
    # Young shops get empty weeks in front, so that the test always has weeks to learn from.
    first = min(seen["first"], last - timedelta(weeks=3 * AHEAD))
    calendar = F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))
    history = weekly.select("category").distinct().select("category", F.explode(calendar).alias("week_start")) \
        .join(weekly, ["category", "week_start"], "left").select("category", "week_start", F.coalesce("lines", F.lit(0)).cast("double").alias("lines"))
    made = materialize(forecasts(history))

    held_out = last - timedelta(weeks=AHEAD)
    tested = best_method(made, held_out)
    errors = squared_errors(made.where(F.col("week_start") == held_out))
    report = spark.createDataFrame([(tested, errors[tested], errors["repeated_mean"])],
                                   "method string, squared_error double, repeated_mean_error double")
    wr.write_committed(report, out_dir or f"{output_root(spark)}/reports/demand_forecast_test")
    return made.where(F.col("week_start") == last).select("category", "week_start", F.posexplode(best_method(made, last)).alias("at", "expected_lines")) \
        .select("category", F.date_add("week_start", (F.col("at") + 1) * 7).alias("week_start"), "expected_lines")
