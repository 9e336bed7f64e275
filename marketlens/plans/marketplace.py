"""Marketplace analytics: sales, delivery, reviews, sellers and customers.

Quantiles here are of whole days, review scores and cent prices, whose
distinct values per group are bounded by the calendar span and the price
list, so they use Spark's exact ``percentile`` (``bounded=True``).

Each job is a function of (spark, data_dir) returning a DataFrame, composed
from the current-state inputs and the generic operators.  Joins are plain
equi-joins; Catalyst and adaptive execution choose broadcast or shuffle from
the measured sizes.  The only explicit broadcast is the category lookup,
which is a fixed-size dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import timestamps as ts
from marketlens.operators import stats as st
from marketlens.plans import inputs as inp
from marketlens.session import materialize
from marketlens.sources.catalog import PRODUCT_MEASURES, read_table

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregates to every row of ``df``."""
    out = df.withColumn("_j", F.lit(1))
    for s in one_row:
        out = out.join(s.withColumn("_j", F.lit(1)), "_j", "left")
    return out.drop("_j")


# ------------------------------------------------------------ order calendar

def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each current order's purchase time."""
    o = inp.current_orders(spark, data_dir, [PURCHASE])
    p = F.col(PURCHASE)
    return o.select("order_id", F.year(p).alias("year"), F.month(p).alias("month"),
                    F.dayofmonth(p).alias("day"), ts.weekday(p).alias("weekday"), F.hour(p).alias("hour"),
                    ts.year_month(p).alias("year_month"), ts.weekday_name(p).alias("weekday_name"),
                    ts.is_weekend(p).alias("is_weekend"))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.current_orders(spark, data_dir, [PURCHASE]).where(F.col(PURCHASE).isNotNull())


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase year-month, in calendar order; empty months absent."""
    o = _purchases(spark, data_dir)
    return (o.groupBy(ts.year_month(PURCHASE).alias("year_month"))
             .agg(F.count(F.lit(1)).alias("orders")).orderBy("year_month"))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday, always seven rows Monday..Sunday; a day without orders is null."""
    o = _purchases(spark, data_dir)
    counts = o.groupBy(ts.weekday(PURCHASE).alias("weekday")).agg(F.count(F.lit(1)).alias("orders"))
    names = F.array(*[F.lit(n) for n in ts.WEEKDAY_NAMES])
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    days = days.withColumn("weekday_name", F.element_at(names, F.col("weekday") + 1))
    return days.join(counts, "weekday", "left").select("weekday", "weekday_name", "orders").orderBy("weekday")


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _purchases(spark, data_dir)
    return (o.groupBy(F.hour(PURCHASE).alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
             .orderBy("hour"))


# -------------------------------------------------------------------- reviews

def review_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = inp.current_reviews(spark, data_dir, ["review_score"]).where(F.col("review_score").isNotNull())
    return r.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews")).orderBy("review_score")


def orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current review joined to its current order, with days from purchase to review."""
    o = inp.current_orders(spark, data_dir, [PURCHASE])
    r = inp.current_reviews(spark, data_dir, ["review_score", "review_creation_date"])
    j = r.join(o, "order_id")
    return j.select("order_id", "review_id", "review_score", PURCHASE, "review_creation_date",
                    ts.days_between("review_creation_date", PURCHASE).alias("days_to_review"))


def _box_output(b: DataFrame, key: str) -> DataFrame:
    return b.select(key, F.col("count").cast("bigint"), "q1", "median", "q3",
                    F.col("whisker_low").cast("bigint"), F.col("whisker_high").cast("bigint"),
                    F.col("outliers").cast("bigint")).orderBy(key)


def review_delay_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of days-to-review per review score."""
    j = orders_with_reviews(spark, data_dir)
    j = j.where(F.col("review_score").isNotNull() & F.col("days_to_review").isNotNull())
    long_df = j.select("review_score", F.col("days_to_review").cast("double").alias("value"))
    return _box_output(st.box_stats(long_df, "review_score", bounded=True), "review_score")


# ---------------------------------------------------------------------- sales

def _categorised_products(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    p = inp.first_products(spark, data_dir, ["product_category_name"])
    cat = inp.first_categories(spark, data_dir)
    # The lookup is a fixed-size dimension (one row per category key).
    return p.join(F.broadcast(cat), "product_category_name", how)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold line (repeats removed) with its product's category and English name."""
    lines = inp.order_lines(spark, data_dir, ["order_id", "order_item_id", "product_id", "seller_id", "price"])
    p = _categorised_products(spark, data_dir, "left")
    return lines.join(p, "product_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "product_category_name",
        "product_category_name_english")


def price_by_category(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Price statistics per English category for the ``top`` categories by line count."""
    lines = inp.order_lines(spark, data_dir, ["product_id", "price"])
    p = _categorised_products(spark, data_dir, "inner")
    s = lines.join(p, "product_id").select("product_category_name_english", "price")
    key = "product_category_name_english"
    agg = s.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.avg("price").alias("mean_price"),
                             F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    topk = agg.orderBy(F.col("lines").desc(), F.col(key).asc()).limit(top)
    med = st.quantile_columns(
        s.join(topk.select(key), key, "left_semi").select(key, F.col("price").alias("value")),
        key, {"median_price": 0.5}, bounded=True)
    ranked = topk.join(med, key).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col(key).asc())))
    return ranked.select(F.col("rank").cast("int"), key, F.col("lines").cast("bigint"), "mean_price",
                         "median_price", "min_price", "max_price").orderBy("rank")


def price_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of sold-line prices over the whole range, with density and a p99 flag."""
    lines = inp.order_lines(spark, data_dir, ["product_id", "price"])
    p = inp.first_products(spark, data_dir, [])
    v = lines.join(p, "product_id").select(F.col("price").cast("double").alias("value"))
    h = st.histogram(v, None, bins)
    n = v.agg(F.count(F.lit(1)).alias("_n"))
    p99 = st.quantile_columns(v, None, {"_p99": 0.99}, bounded=True)
    out = with_scalars(h, n, p99)
    width = F.col("upper") - F.col("lower")
    return out.select("bin", "lower", "upper", "count",
                      (F.col("count") / (F.col("_n") * width)).alias("density"),
                      (F.col("lower") <= F.col("_p99")).alias("within_p99")).orderBy("bin")


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total line price, mean freight and number of lines."""
    lines = inp.order_lines(spark, data_dir, ["order_id", "price", "freight_value"])
    return lines.groupBy("order_id").agg(F.sum("price").alias("total_price"),
                                         F.avg("freight_value").alias("mean_freight"),
                                         F.count(F.lit(1)).alias("item_count"))


# --------------------------------------------------------- customers, sellers

def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "customers").where(F.col("customer_state").isNotNull())
    return (c.groupBy("customer_state").agg(F.count_distinct("customer_id").alias("customers"))
             .orderBy(F.col("customers").desc(), "customer_state"))


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "sellers").where(F.col("seller_state").isNotNull())
    return (s.groupBy("seller_state").agg(F.count_distinct("seller_id").alias("sellers"))
             .orderBy(F.col("sellers").desc(), "seller_state"))


def _orders_with_states(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    o = inp.current_orders(spark, data_dir, ["customer_id"] + list(cols))
    c = inp.first_customers(spark, data_dir, ["customer_state"])
    return o.join(c, "customer_id")


def top_customer_states(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    j = _orders_with_states(spark, data_dir, []).where(F.col("customer_state").isNotNull())
    # order_id is unique after taking current orders, so rows count orders.
    agg = j.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"))
    topk = agg.orderBy(F.col("orders").desc(), "customer_state").limit(top)
    w = Window.orderBy(F.col("orders").desc(), "customer_state")
    return topk.select(F.row_number().over(w).cast("int").alias("rank"), "customer_state",
                       "orders").orderBy("rank")


def state_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: delivered orders, median and p90 delivery days, late share."""
    j = _orders_with_states(spark, data_dir, [PURCHASE, DELIVERED, ESTIMATE])
    d = j.where(F.col("customer_state").isNotNull() & F.col(DELIVERED).isNotNull() & F.col(PURCHASE).isNotNull())
    d = d.select("customer_state", ts.days_between(DELIVERED, PURCHASE).cast("double").alias("value"),
                 F.when(F.col(DELIVERED) > F.col(ESTIMATE), 1).otherwise(0).alias("_late"))
    agg = d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                          F.avg("_late").alias("late_share"))
    q = st.quantile_columns(d, "customer_state", {"median_days": 0.5, "p90_days": 0.9}, bounded=True)
    return agg.join(q, "customer_state").select(
        "customer_state", "delivered_orders", "median_days", "p90_days", "late_share").orderBy("customer_state")


def _order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, mean non-null review score) over current reviews; null when none."""
    r = inp.current_reviews(spark, data_dir, ["review_score"])
    return r.groupBy("order_id").agg(F.avg("review_score").alias("_score"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue, freight, mean order review score, late orders."""
    lines = inp.order_lines(spark, data_dir, ["seller_id", "order_id", "price", "freight_value"])
    base = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"))
    so = lines.select("seller_id", "order_id").distinct()
    o = inp.current_orders(spark, data_dir, [DELIVERED, ESTIMATE]).select(
        "order_id", (F.col(DELIVERED) > F.col(ESTIMATE)).alias("_late"))
    # A line whose order is missing has no score, even if a review names that order.
    per = so.join(o.join(_order_scores(spark, data_dir), "order_id", "left"), "order_id", "left")
    orders = per.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_score").alias("mean_review_score"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_orders"))
    return base.join(orders, "seller_id").select(
        "seller_id", "lines", "orders", "revenue", "freight", "mean_review_score", "late_orders")


def category_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per English category: orders, reviewed orders, mean order score, share of low scores."""
    lines = inp.order_lines(spark, data_dir, ["order_id", "product_id"])
    p = _categorised_products(spark, data_dir, "left").select("product_id", "product_category_name_english")
    lc = lines.join(p, "product_id", "left").select(
        "order_id", F.coalesce("product_category_name_english", F.lit("Unknown")).alias("category"))
    oc = lc.distinct().join(_order_scores(spark, data_dir), "order_id", "left")
    return oc.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_score").alias("reviewed_orders"),
        F.avg("_score").alias("mean_score"),
        F.try_divide(F.count(F.when(F.col("_score") < 3, F.lit(1))).cast("double"),
                     F.count("_score").cast("double")).alias("low_score_share")).orderBy("category")


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = inp.payments(spark, data_dir).where(F.col("payment_type").isNotNull())
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"), F.avg("payment_value").alias("mean_value"),
        F.avg("payment_installments").alias("mean_installments")).orderBy("payment_type")


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person (customer_unique_id): records, orders, first and last purchase."""
    o = inp.current_orders(spark, data_dir, ["customer_id", PURCHASE])
    c = inp.first_customers(spark, data_dir, ["customer_unique_id"])
    j = o.join(c, "customer_id")
    return j.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("records"), F.count(F.lit(1)).alias("orders"),
        F.min(PURCHASE).alias("first_purchase"), F.max(PURCHASE).alias("last_purchase"))


# ------------------------------------------------------------------- delivery

def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current order: actual and estimated delivery days, their difference, delay."""
    o = inp.current_orders(spark, data_dir, [PURCHASE, DELIVERED, ESTIMATE])
    return o.select("order_id", *delivery_columns(with_delay=True))


def delivery_columns(with_delay: bool = False):
    dt = ts.days_between(DELIVERED, PURCHASE)
    est = ts.days_between(ESTIMATE, PURCHASE)
    cols = [dt.alias("delivery_time"), est.alias("estimated_delivery_time"),
            (est - dt).alias("delivery_diff")]
    if with_delay:
        cols.append(ts.days_between(DELIVERED, ESTIMATE).alias("delivery_delay"))
    return cols


def _kept_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    o = inp.current_orders(spark, data_dir, [PURCHASE, DELIVERED, ESTIMATE])
    d = o.select(ts.days_between(DELIVERED, PURCHASE).alias("actual_days"),
                 ts.days_between(ESTIMATE, PURCHASE).alias("estimated_days"))
    return d.where(F.col("actual_days").isNotNull() & F.col("estimated_days").isNotNull()
                   & (F.col("actual_days") >= 0))


def delivery_time_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    v = _kept_deliveries(spark, data_dir).select(F.col("actual_days").cast("double").alias("value"))
    h = st.histogram(v, None, bins)
    med = st.quantile_columns(v, None, {"median_days": 0.5}, bounded=True)
    return (with_scalars(h, med)
             .select("bin", "lower", "upper", "count", "median_days").orderBy("bin"))


def estimated_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _kept_deliveries(spark, data_dir)
    return (d.groupBy("estimated_days", "actual_days").agg(F.count(F.lit(1)).alias("orders"))
             .orderBy("estimated_days", "actual_days"))


# ----------------------------------------------------- facts and correlations

def satisfaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current review: score, the order's delivery time and delay, and its line rollup.

    The line rollup is aggregated before it meets the reviews, so an order
    with two reviews does not double its totals.
    """
    o = inp.current_orders(spark, data_dir, [PURCHASE, DELIVERED, ESTIMATE]).select(
        "order_id", ts.days_between(DELIVERED, PURCHASE).alias("delivery_time"),
        ts.days_between(DELIVERED, ESTIMATE).alias("delivery_delay"))
    r = inp.current_reviews(spark, data_dir, ["review_score"])
    roll = order_item_rollup(spark, data_dir)
    j = r.join(o, "order_id").join(roll, "order_id")
    cols = ["review_score", "delivery_time", "delivery_delay", "total_price", "mean_freight", "item_count"]
    return j.select("order_id", "review_id", *cols).dropna(subset=cols)


FACT_MEASURES = ["review_score", "delivery_time", "delivery_delay", "total_price", "mean_freight", "item_count"]


def satisfaction_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = satisfaction_facts(spark, data_dir)
    return st.correlation_matrix(f, FACT_MEASURES, listwise=True)


def delivery_delay_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    f = satisfaction_facts(spark, data_dir)
    long_df = f.select("review_score", F.col("delivery_delay").cast("double").alias("value"))
    return _box_output(st.box_stats(long_df, "review_score", bounded=True), "review_score")


def delivery_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of delivery time, price, freight and weekend purchase over lines."""
    o = inp.current_orders(spark, data_dir, [PURCHASE, DELIVERED]).select(
        "order_id", ts.days_between(DELIVERED, PURCHASE).alias("delivery_time"),
        ts.is_weekend(PURCHASE).alias("is_weekend"))
    lines = inp.order_lines(spark, data_dir, ["order_id", "price", "freight_value"])
    j = lines.join(o, "order_id")
    return st.correlation_matrix(j, ["delivery_time", "price", "freight_value", "is_weekend"])


def product_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    p = inp.first_products(spark, data_dir, PRODUCT_MEASURES)
    return st.correlation_matrix(p, PRODUCT_MEASURES)


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_extremes(product_measure_correlations(spark, data_dir), 10)


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of current orders with product weight and every current review of the order.

    An order with n lines and r reviews gives n·r rows, as a line-level join
    to reviews does; aggregate lines first when totals per order are wanted.
    """
    o = inp.current_orders(spark, data_dir, [], parse=False)
    lines = inp.order_lines(spark, data_dir, ["order_id", "order_item_id", "product_id", "price", "freight_value"])
    p = inp.first_products(spark, data_dir, ["product_weight_g"])
    r = inp.current_reviews(spark, data_dir, ["review_score"], parse=False)
    j = o.join(lines, "order_id").join(p, "product_id", "left").join(r, "order_id", "left")
    return j.select("order_id", "order_item_id", "product_id", "price", "freight_value", "product_weight_g",
                    "review_id", "review_score")


def order_cohort_retention(spark: SparkSession, data_dir: str, windows=(90, 180, 365)) -> DataFrame:
    """Per first-purchase month: persons, and the share who order again within each window.

    A person (customer_unique_id) spans their customer records.  Their first
    purchase is their earliest valid purchase time; "again" is the earliest
    purchase strictly after it.  Two grouped aggregates (first, then next
    after first) keep every step a map-side-combined aggregate, however many
    orders one person holds.
    """
    o = inp.current_orders(spark, data_dir, ["customer_id", PURCHASE]).where(F.col(PURCHASE).isNotNull())
    c = inp.first_customers(spark, data_dir, ["customer_unique_id"])
    p = o.join(c, "customer_id").select("customer_unique_id", PURCHASE)
    first = p.groupBy("customer_unique_id").agg(F.min(PURCHASE).alias("_first"))
    nxt = (p.join(first, "customer_unique_id").where(F.col(PURCHASE) > F.col("_first"))
            .groupBy("customer_unique_id").agg(F.min(PURCHASE).alias("_next")))
    per = first.join(nxt, "customer_unique_id", "left")
    gap = ts.seconds_between("_next", "_first")
    aggs = [F.count(F.lit(1)).alias("persons")]
    for w in windows:
        aggs.append(F.avg(F.when(gap <= w * ts.SECONDS_PER_DAY, 1.0).otherwise(0.0)).alias(f"retained_{w}d"))
    return per.groupBy(ts.year_month("_first").alias("cohort_month")).agg(*aggs).orderBy("cohort_month")


def seller_delivery_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: how often lines reach the carrier after their shipping limit, and
    how often the customer then gets the order after the estimate.

    Lines (repeats removed) of current orders with a valid hand-over time and
    shipping limit.  late_handover_share is the share of such lines handed
    over after the limit; late_delivery_after_late_handover and
    late_delivery_after_on_time_handover are the shares of those lines whose
    order was delivered after its estimate (undelivered lines left out of
    both), null when the seller has no such line.
    """
    lines = inp.order_lines(spark, data_dir, ["order_id", "seller_id", "shipping_limit_date"]).select(
        "order_id", "seller_id", ts.parse_timestamp("shipping_limit_date").alias("_limit"))
    o = inp.current_orders(spark, data_dir, ["order_delivered_carrier_date", DELIVERED, ESTIMATE])
    j = lines.join(o, "order_id").where(F.col("_limit").isNotNull()
                                        & F.col("order_delivered_carrier_date").isNotNull())
    late_hand = F.col("order_delivered_carrier_date") > F.col("_limit")
    delivered = F.col(DELIVERED).isNotNull()
    late_dlv = F.when(delivered, (F.col(DELIVERED) > F.coalesce(F.col(ESTIMATE), F.col(DELIVERED))).cast("double"))
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(late_hand.cast("double")).alias("late_handover_share"),
        F.avg(F.when(late_hand, late_dlv)).alias("late_delivery_after_late_handover"),
        F.avg(F.when(~late_hand, late_dlv)).alias("late_delivery_after_on_time_handover"))


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review score over current reviews: reviews, share with a comment message,
    and the median and 90th percentile of message length in characters.

    Lengths are of whole messages (line breaks, accents and emoji included,
    counted as characters); whole-number lengths keep the exact percentile to
    one count per distinct length.
    """
    r = inp.current_reviews(spark, data_dir, ["review_score", "review_comment_message"], parse=False)
    r = r.where(F.col("review_score").isNotNull())
    base = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_comment_message").isNotNull().cast("double")).alias("comment_share"))
    lengths = r.where(F.col("review_comment_message").isNotNull()).select(
        "review_score", F.char_length("review_comment_message").cast("double").alias("value"))
    q = st.quantile_columns(lengths, "review_score", {"median_length": 0.5, "p90_length": 0.9}, bounded=True)
    return base.join(q, "review_score", "left").orderBy("review_score")


def freight_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route from seller state to customer state: lines, median freight, and freight as a share of the price."""
    lines = inp.order_lines(spark, data_dir, ["order_id", "seller_id", "price", "freight_value"])
    orders = inp.current_orders(spark, data_dir, ["customer_id"]).select("order_id", "customer_id")
    customers = inp.first_customers(spark, data_dir, ["customer_state"]).select("customer_id", "customer_state")
    sellers = read_table(spark, data_dir, "sellers").select("seller_id", "seller_state")
    return (lines.join(orders.join(customers, "customer_id"), "order_id").join(sellers, "seller_id")
            .groupBy("seller_state", "customer_state").agg(
                F.count(F.lit(1)).alias("lines"), F.percentile("freight_value", F.lit(0.5)).alias("median_freight"),
                F.try_divide(F.sum("freight_value"), F.sum("price")).alias("freight_share")))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and payment type: share of the month's paid orders, and mean installments."""
    months = _purchases(spark, data_dir).select("order_id", ts.year_month(PURCHASE).alias("year_month"))
    paid = inp.payments(spark, data_dir).join(months, "order_id")
    totals = paid.groupBy("year_month").agg(F.count_distinct("order_id").alias("_paid"))
    types = paid.groupBy("year_month", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.avg("payment_installments").alias("mean_installments"))
    return types.join(totals, "year_month").select(
        "year_month", "payment_type", "orders", (F.col("orders") / F.col("_paid")).alias("order_share"), "mean_installments")


# The stages of an order, each from one timestamp to the next.
FULFILMENT_STAGES = {"approval": (PURCHASE, "order_approved_at"), "handling": ("order_approved_at", "order_delivered_carrier_date"),
                     "transport": ("order_delivered_carrier_date", DELIVERED)}


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that orders spend in approval, handling and transport, per purchase month.

    Stages that end before they start are counted as reversed and left out of the
    quantiles.  Hours have as many distinct values as seconds, so the quantiles
    are those of the generic exact operator, not of one aggregate per group.
    """
    orders = inp.current_orders(spark, data_dir, [PURCHASE, "order_approved_at", "order_delivered_carrier_date", DELIVERED]) \
        .where(F.col(PURCHASE).isNotNull())
    spans = [F.struct(F.lit(stage).alias("stage"), ts.seconds_between(end, start).alias("seconds")) for stage, (start, end) in FULFILMENT_STAGES.items()]
    long_df = materialize(orders.select(ts.year_month(PURCHASE).alias("year_month"), F.inline(F.array(*spans))).where("seconds is not null"))
    keys = ["year_month", "stage"]
    counts = long_df.groupBy(*keys).agg(F.count("*").alias("orders"), F.count_if(F.col("seconds") < 0).alias("reversed"))
    hours = long_df.where("seconds >= 0").select(*keys, (F.col("seconds") / 3600).alias("value"))
    return counts.join(st.quantile_columns(hours, keys, {"median_hours": 0.5, "p90_hours": 0.9}), keys, "left") \
        .select(*keys, "orders", "reversed", "median_hours", "p90_hours").orderBy(*keys)
