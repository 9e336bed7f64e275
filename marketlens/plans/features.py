"""The order feature table and the labels, splits and folds the model jobs use.

One row per order that has a line, built from current orders, deduplicated
lines, first product listings and current reviews.  Totals follow a join of
every line to every review of its order, so an order with two reviews counts
each line twice in ``price`` and ``items_count``; the model jobs were fitted
on features defined this way.  ``fanout=False`` gives true totals.

Splits and folds are reproducible from a seed and the order ids alone: each
order gets a rank from ``xxhash64(seed, salt, order_id)``, never from row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import timestamps as ts
from marketlens.operators import stats as st
from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import DELIVERED, ESTIMATE, PURCHASE
from marketlens.session import materialize

FEATURE_COLUMNS = ["order_id", "delivery_time", "estimated_delivery_time", "delivery_diff", "review_score",
                   "review_delay", "price", "freight_value", "product_weight_g", "product_length_cm",
                   "product_height_cm", "product_width_cm", "items_count"]
SIZE_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
MEDIAN_FILLED = ["review_score", "review_delay"]


def fill_with_median(df: DataFrame, cols: list[str], bounded: bool = True) -> tuple[DataFrame, DataFrame]:
    """Nulls of ``cols`` take the column's exact median over ``df``.

    Returns (filled table, report of column, fill_value, filled).  A column
    with no value stays null.
    """
    long_df = st.to_long(df, cols)
    med = st.exact_quantiles(long_df, "column_name", [0.5], bounded=bounded)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    wide = med.groupBy().agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_m_{c}")
                               for c in cols])
    out = df.withColumn("_j", F.lit(1)).join(wide.withColumn("_j", F.lit(1)), "_j", "left")
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")) for c in cols})
    out = out.select(*df.columns)
    report = (wide.withColumn("_j", F.lit(1)).join(nulls.withColumn("_j", F.lit(1)), "_j")
                  .select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(f"_m_{c}").alias("fill_value"),
                                                      F.col(c).cast("bigint").alias("filled")) for c in cols]))))
    return out, report


def order_features(spark: SparkSession, data_dir: str, fanout: bool = True, fill: bool = True,
                   purchase: bool = False) -> DataFrame:
    """One feature row per order with at least one line (see the module notes).

    The line-by-review fan-out is computed without materialising it: an
    order with n lines and r reviews contributes every line r times and
    every review n times, so sums over the fanned-out rows are r × the line
    sums, counts are n × max(r, 1), and means are unchanged.  Lines and
    reviews are aggregated per order first and meet only as one row each,
    and every join is on ``order_id``, so one partitioning serves them all.
    ``purchase`` keeps the purchase time as the last column.
    """
    cols = [*FEATURE_COLUMNS, PURCHASE] if purchase else FEATURE_COLUMNS
    o = inp.current_orders(spark, data_dir, [PURCHASE, DELIVERED, ESTIMATE])
    lines = inp.order_lines(spark, data_dir, ["order_id", "product_id", "price", "freight_value"])
    prods = inp.first_products(spark, data_dir, SIZE_MEASURES)
    rev = inp.current_reviews(spark, data_dir, ["review_score", "review_creation_date"])
    dt = ts.days_between(DELIVERED, PURCHASE)
    est = ts.days_between(ESTIMATE, PURCHASE)
    odf = o.select("order_id", PURCHASE, dt.alias("delivery_time"), est.alias("estimated_delivery_time"),
                   (est - dt).alias("delivery_diff"))
    per_line = lines.join(prods, "product_id", "left")
    la = per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_price"), F.avg("freight_value").alias("freight_value"),
        *[F.avg(c).alias(c) for c in SIZE_MEASURES])
    ra = (rev.join(odf.select("order_id", PURCHASE), "order_id")
             .withColumn("_delay", ts.days_between("review_creation_date", PURCHASE))
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_r"), F.avg("review_score").alias("review_score"),
                                      F.avg("_delay").alias("review_delay")))
    j = odf.join(la, "order_id").join(ra, "order_id", "left")
    mult = F.greatest(F.coalesce(F.col("_r"), F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    agg = j.select("order_id", "delivery_time", "estimated_delivery_time", "delivery_diff",
                   F.col("review_score").cast("double"), F.col("review_delay").cast("double"),
                   (F.col("_price") * mult).alias("price"), "freight_value", *SIZE_MEASURES,
                   (F.col("_n") * mult).cast("bigint").alias("items_count"), PURCHASE)
    agg = agg.select(*cols)
    if fill:
        # The medians need the whole aggregate first; checkpointing it in the
        # shared folder keeps the joins from being planned and run again.
        agg, _ = fill_with_median(materialize(agg), MEDIAN_FILLED)
    return agg.select(*cols)


# ------------------------------------------------------------- labels, splits

def satisfaction_labels(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """satisfied = 1 when the order's (filled) review score ≥ ``threshold``."""
    f = order_features(spark, data_dir).where(F.col("review_score").isNotNull())
    return label_satisfaction(f, threshold).select("order_id", "satisfied")


def label_satisfaction(features: DataFrame, threshold: float = 4.0) -> DataFrame:
    return features.where(F.col("review_score").isNotNull()).withColumn(
        "satisfied", (F.col("review_score") >= threshold).cast("int"))


def hash_rank_key(key: str, seed: int, salt: str):
    """A reproducible pseudo-random sort key from the seed, a salt and the row key."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key))


def assign_holdout(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                   stratify: str | None = None, salt: str = "holdout") -> DataFrame:
    """Add ``split`` = 'train'/'test' with ceil(test_size·n) test rows.

    Within each stratum the test count is the floor or ceiling of
    test_size × its size, chosen so the total is exactly ceil(test_size·n)
    (largest remainders first).  Rows are ranked by a seeded hash of the
    key inside each stratum; ranks are computed per hash-range bucket with a
    broadcast of cumulative bucket totals, so no stratum is sorted in one task.
    Strata are class labels, so their quotas are few and broadcast.
    """
    x = df.withColumn("_h", hash_rank_key(key, seed, salt))
    if not stratify:
        x = x.withColumn("_s", F.lit(0))
        strata_col = "_s"
    else:
        strata_col = stratify
    ranked = rank_within(x, strata_col, "_h", key)
    sizes = ranked.groupBy(strata_col).agg(F.count(F.lit(1)).alias("_sz"))
    quota = _stratum_quota(sizes, strata_col, test_size)
    out = ranked.join(F.broadcast(quota), strata_col).withColumn(
        "split", F.when(F.col("_rk") < F.col("_q"), F.lit("test")).otherwise(F.lit("train")))
    return out.select(*df.columns, "split")


def _stratum_quota(sizes: DataFrame, strata_col: str, test_size: float) -> DataFrame:
    """Test rows per stratum: floor(t·size) plus one for the largest remainders until
    the total reaches ceil(t·n).  Strata are few (class labels), so one window is cheap."""
    t = float(test_size)
    base = sizes.withColumn("_fl", F.floor(F.col("_sz") * t).cast("bigint")) \
                .withColumn("_rem", F.col("_sz") * t - F.col("_fl"))
    tot = base.agg(F.sum("_sz").alias("_n"), F.sum("_fl").alias("_fls"))
    w = Window.orderBy(F.col("_rem").desc(), F.col(strata_col).asc())
    b = base.withColumn("_ord", F.row_number().over(w)).withColumn("_j", F.lit(1)) \
            .join(tot.withColumn("_j", F.lit(1)), "_j")
    need = F.ceil(F.col("_n") * t) - F.col("_fls")
    return b.select(strata_col, (F.col("_fl") + F.when(F.col("_ord") <= need, 1).otherwise(0)).alias("_q"))


ROWS_PER_RANK_BUCKET = 1_000_000


def rank_within(df: DataFrame, group: str, order: str, tie: str, buckets: int | None = None) -> DataFrame:
    """Add ``_rk``, the zero-based rank by (order, tie) within ``group``.

    Rows are spread over hash-range buckets of ``order`` (a 64-bit hash, so
    buckets are even); each bucket is ranked in its own task and shifted by
    the total of the buckets before it.  By default there are enough buckets
    for about a million rows each, so no task ranks more than that.
    """
    if buckets is None:
        n = df.count()
        buckets = max(64, -(-n // ROWS_PER_RANK_BUCKET))
    b = F.floor((F.col(order).cast("double") + 9.223372036854776e18) / (1.8446744073709552e19 / buckets))
    x = df.withColumn("_b", F.least(F.greatest(b.cast("int"), F.lit(0)), F.lit(buckets - 1)))
    tot = x.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    wt = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.withColumn("_off", F.coalesce(F.sum("_bc").over(wt), F.lit(0))).drop("_bc")
    wi = Window.partitionBy(group, "_b").orderBy(order, tie)
    return (x.withColumn("_rk0", F.row_number().over(wi) - 1).join(off, [group, "_b"])
             .withColumn("_rk", F.col("_rk0") + F.col("_off")).drop("_rk0", "_off", "_b"))


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, salt: str = "folds") -> DataFrame:
    """Add ``fold`` 0..k−1: rank by a seeded hash, fold = rank mod k (sizes differ by ≤ 1)."""
    x = df.withColumn("_h", hash_rank_key(key, seed, salt)).withColumn("_s", F.lit(0))
    ranked = rank_within(x, "_s", "_h", key)
    return ranked.withColumn("fold", (F.col("_rk") % k).cast("int")).select(*df.columns, "fold")


def satisfaction_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = satisfaction_labels(spark, data_dir)
    return assign_holdout(lab, "order_id", 0.2, 42, stratify="satisfied").select("order_id", "satisfied", "split")


def delivery_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_features(spark, data_dir).where(F.col("delivery_time").isNotNull()).select("order_id")
    return assign_holdout(f, "order_id", 0.2, 42).select("order_id", "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = satisfaction_labels(spark, data_dir)
    return assign_folds(lab, "order_id", 5, 42).select("order_id", "fold")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time in 50 bins; review score in one bin per distinct value."""
    f = order_features(spark, data_dir)
    dt = st.histogram(st.to_long(f, ["delivery_time"]), "column_name", 50)
    rs_long = st.to_long(f, ["review_score"])
    nb = rs_long.groupBy("column_name").agg(F.count_distinct("value").alias("_nb"))
    rs = st.histogram(rs_long, "column_name", nb)
    return dt.unionByName(rs).select(F.col("column_name").alias("feature"), "bin", "lower", "upper", "count")
