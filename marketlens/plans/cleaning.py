"""Ingest, validation, cleaning and merge jobs over the raw tables.

Cleaned tables are written through :mod:`marketlens.sources.writers`, so a
rerun after a stop replaces each output whole and readers never see half a
table.  The current-orders and current-reviews tables are merged versions of
the change feeds: each run folds new rows into the last committed table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import is_valid_timestamp_text
from marketlens.operators import clean as cl
from marketlens.operators.dedup import distinct_rows, first_per_key, last_per_key, newest_per_key
from marketlens.plans import features as fe
from marketlens.plans import inputs as inp
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr
from marketlens.sources.catalog import (ORDER_TIMESTAMPS, PRODUCT_MEASURES, REVIEW_TIMESTAMPS, TABLE_COLUMNS,
                                        TABLES, data_columns, read_table, schema_of, table_path)

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created",
                  "approved"]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------- ingest

def load_catalog(spark: SparkSession, data_dir: str, names=TABLES, register: bool = True):
    """Read each table with its declared schema; report failures and go on.

    Returns (tables by name, status rows of name, status, rows and columns).
    A table with a missing or unreadable file, or whose columns or types differ
    from the declaration, is 'failed'.  Each table is counted by itself, which
    opens every one of its files, so a bad file fails its own table only.
    Loaded tables are registered as temporary views under their names.
    """
    tables, status = {}, []
    for name in names:
        try:
            found = spark.read.parquet(table_path(data_dir, name)).schema
            want = schema_of(name)
            same = [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in want.fields]
            if not same:
                raise ValueError(f"{name}: columns or types differ from the declaration")
            df = read_table(spark, data_dir, name)
            rows = df.count()
            tables[name] = df
            if register:
                df.createOrReplaceTempView(name)
            status.append((name, "loaded", rows, len(want.fields)))
        except Exception:
            status.append((name, "failed", None, None))
    return tables, status


def ingest_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expected table: loaded or failed, row count and column count."""
    _, status = load_catalog(spark, data_dir)
    return spark.createDataFrame(status, "table_name string, status string, row_count long, column_count int")


# ---------------------------------------------------------------- products

def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(read_table(spark, data_dir, "products", ordered=True), "product_id")


def _report_dir(spark: SparkSession, given: str | None, job: str) -> str:
    return given or f"{output_root(spark)}/reports/{job}"


def dedup_geolocation(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Distinct geolocation rows; writes a one-row report (rows_in, rows_out, removed)."""
    g = read_table(spark, data_dir, "geolocation")
    out = materialize(distinct_rows(g))
    rows_in, rows_out = g.count(), out.count()
    report = spark.createDataFrame([(rows_in, rows_out, rows_in - rows_out)], "rows_in long, rows_out long, removed long")
    wr.write_committed(report, _report_dir(spark, report_dir, "dedup_geolocation"))
    return out


def products_with_english_category(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First listing per product with its English category; writes the number of products left 'Unknown'."""
    p = inp.first_products(spark, data_dir, ["product_category_name"])
    cat = inp.first_categories(spark, data_dir)
    out = cl.enrich_lookup(p, cat, "product_category_name", "product_category_name_english", broadcast=True)
    out = materialize(out.select("product_id", "product_category_name", "product_category_name_english"))
    wr.write_committed(unknown_category_count(out), _report_dir(spark, report_dir, "products_with_english_category"))
    return out


def unknown_category_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("product_category_name_english") == "Unknown").alias("unknown_products"))


def impute_with_report(products: DataFrame):
    """Median-fill the seven product measures and default a null category.

    The measures are whole numbers (characters, photos, grams, centimetres)
    with a bounded range, so the exact median is one ``percentile``
    aggregate keeping a count per distinct value.  Returns (filled table,
    report of column_name, fill_value as text, filled nulls).
    """
    filled, report = fe.fill_with_median(products, PRODUCT_MEASURES, bounded=True)
    filled = cl.fill_constant(filled, ["product_category_name"])
    categories = products.agg(F.count_if(F.col("product_category_name").isNull()).alias("filled")) \
        .select(F.lit("product_category_name").alias("column_name"), F.lit("Unknown").alias("fill_value"), "filled")
    return filled, report.withColumn("fill_value", F.col("fill_value").cast("string")).unionByName(categories)


def impute_product_measures(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """First listing per product; measure nulls take the column median, null category 'Unknown'.

    Writes a report of each column's fill value and the nulls it filled.
    """
    filled, report = impute_with_report(materialize(inp.first_products(spark, data_dir)))
    wr.write_committed(report, _report_dir(spark, report_dir, "impute_product_measures"))
    return filled


# ---------------------------------------------------------------- validate

def order_violations(df: DataFrame) -> DataFrame:
    """Add ``reasons``: sorted distinct rule codes each row fails (empty when valid)."""
    status = F.lower(F.trim(F.col("order_status")))
    bad_ts = F.lit(False)
    for c in ORDER_TIMESTAMPS:
        bad_ts = bad_ts | F.coalesce(~is_valid_timestamp_text(c), F.lit(False))
    pur, dlv = F.col("_p"), F.col("_d")
    codes = F.array(
        F.when(~status.isin(ORDER_STATUSES) | status.isNull(), F.lit("bad_status")),
        F.when(bad_ts, F.lit("bad_timestamp")),
        F.when(pur.isNotNull() & dlv.isNotNull() & (dlv < pur), F.lit("delivered_before_purchase")),
        F.when((status == "delivered") & F.col("order_delivered_customer_date").isNull(),
               F.lit("missing_delivery_date")))
    x = df.withColumns({"_p": cl.parse_timestamp("order_purchase_timestamp"),
                        "_d": cl.parse_timestamp("order_delivered_customer_date")})
    return x.withColumn("reasons", F.array_sort(F.filter(codes, lambda c: c.isNotNull()))).drop("_p", "_d")


def validate_orders_split(spark: SparkSession, data_dir: str):
    """(passing rows typed with normalised status, quarantined rows with reasons)."""
    o = read_table(spark, data_dir, "market_orders")
    checked = order_violations(o)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    good = cl.coerce_timestamps(good.withColumn("order_status", F.lower(F.trim("order_status"))), ORDER_TIMESTAMPS)
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def validate_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write passing and quarantined rows; returns the quarantined: order_id, status as read, reasons."""
    out_dir = out_dir or output_root(spark) + "/validated_orders"
    good, bad = validate_orders_split(spark, data_dir)
    wr.write_committed(good, out_dir + "/passed")
    wr.write_committed(bad, out_dir + "/quarantined")
    return wr.read_committed(spark, out_dir + "/quarantined").select("order_id", "order_status", "reasons")


def write_validated_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and write as ``validate_orders``; returns counts (rows_in, passed, quarantined)."""
    out_dir = out_dir or output_root(spark) + "/validated_orders"
    validate_orders(spark, data_dir, out_dir)
    passed = wr.read_committed(spark, out_dir + "/passed").count()
    quarantined = wr.read_committed(spark, out_dir + "/quarantined").count()
    rows_in = read_table(spark, data_dir, "market_orders").count()
    return spark.createDataFrame([(rows_in, passed, quarantined)], "rows_in long, passed long, quarantined long")


def coerce_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    o = read_table(spark, data_dir, "market_orders").select("order_id", *ORDER_TIMESTAMPS)
    return cl.coerce_timestamps(o, ORDER_TIMESTAMPS)


# -------------------------------------------------------------------- clean

FIRST_KEYED = {"customers": "customer_id", "sellers": "seller_id", "products": "product_id"}


def clean_tables(spark: SparkSession, data_dir: str):
    """The cleaned tables (category_names folded into products) and per-table reports."""
    raw = {n: read_table(spark, data_dir, n, ordered=n in FIRST_KEYED or n == "category_names") for n in TABLES}
    parsed = {n: cl.coerce_timestamps(df, ORDER_TIMESTAMPS + REVIEW_TIMESTAMPS) for n, df in raw.items()}
    cleaned = {}
    for n, df in parsed.items():
        if n in FIRST_KEYED:
            cleaned[n] = first_per_key(df, FIRST_KEYED[n])
        elif n == "category_names":
            cleaned[n] = first_per_key(df, "product_category_name")
        else:
            cleaned[n] = distinct_rows(df)
    prods = cl.enrich_lookup(cleaned["products"], cleaned["category_names"], "product_category_name",
                             "product_category_name_english", broadcast=True)
    prods = materialize(prods.select(*[c for c, _ in TABLE_COLUMNS["products"]], "product_category_name_english"))
    cleaned["products"], fill_report = impute_with_report(prods)
    names = unknown_category_count(prods).select(
        F.lit("product_category_name_english").alias("column_name"), F.lit("Unknown").alias("fill_value"),
        F.col("unknown_products").alias("filled"))
    del cleaned["category_names"]
    return raw, cleaned, fill_report.unionByName(names)


def clean_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every raw table, write the eight cleaned tables, report rows before and after.

    ``<out_dir>/product_fills`` reports the values filled per product column,
    English category names included.
    """
    from concurrent.futures import ThreadPoolExecutor
    out_dir = out_dir or output_root(spark) + "/clean"
    raw, cleaned, fills = clean_tables(spark, data_dir)
    # The nine writes are independent jobs: submitting them together lets
    # the scheduler overlap them instead of running nine small jobs in turn.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: wr.write_committed(item[1], f"{out_dir}/{item[0]}"),
                      (cleaned | {"product_fills": fills}).items()))
    rows = [wr.read_committed(spark, f"{out_dir}/{n}").agg(F.count(F.lit(1)).alias("rows_out"))
            .select(F.lit(n).alias("table_name"), "rows_out") for n in cleaned]
    rows_in = _union([raw[n].agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(n).alias("table_name"), "rows_in")
                      for n in cleaned])
    return rows_in.join(_union(rows), "table_name").select("table_name", "rows_in", "rows_out")


# -------------------------------------------------------------------- merge

def merge_current(spark: SparkSession, feed: DataFrame, keys: list[str], target: str) -> DataFrame:
    """Fold a change feed into the current table at ``target``; returns the table as written.

    Within the feed the last row per key in arrival order wins; it then
    replaces the stored row of that key.  Applying the same feed twice, or a
    prefix and then the rest, gives the same table.
    """
    table = last_per_key(feed, keys)
    if wr.has_committed(spark, target):
        stored = wr.read_committed(spark, target)
        table = newest_per_key(stored.withColumn("_age", F.lit(0)).unionByName(table.withColumn("_age", F.lit(1))), keys, ["_age"])
    wr.write_committed(table, target)
    return wr.read_committed(spark, target).select(*data_columns(feed))


def _source_slot(data_dir: str) -> str:
    """A stable folder name per source folder, so feeds from different sources never mix."""
    import hashlib
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def upsert_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the order feed into the persistent current-orders table (every column as text)."""
    target = target or f"{output_root(spark)}/current_orders/{_source_slot(data_dir)}"
    feed = read_table(spark, data_dir, "market_orders", ordered=True)
    return merge_current(spark, feed, ["order_id"], target)


def merge_reviews(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge review versions into the persistent current-reviews table by (review_id, order_id)."""
    target = target or f"{output_root(spark)}/current_reviews/{_source_slot(data_dir)}"
    feed = read_table(spark, data_dir, "order_reviews", ordered=True)
    return merge_current(spark, feed, ["review_id", "order_id"], target)


# ---------------------------------------------------------------- features

def build_order_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the order feature table the model jobs read; returns it as written.

    ``<out_dir>_report`` holds the rows of each source table and of the result.
    """
    out_dir = out_dir or output_root(spark) + "/order_features"
    f = fe.order_features(spark, data_dir)
    wr.write_committed(f, out_dir)
    wr.write_committed(feature_table_report(spark, data_dir, out_dir), out_dir + "_report")
    return wr.read_committed(spark, out_dir)


def feature_table_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Input rows of the four source tables and output rows of the written feature table."""
    parts = [read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in ["market_orders", "order_lines", "products", "order_reviews"]]
    parts.append(wr.read_committed(spark, out_dir).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("order_features").alias("table_name"), "rows"))
    return _union(parts)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning changes per column: timestamps lost over all rows, and product measures and categories filled.

    Products count once, by their first listing.  Always one row per column that
    cleaning can change, also where it changed nothing.
    """
    parts = []
    for name, cols in (("market_orders", ORDER_TIMESTAMPS), ("order_reviews", REVIEW_TIMESTAMPS)):
        lost = read_table(spark, data_dir, name).agg(*[F.count_if(~is_valid_timestamp_text(c)).alias(c) for c in cols])
        parts.append(lost.select(F.inline(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit("unparsed").alias("change"),
                                                             F.col(c).alias("changed"), F.lit(None).cast("double").alias("fill_value")) for c in cols]))))
    products = inp.first_products(spark, data_dir, ["product_category_name", *PRODUCT_MEASURES])
    # The lookup is a fixed-size dimension (one row per category key).
    named = F.broadcast(inp.first_categories(spark, data_dir).select("product_category_name", F.lit(True).alias("named")))
    products = products.join(named, "product_category_name", "left")
    # Measures are whole numbers of a bounded range, so exact medians keep few distinct values.
    row = products.agg(*[F.when(F.count(c) > 0, F.count_if(F.col(c).isNull())).otherwise(0).alias(f"n_{c}") for c in PRODUCT_MEASURES],
                       *[F.median(c).alias(f"m_{c}") for c in PRODUCT_MEASURES],
                       F.count_if(F.col("product_category_name").isNull()).alias("category"), F.count_if(F.col("named").isNull()).alias("english"))
    fills = [(c, "median", F.col(f"n_{c}"), F.col(f"m_{c}")) for c in PRODUCT_MEASURES]
    fills += [("product_category_name", "unknown", F.col("category"), F.lit(None)), ("product_category_name_english", "unknown", F.col("english"), F.lit(None))]
    parts.append(row.select(F.inline(F.array(*[F.struct(F.lit("products").alias("table_name"), F.lit(c).alias("column_name"), F.lit(change).alias("change"),
                                                        n.cast("long").alias("changed"), value.cast("double").alias("fill_value"))
                                               for c, change, n, value in fills]))))
    return _union(parts)
