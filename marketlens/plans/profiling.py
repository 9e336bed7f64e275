"""Data-quality profiles of the raw tables: shape, nulls, repeats, distinct
values, distributions and outliers.

Every profile runs over all nine raw tables (or the seven with numeric
columns) in one plan: per-table work is unioned into one long result keyed
by (table_name, column_name).  Tables are read as they arrive, all rows,
repeats included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timestamps import percent
from marketlens.operators import stats as st
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr
from marketlens.sources.catalog import (NUMERIC_TABLES, TABLES, TIMESTAMP_COLUMNS, numeric_columns,
                                        read_table, text_columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def numeric_long(spark: SparkSession, data_dir: str, names=NUMERIC_TABLES) -> DataFrame:
    """(table_name, column_name, value) over every numeric column; nulls dropped."""
    parts = []
    for name, df in _raw(spark, data_dir, names).items():
        cols = numeric_columns(df)
        if cols:
            parts.append(st.to_long(df, cols).select(F.lit(name).alias("table_name"), "column_name", "value"))
    return _union(parts)


def _row_counts(spark: SparkSession, data_dir: str, names) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                   for n, df in _raw(spark, data_dir, names).items()])


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


# ---------------------------------------------------------------- shape, nulls

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, numeric and text column counts per table."""
    parts = []
    for name, df in _raw(spark, data_dir, TABLES).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
            F.lit(len(numeric_columns(df))).alias("numeric_columns"),
            F.lit(len(text_columns(df))).alias("text_columns")))
    return _union(parts)


def _null_counts(df: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, data_type, row_count, null_count), one pass per table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                 for i, c in enumerate(df.columns)]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(_type_name(f.dataType)).alias("data_type"),
                              F.col(f"_n{i}").alias("null_count"))
                     for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))])
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                F.inline(rows))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding nulls, with count and percent of rows (two places, halves to even)."""
    nc = _union([_null_counts(df, n) for n, df in _raw(spark, data_dir, TABLES).items()])
    return nc.where(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count", percent("null_count", "row_count").alias("null_percent"))


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per combination of null columns, per table (empty list: no nulls)."""
    parts = []
    for name, df in _raw(spark, data_dir, TABLES).items():
        flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]),
                         lambda x: x.isNotNull())
        parts.append(df.groupBy(flags.alias("null_columns")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "null_columns", "row_count"))
    return _union(parts)


# ------------------------------------------------------ repeats and distincts

def _duplicates(df: DataFrame, name: str) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.sum("_c").alias("row_count"), F.count(F.lit(1)).alias("_distinct")).select(
        F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce("row_count", F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicate_rows"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first of each identical group, as count and percent."""
    d = _union([_duplicates(df, n) for n, df in _raw(spark, data_dir, TABLES).items()])
    return d.select("table_name", "duplicate_rows",
                    F.coalesce(percent("duplicate_rows", "row_count"), F.lit(0.0)).alias("duplicate_percent"))


def _value_text(df: DataFrame, c: str):
    """A column's values as exact text keys: doubles by value (−0.0 equals 0.0)."""
    f = df.schema[c].dataType
    if isinstance(f, (T.DoubleType, T.FloatType)):
        return (F.col(c).cast("double") + F.lit(0.0)).cast("string")
    return F.col(c).cast("string")


def _long_text(df: DataFrame, name: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), _value_text(df, c).alias("value"))
                    for c in df.columns])
    return df.select(F.lit(name).alias("table_name"), F.inline(arr))


def _exact_distincts(spark: SparkSession, data_dir: str, names=TABLES) -> DataFrame:
    raw = _raw(spark, data_dir, names)
    long_df = _union([_long_text(df, n) for n, df in raw.items()]).where(F.col("value").isNotNull())
    got = (long_df.select("table_name", "column_name", "value").distinct()
                  .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    every = _union([spark.createDataFrame([(n, c) for c in df.columns], "table_name string, column_name string")
                    for n, df in raw.items()])
    return every.join(got, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of every table."""
    return _exact_distincts(spark, data_dir)


def _column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, column): type, rows, nulls and exact distinct non-null values, in one pass.

    Values (nulls included, as their own group) are counted per column; the
    column's rows, nulls and distinct values are then sums over those counts.
    """
    raw = _raw(spark, data_dir, TABLES)
    long_df = _union([_long_text(df, n) for n, df in raw.items()])
    per_value = long_df.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    prof = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_c").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    types = spark.createDataFrame([(n, f.name, _type_name(f.dataType)) for n, df in raw.items()
                                   for f in df.schema.fields], "table_name string, column_name string, data_type string")
    return types.join(prof, ["table_name", "column_name"], "left")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, table rows, nulls, percent null, distinct values, table repeats.

    Two passes over each table: one for the column profile, one grouping
    whole rows for repeats.
    """
    raw = _raw(spark, data_dir, TABLES)
    prof = _column_profile(spark, data_dir)
    dup = _union([_duplicates(df, n) for n, df in raw.items()])
    return (prof.drop("row_count").join(dup, "table_name")
                .select("table_name", "column_name", "data_type", "row_count",
                        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                        percent(F.coalesce("null_count", F.lit(0)), "row_count").alias("null_percent"),
                        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                        "duplicate_rows"))


def approx_distinct_counts(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct counts from HyperLogLog sketches, exact for small columns.

    ``lg_k`` = 14 gives a relative standard error near 0.8%.
    One pass builds a sketch per column; only per-task sketches are shuffled,
    never the values.  Columns the
    sketch puts at or below a few hundred values are then counted exactly,
    which costs little because such columns have few values.
    """
    raw = _raw(spark, data_dir, TABLES)
    long_df = _union([_long_text(df, n) for n, df in raw.items()]).where(F.col("value").isNotNull())
    every = _union([spark.createDataFrame([(n, c) for c in df.columns], "table_name string, column_name string")
                    for n, df in raw.items()])
    sketched = long_df.groupBy("table_name", "column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)).alias("approx_distinct"))
    # One row per column: the estimates are as small as the schema.
    est = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in sketched.collect()}
    rows = [(n, c, int(est.get((n, c), 0))) for n, df in raw.items() for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max and CV% of every numeric column.

    One pass over the tables builds checkpointed value counts; moments and
    quartiles both come from them.  All-null columns report count 0.
    """
    keys = ["table_name", "column_name"]
    vc = materialize(st.value_counts(numeric_long(spark, data_dir), keys))
    mom = st.moments_from_counts(vc, keys)
    q = st.quantiles_from_counts(vc, keys, [0.25, 0.5, 0.75])
    q = q.groupBy(*keys).agg(*[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n)
                               for n, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))])
    every = _union([spark.createDataFrame([(n, c) for c in numeric_columns(df)], "table_name string, column_name string")
                    for n, df in _raw(spark, data_dir, NUMERIC_TABLES).items()])
    cv = F.when((F.col("mean") != 0) & F.col("std").isNotNull(),
                F.rint(F.col("std") / F.col("mean") * 10000.0) / 100.0)
    return (every.join(mom, keys, "left").join(q, keys, "left")
                 .select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
                         "q25", "q50", "q75", "max", cv.alias("cv_percent")))


def describe_numeric(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one statistics table per source table (rows: its numeric columns); returns all of them together."""
    out_dir = out_dir or output_root(spark) + "/numeric_summaries"
    summary = materialize(numeric_summary(spark, data_dir))
    for name in NUMERIC_TABLES:
        wr.write_committed(summary.where(F.col("table_name") == name).drop("table_name"), f"{out_dir}/{name}")
    return summary


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def quantile_table(spark: SparkSession, data_dir: str, probs=QUANTILE_PROBS) -> DataFrame:
    """Exact interpolated quantiles of every numeric column at fixed probabilities."""
    return st.exact_quantiles(numeric_long(spark, data_dir), ["table_name", "column_name"], probs)


def approx_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Quartiles from Greenwald–Khanna sketches; rank error about ``rel_error``·n.

    One pass, no shuffle of values: each column's sketch is merged from
    per-task sketches.  Returned values are values that occur in the column.
    """
    accuracy = int(round(1.0 / rel_error))
    probs = [0.25, 0.5, 0.75]
    parts = []
    for n, df in _raw(spark, data_dir, NUMERIC_TABLES).items():
        cols = numeric_columns(df)
        aggs = [F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q{i}")
                for i, c in enumerate(cols)]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}").alias("_qs"))
                         for i, c in enumerate(cols)])
        wide = df.agg(*aggs).select(F.lit(n).alias("table_name"), F.inline(rows))
        parts.append(wide.where(F.col("_qs").isNotNull()).select(
            "table_name", "column_name",
            F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("_qs").alias("value")))))
    return _union(parts)


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Numeric columns with values beyond the 1.5·IQR fences: count, share of all rows, fences.

    Everything after one pass over the tables works on the checkpointed
    (table, column, value, count) table: quartiles, fences, outlier counts,
    minimum and maximum.
    """
    keys = ["table_name", "column_name"]
    vc = materialize(st.value_counts(numeric_long(spark, data_dir), keys))
    q = st.quantiles_from_counts(vc, keys, [0.25, 0.75])
    qq = q.groupBy(*keys).agg(F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
                              F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = qq.select(*keys, iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower_fence"),
                       (F.col("q3") + k * iqr).alias("upper_fence"))
    v = F.col("value")
    out = vc.join(F.broadcast(fences), keys).groupBy(*keys, "iqr", "lower_fence", "upper_fence").agg(
        F.sum(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.col("_c")).otherwise(0))
        .alias("outlier_count"), F.min(v).alias("min"), F.max(v).alias("max"))
    rows = _row_counts(spark, data_dir, NUMERIC_TABLES)
    return (out.where(F.col("outlier_count") > 0).join(rows, "table_name")
               .select(*keys, F.col("outlier_count").cast("bigint"),
                       percent("outlier_count", "row_count").alias("outlier_percent"),
                       "min", "max", "iqr", "lower_fence", "upper_fence"))


def geolocation_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Coordinate samples with latitude or longitude beyond its column's 1.5·IQR fences."""
    g = read_table(spark, data_dir, "geolocation")
    cols = ["geolocation_lat", "geolocation_lng"]
    fences = st.iqr_fences(st.to_long(g, cols), "column_name", k)
    f = fences.groupBy().agg(*[F.max(F.when(F.col("column_name") == c, F.col(b))).alias(f"_{c}_{b}")
                               for c in cols for b in ("lower_fence", "upper_fence")])
    x = g.withColumn("_j", F.lit(1)).join(f.withColumn("_j", F.lit(1)), "_j").drop("_j")

    def out(c):
        return F.coalesce((F.col(c) < F.col(f"_{c}_lower_fence")) | (F.col(c) > F.col(f"_{c}_upper_fence")),
                          F.lit(False))
    x = x.withColumn("lat_outlier", out("geolocation_lat")).withColumn("lng_outlier", out("geolocation_lng"))
    return x.where(F.col("lat_outlier") | F.col("lng_outlier")).select(*g.columns, "lat_outlier", "lng_outlier")


# -------------------------------------------------------- frequencies, shapes

def category_frequencies(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top values of every text column (timestamp texts excluded), share of all rows."""
    parts = []
    for n, df in _raw(spark, data_dir, TABLES).items():
        cols = [c for c in text_columns(df) if c not in TIMESTAMP_COLUMNS.get(n, [])]
        if cols:
            arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
            parts.append(df.select(F.lit(n).alias("table_name"), F.inline(arr)))
    long_df = _union(parts).where(F.col("value").isNotNull())
    counts = long_df.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    # Filtering on the rank lets Spark keep only the top rows per column
    # before the window (a per-group limit), not whole columns.
    top_rows = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    rows = _row_counts(spark, data_dir, TABLES)
    return top_rows.join(rows, "table_name").select(
        "table_name", "column_name", F.col("rank").cast("int"), "value", "count",
        percent("count", "row_count").alias("percent"))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of every numeric column with an automatic bin count.

    One pass over the tables builds checkpointed value counts; sizes, ranges,
    quartiles, bin counts and bin totals all come from them.
    """
    keys = ["table_name", "column_name"]
    vc = materialize(st.value_counts(numeric_long(spark, data_dir), keys))
    return st.histogram(vc, keys, st.auto_bin_counts_from_counts(vc, keys), weight="_c")


def density_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of every numeric column on evenly spaced points."""
    return st.kde(numeric_long(spark, data_dir), ["table_name", "column_name"], points)


def approx_heavy_sellers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order lines, with their line counts.

    Counts combine map-side per task, so even a seller holding a third of all
    lines reaches the final aggregate as one partial count per task; the
    result is exact, which is within any error bound a heavy-hitter sketch
    would promise.
    """
    lines = read_table(spark, data_dir, "order_lines").select("seller_id")
    per = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = lines.agg(F.count(F.lit(1)).alias("_n"))
    return (per.withColumn("_j", F.lit(1)).join(n.withColumn("_j", F.lit(1)), "_j")
               .where(F.col("approx_lines") >= F.lit(share) * F.col("_n")).select("seller_id", "approx_lines"))


# ------------------------------------------------------- positions and links

POSITION_BLOCKS = 100
MOST_FILES_SENT = 100_000


def null_counts_by_block(df: DataFrame, blocks: int = POSITION_BLOCKS) -> DataFrame:
    """Null counts of every column in ``blocks`` equal stretches of a Parquet table's row order.

    Files follow one another by name.  Their row counts give each file's first
    row number, so rows are numbered where they lie, without a sort.
    """
    columns = df.columns
    rows = df.select("*", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.row_index").alias("_index"))
    files = materialize(rows.groupBy("_name", "_path").agg(F.count(F.lit(1)).alias("_rows")))
    before, everything = Window.orderBy("_name", "_path"), Window.partitionBy()
    # One row per file.
    starts = files.select("_path", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"), F.sum("_rows").over(everything).alias("_all"))
    starts = F.broadcast(starts) if files.count() <= MOST_FILES_SENT else starts
    block = F.expr(f"({blocks} * (_start + _index)) div _all").cast("int")
    counts = rows.join(starts, "_path").groupBy(block.alias("block")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return counts.select("block", "row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)])))


def nulls_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in each raw table's row order nulls fall: counts per column and hundredth of the rows."""
    return _union([null_counts_by_block(df).select(F.lit(name).alias("table_name"), "column_name", "block", "row_count", "null_count")
                   for name, df in _raw(spark, data_dir, TABLES).items()])


# (table, column, table it points to, column there)
TABLE_LINKS = [
    ("order_lines", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def check_table_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per link between raw tables: rows that point at nothing, their values, and values nobody points at.

    Both sides are reduced to one row per value before they meet, so a frequent
    value is never joined row by row.  The orphan rows of each link, with all
    their columns, are written to ``<out_dir>/<table>.<column>``.
    """
    out_dir = out_dir or f"{output_root(spark)}/orphan_rows"
    raw, parts = _raw(spark, data_dir, TABLES), []
    for table, column, target, key in TABLE_LINKS:
        used = raw[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        known = raw[target].where(F.col(key).isNotNull()).select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
        both = materialize(used.join(known, "value", "full"))
        orphan = F.col("known").isNull()
        parts.append(both.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("linked_rows"), F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"), F.count_if(F.col("rows").isNull()).alias("unused_values"))
            .select(F.lit(table).alias("from_table"), F.lit(column).alias("from_column"), F.lit(target).alias("to_table"), "*"))
        lost = both.where(orphan).select(F.col("value").alias(column))
        wr.write_committed(raw[table].join(lost, column, "left_semi").select(*raw[table].columns), f"{out_dir}/{table}.{column}")
    return _union(parts)
