"""Declared schemas of the nine marketplace tables and the scans that read them.

Tables arrive raw, as exported: text timestamps, repeated rows, several
versions of one order or review.  Which version is current is decided by
arrival order, i.e. row order inside a file, so every scan can carry the
file's path and the row's index within it (Parquet ``_metadata``).  Those two
columns give a total order per file that survives any split of the file into
tasks, which ``row_number()`` over an unordered scan would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# Column names and types of each raw table, in file column order.  The
# misspelt ``lenght`` columns are the export's own names.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "market_orders": [
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)],
    "order_lines": [
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)],
    "order_reviews": [
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)],
    "order_payments": [
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)],
    "products": [
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)],
    "customers": [
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)],
    "sellers": [
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)],
    "geolocation": [
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)],
    "category_names": [
        ("product_category_name", S), ("product_category_name_english", S)],
}

TABLES = list(TABLE_COLUMNS)

# Tables with numeric columns (category_names and market_orders have none).
NUMERIC_TABLES = ["order_lines", "order_reviews", "order_payments", "products",
                  "customers", "sellers", "geolocation"]

# Text columns that hold timestamps, per table.
ORDER_TIMESTAMPS = ["order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"]
REVIEW_TIMESTAMPS = ["review_creation_date", "review_answer_timestamp"]
TIMESTAMP_COLUMNS = {"market_orders": ORDER_TIMESTAMPS, "order_reviews": REVIEW_TIMESTAMPS}

# The seven product size and text measures.
PRODUCT_MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm"]

# Columns added by ordered scans: source file and zero-based row index in it.
FILE_COL, ROW_COL = "_file", "_row"


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in TABLE_COLUMNS[name]])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Scan one raw table with its declared schema.

    With ``ordered=True`` two columns give arrival order: ``_file`` (source
    path) and ``_row`` (row index within that file).  They come from Parquet
    metadata, so they cost no extra pass and stay correct however the file
    is split across tasks.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    if ordered:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                       F.col("_metadata.row_index").alias(ROW_COL))
    return df


def read_tables(spark: SparkSession, data_dir: str, names=None, ordered: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n, ordered) for n in (names or TABLES)}


def numeric_columns(df: DataFrame) -> list[str]:
    """Int, long, float, double and decimal columns (booleans and timestamps excluded)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not f.name.startswith("_")]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and not f.name.startswith("_")]


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without the arrival-order columns."""
    return [c for c in df.columns if c not in (FILE_COL, ROW_COL)]
