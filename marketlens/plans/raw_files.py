"""Loading the marketplace's raw CSV exports, with and without declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import output_root
from marketlens.sources import csv
from marketlens.sources import writers as wr

# The exports that the order feature table is built from.
FEATURE_SOURCES = ["market_orders", "order_lines", "products", "order_reviews"]


def load_raw_tables(spark: SparkSession, csv_folder: str, report_dir: str | None = None) -> dict[str, DataFrame]:
    """The four tables behind the order features, read from ``<csv_folder>/<name>.csv`` with declared types.

    The five order timestamps and two review timestamps are parsed.  Writes a
    report of each loaded table's rows and columns.
    """
    tables = {name: csv.read_csv_typed(spark, f"{csv_folder.rstrip('/')}/{name}.csv", name) for name in FEATURE_SOURCES}
    sizes = [(name, df.count(), len(df.columns)) for name, df in tables.items()]
    wr.write_committed(spark.createDataFrame(sizes, "table_name string, row_count long, column_count int"),
                       report_dir or f"{output_root(spark)}/reports/load_raw_tables")
    return tables


def load_folder(spark: SparkSession, csv_folder: str) -> tuple[dict[str, DataFrame], DataFrame, dict[str, str]]:
    """Load every CSV table in a folder whose names and columns are unknown.

    Returns the tables, with number columns as double; a report with a row per
    table and column (table_name, column_name, kind 'number' or 'text', row_count,
    non_null); and the error of each table that can't be read.  A column without
    any value counts as numbers.
    """
    texts, failed = csv.discover_catalog(spark, csv_folder)
    tables, rows = {}, []
    for name, text in texts.items():
        try:
            count, kinds = csv.column_kinds(text)
        except Exception as error:
            failed[name] = str(error).splitlines()[0]
            continue
        tables[name] = csv.numbers_as_double(text, kinds)
        rows += [(name, c, "number" if number else "text", count, some) for c, (some, number) in kinds.items()]
    report = spark.createDataFrame(rows, "table_name string, column_name string, kind string, row_count long, non_null long")
    return tables, report, failed


def profile_folder(spark: SparkSession, csv_folder: str, report_dir: str | None = None) -> DataFrame:
    """The report of ``load_folder``; tables that can't be read are written to a report of their own."""
    _, report, failed = load_folder(spark, csv_folder)
    wr.write_committed(spark.createDataFrame(list(failed.items()), "table_name string, error string"),
                       report_dir or f"{output_root(spark)}/reports/unreadable_csv")
    return report
