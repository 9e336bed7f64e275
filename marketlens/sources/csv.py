"""CSV sources and sinks for catalogs exported as text files.

Every column is first read as text, so that each character of a quoted field
comes back: quotes, backslashes, white space and line breaks.  Null tokens then
become null, and only what is left decides whether a column holds numbers.
Quoted line breaks keep Spark from splitting a file, so each file is read by one
task; ``write_catalog`` bounds the rows of a file for that reason.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.sources.catalog import TIMESTAMP_COLUMNS, schema_of

# Fields that stand for a missing value, besides empty ones.
NULL_TOKENS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "null", "NULL",
               "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# An optional sign, digits with at most one decimal point, an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Export suffixes stripped from file names to get table names.
NAME_SUFFIXES = ["_dataset", "_compressed"]

# Quotes inside a field are doubled; white space at the ends of a field belongs to it.
READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "inferSchema": "false"}
WRITE_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "true", "emptyValue": "", "nullValue": "",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ROWS_PER_FILE = 1_000_000


def table_name(path: str, prefix: str = "") -> str:
    """File name less folder, extension, an export ``prefix`` and export suffixes, lower case."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    base = re.sub(r"\.csv$", "", base, flags=re.IGNORECASE)
    if prefix and base.startswith(prefix):
        base = base[len(prefix):]
    for s in NAME_SUFFIXES:
        base = base.replace(s, "")
    return base.lower()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text; empty fields and null tokens are null."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    return df.select(*[F.when(~F.col(f"`{c}`").isin("", *NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns])


def column_kinds(text: DataFrame) -> tuple[int, dict[str, tuple[int, bool]]]:
    """Number of rows, and per column its non-null fields and whether they are all numbers, from one pass."""
    cols = [F.col(f"`{c}`") for c in text.columns]
    row = text.agg(F.count(F.lit(1)), *[F.count(c) for c in cols],
                   *[F.count_if(~c.rlike(NUMBER_PATTERN)) for c in cols]).first()
    n = len(cols)
    return row[0], {c: (row[1 + i], row[1 + n + i] == 0) for i, c in enumerate(text.columns)}


def numbers_as_double(text: DataFrame, kinds: dict[str, tuple[int, bool]]) -> DataFrame:
    return text.select(*[F.col(f"`{c}`").try_cast("double").alias(c) if kinds[c][1] else F.col(f"`{c}`")
                         for c in text.columns])


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV without a declared schema: columns whose every field is a number become double, the rest stay text.

    Null tokens never turn a number column into text, and timestamps are text.
    """
    text = read_csv_text(spark, path)
    return numbers_as_double(text, column_kinds(text)[1])


def _typed(c: Column, kind: str) -> Column:
    if kind == "string":
        return c
    number = c.try_cast("double")
    # Exports write whole numbers as 5 or as 5.0.
    return number if kind == "double" else F.when(number == F.floor(number), number.try_cast(kind))


def read_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Header CSV of a known table with its declared types; its timestamp texts are parsed, bad ones become null."""
    text, times = read_csv_text(spark, path), TIMESTAMP_COLUMNS.get(table, [])
    return text.select(*[(parse_timestamp(f.name) if f.name in times else _typed(F.col(f.name), f.dataType.simpleString()))
                         .alias(f.name) for f in schema_of(table).fields])


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the entries of ``folder`` that end in .csv, sorted; an entry is a file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(p for e in entries if (p := e.getPath().toString()).lower().endswith(".csv"))


def discover_catalog(spark: SparkSession, folder: str, prefix: str = "") -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Every CSV table found in ``folder`` as text, named from its file, and the error of each that can't be opened."""
    tables, failed = {}, {}
    for path in csv_files(spark, folder):
        name = table_name(path, prefix)
        try:
            tables[name] = read_csv_text(spark, path)
        except Exception as error:
            failed[name] = str(error).splitlines()[0]
    return tables, failed


def write_catalog(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as header CSV to the new folder ``folder/<name>.csv``; returns written or failed per table.

    Nulls become empty fields, and text is written in full.
    """
    status = {}
    for name, df in tables.items():
        try:
            df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **WRITE_OPTIONS).csv(f"{folder.rstrip('/')}/{name}.csv")
            status[name] = "written"
        except Exception:
            status[name] = "failed"
    return status
