"""Deduplication by key and by whole row.

"First" and "last" mean arrival order: the ``_file``/``_row`` columns of an
ordered scan.  Both are expressed as a grouped ``min_by``/``max_by`` over a
struct of the row, not as a ``row_number()`` window: the aggregate combines
map-side, so a key that holds a third of all rows is reduced inside each task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.catalog import FILE_COL, ROW_COL, data_columns


def _pick(df: DataFrame, keys: list[str], latest: bool, keep_order: bool) -> DataFrame:
    cols = data_columns(df)
    payload = [c for c in cols if c not in keys]
    if keep_order:
        payload += [FILE_COL, ROW_COL]
    order = F.struct(F.col(FILE_COL), F.col(ROW_COL))
    agg = F.max_by if latest else F.min_by
    row = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None)
    picked = df.groupBy(*keys).agg(agg(row, order).alias("_r"))
    out = picked.select(*keys, *[F.col("_r")[c].alias(c) for c in payload])
    return out.select(*[c for c in df.columns if c in keys or c in payload])


def last_per_key(df: DataFrame, keys, keep_order: bool = False) -> DataFrame:
    """The last row of each key in arrival order, all columns unchanged."""
    return _pick(df, [keys] if isinstance(keys, str) else list(keys), True, keep_order)


def first_per_key(df: DataFrame, keys, keep_order: bool = False) -> DataFrame:
    """The first row of each key in arrival order, all columns unchanged."""
    return _pick(df, [keys] if isinstance(keys, str) else list(keys), False, keep_order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row repeats removed; nulls compare equal, doubles by value."""
    return df.select(*data_columns(df)).dropDuplicates()


def newest_per_key(df: DataFrame, keys: list[str], age: list[str]) -> DataFrame:
    """The row of each key with the greatest ``age`` columns; those columns are dropped."""
    payload = [c for c in df.columns if c not in keys and c not in age]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*age)).alias("_r"))
    return picked.select(*[c if c in keys else F.col("_r")[c].alias(c) for c in df.columns if c not in age])
