"""Small relational operators shared by the jobs: typed column selection,
null filtering with a report, ordered top-k and order by a given list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Numeric or text columns (booleans and timestamps are neither)."""
    if kind == "numeric":
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind in ("text", "categorical"):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown column kind: {kind}")
    return df.select(*cols)


def drop_missing(df: DataFrame, subset=None) -> tuple[DataFrame, DataFrame]:
    """Rows without a null in ``subset`` (all columns by default), and a one-row report of rows dropped."""
    cols = list(subset) if subset else df.columns
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    report = df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(bad).alias("rows_dropped"))
    return df.dropna(subset=cols), report


def top_k(df: DataFrame, by: str, k: int, bottom: bool = False, tie=None) -> DataFrame:
    """First (or last) ``k`` rows by ``by``, ties broken by ``tie`` ascending; planned as a per-task top-k."""
    order = [F.col(by).asc() if bottom else F.col(by).desc()] + [F.col(t).asc() for t in (tie or [])]
    return df.orderBy(*order).limit(k)


def sort_in_order(df: DataFrame, col: str, order: list[str]) -> DataFrame:
    """Sort rows by the position of ``col``'s value in a given list; others last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)), col)
