"""Cleaning operators: timestamp coercion, lookups with defaults, fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp


def coerce_timestamps(df: DataFrame, cols) -> DataFrame:
    """Parse each present text column as a timestamp; invalid text becomes null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present}) if present else df


def enrich_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str, default: str = "Unknown",
                  broadcast: bool = False) -> DataFrame:
    """Left-join ``lookup`` (one row per ``key``) and default the misses.

    ``broadcast`` is for lookups of a fixed, known size only; otherwise the
    planner decides from measured sizes.
    """
    lk = lookup.select(key, value)
    lk = F.broadcast(lk) if broadcast else lk
    out = df.join(lk, key, "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def fill_constant(df: DataFrame, cols, value: str = "Unknown") -> DataFrame:
    return df.fillna(value, subset=[c for c in cols if c in df.columns])
