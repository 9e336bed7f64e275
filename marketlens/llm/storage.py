"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marketlens.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the table read back.

    The plan behind ``df`` runs once.  Later steps read committed files, so a
    lost executor costs a re-read, and every step sees the same rows.  Each
    call writes a new folder; the shared folder's owner decides how long to
    keep them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
