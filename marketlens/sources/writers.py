"""Table writers whose output is replaced whole or not at all.

A job writes each run to a fresh folder ``<path>/runs/run=<id>`` (one
sub-folder per table when several tables change together) and, only after
Spark has committed those writes, appends one row naming the run to
``<path>/commits``.  Readers take the newest committed run, so a job stopped
half-way leaves the previous result in place and a rerun replaces it whole.
A run may carry a tag (a stream's batch id): a replayed batch finds its tag
already committed and is skipped.  Nothing is deleted: older runs stay until
an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "run string, format string, tag string, seq long"


def _new_run() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_committed(df, path: str, fmt: str = "parquet", tag: str | None = None,
                    partition_by: dict | None = None, **options) -> str:
    """Write ``df`` (or a dict of name → DataFrame) as a new run at ``path`` and commit it.

    ``partition_by`` maps a table name (None for a single table) to its
    partition columns.
    """
    path = path.rstrip("/")
    run = _new_run()
    frames = df if isinstance(df, dict) else {None: df}
    spark = None
    for name, frame in frames.items():
        spark = frame.sparkSession
        dest = f"{path}/runs/run={run}" + (f"/{name}" if name else "")
        w = frame.write.mode("errorifexists").format(fmt).options(**options)
        cols = (partition_by or {}).get(name)
        if cols:
            w = w.partitionBy(*cols)
        w.save(dest)
    commit = spark.createDataFrame([(run, fmt, tag, time.time_ns())], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return run


def _commits(spark: SparkSession, path: str):
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path.rstrip('/')}/commits")
    except Exception:
        return None


def latest_run(spark: SparkSession, path: str) -> tuple[str, str] | None:
    commits = _commits(spark, path)
    if commits is None:
        return None
    row = commits.agg(F.max_by(F.struct("run", "format"), "run").alias("r")).first()
    if row is None or row["r"] is None:
        return None
    return row["r"]["run"], row["r"]["format"]


def read_committed(spark: SparkSession, path: str, name: str | None = None, **options) -> DataFrame:
    """The newest committed run of the table at ``path`` (``name`` for multi-table runs)."""
    got = latest_run(spark, path)
    if got is None:
        raise FileNotFoundError(f"no committed run under {path}")
    run, fmt = got
    dest = f"{path.rstrip('/')}/runs/run={run}" + (f"/{name}" if name else "")
    return spark.read.format(fmt).options(**options).load(dest)


def has_committed(spark: SparkSession, path: str) -> bool:
    return latest_run(spark, path) is not None


def committed_tags(spark: SparkSession, path: str) -> set[str]:
    commits = _commits(spark, path)
    if commits is None:
        return set()
    return {r["tag"] for r in commits.where(F.col("tag").isNotNull()).select("tag").distinct().collect()}


def read_all_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of the newest run of every tag: an append-only table built from tagged runs."""
    commits = _commits(spark, path)
    if commits is None:
        return spark.createDataFrame([], schema)
    runs = [r["run"] for r in commits.where(F.col("tag").isNotNull()).groupBy("tag")
            .agg(F.max("run").alias("run")).collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/runs/run={r}" for r in runs])


def committed_runs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(tag, run) of the newest run of every tag, ordered by tag as a number."""
    commits = _commits(spark, path)
    if commits is None:
        return []
    rows = commits.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.max("run").alias("run")).collect()
    return sorted(((r["tag"], r["run"]) for r in rows), key=lambda t: int(t[0]))


def read_run(spark: SparkSession, path: str, run: str, name: str | None = None, fmt: str = "parquet") -> DataFrame:
    dest = f"{path.rstrip('/')}/runs/run={run}" + (f"/{name}" if name else "")
    return spark.read.format(fmt).load(dest)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows that tagged batches have written, in one scan; None before the first batch.

    A batch written twice, because its job was stopped in between, counts once.
    """
    runs = committed_runs(spark, path)
    if not runs:
        return None
    return spark.read.parquet(*[f"{path.rstrip('/')}/runs/run={run}" for _, run in runs])
