"""Session helpers: sensible defaults and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are zone-less (``timestamp_ntz``) throughout, but the session
    zone is pinned to UTC so that nothing depends on the machine's zone.
    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
          .config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.ui.enabled", "false")
          .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see what the others wrote.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a folder "
            "every executor can reach")
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when the caller names no folder.

    ``marketlens.output.dir`` wins; otherwise ``<checkpoint root>/marketlens``.
    """
    d = spark.conf.get("marketlens.output.dir", None)
    return (d or checkpoint_root(spark) + "/marketlens").rstrip("/")


def run_id() -> str:
    """A fresh, sortable-enough identifier for one run's output folder."""
    return uuid.uuid4().hex[:12]


def ensure_checkpoints(spark: SparkSession) -> None:
    """Let checkpoints go to the shared folder unless the context already has one for them."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the result.

    Cuts the lineage, so later steps that read the result more than once
    neither re-plan nor re-run it, and a lost executor costs a re-read of
    the written files rather than a recomputation.
    """
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)
