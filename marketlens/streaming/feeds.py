"""Change-feed jobs on Structured Streaming.

The order and review exports are read as file streams: each new file is a
micro-batch, rows keep their file path and row index, and progress is kept in
the stream's checkpoint.  Each batch commits its changes (see
:mod:`marketlens.sources.writers`) tagged with the batch id, so a batch
replayed after a stop counts once: restarts neither lose nor double-apply
rows.  A batch writes its last row per key as plain Parquet, and readers take
the newest row of each key over all batches.  Counts per day or month are taken
from these current rows, so late rows update past days however late.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import SECONDS_PER_DAY, parse_timestamp, year_month
from marketlens.operators.dedup import last_per_key, newest_per_key
from marketlens.plans import inputs as inp
from marketlens.session import output_root
from marketlens.sources import writers as wr
from marketlens.sources.catalog import FILE_COL, ROW_COL, TABLE_COLUMNS, schema_of

LATE_SECONDS = 2 * SECONDS_PER_DAY
BLOCK_ROWS = 1 << 20  # rows per block when computing running marks


def _slot(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def default_paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """(state/output folder, stream checkpoint folder) for a job over a source folder.

    The stream's checkpoint lives inside its state folder: progress and the
    state it describes must never be separated.
    """
    state = f"{output_root(spark)}/streams/{job}/{_slot(data_dir)}"
    return state, f"{state}/_progress"


def feed_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 32) -> DataFrame:
    """All files of a table in ``data_dir`` as a stream, with arrival-order columns.

    A table is a folder of part files or one file.  File streams read folders
    only, so a single file is picked by name from the folder around it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch)
    if files.getFileStatus(path).isDirectory():
        stream = stream.parquet(f"{data_dir}/{table}.parquet")
    else:
        stream = stream.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return stream.select("*", F.col("_metadata.file_path").alias(FILE_COL), F.col("_metadata.row_index").alias(ROW_COL))


def run_stream(stream: DataFrame, handler, checkpoint: str):
    """Process everything available now, one batch at a time, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- upserts

def current_rows(spark: SparkSession, data_dir: str, table: str, keys: list[str], columns: list[str], state: str,
                 checkpoint: str) -> DataFrame | None:
    """Process what has arrived of a feed; the newest row of each key so far, or None before the first batch."""
    def handle(batch: DataFrame, batch_id: int):
        latest = last_per_key(batch.select(*columns, FILE_COL, ROW_COL), keys, keep_order=True)
        wr.write_committed(latest.withColumn("_batch", F.lit(batch_id).cast("long")), state, tag=str(batch_id))

    run_stream(feed_stream(spark, data_dir, table), handle, checkpoint)
    rows = wr.read_batches(spark, state)
    return None if rows is None else newest_per_key(rows, keys, ["_batch", FILE_COL, ROW_COL]).select(*columns)


def _current(spark, state: str, name: str):
    return wr.read_committed(spark, state, name) if wr.has_committed(spark, state) else None


def stream_order_upserts(spark: SparkSession, data_dir: str, state: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Keep a current-orders table up to date from the order feed; returns the table."""
    d_state, d_ckpt = default_paths(spark, "order_upserts", data_dir)
    state = state or d_state
    checkpoint = checkpoint or f"{state}/_progress"
    cols = [c for c, _ in TABLE_COLUMNS["market_orders"]]
    rows = current_rows(spark, data_dir, "market_orders", ["order_id"], cols, state, checkpoint)
    return spark.createDataFrame([], schema_of("market_orders")) if rows is None else rows


def stream_daily_orders(spark: SparkSession, data_dir: str, state: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Orders per purchase day from the order feed, by each order's latest version."""
    d_state, d_ckpt = default_paths(spark, "daily_orders", data_dir)
    state = state or d_state
    checkpoint = checkpoint or f"{state}/_progress"
    rows = current_rows(spark, data_dir, "market_orders", ["order_id"], ["order_id", "order_purchase_timestamp"], state, checkpoint)
    if rows is None:
        return spark.createDataFrame([], "purchase_date date, orders bigint")
    days = rows.select(F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"))
    return days.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date").agg(F.count("*").alias("orders"))


def stream_review_scores(spark: SparkSession, data_dir: str, state: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Running review count and mean score per purchase month from the review feed."""
    d_state, d_ckpt = default_paths(spark, "review_scores", data_dir)
    state = state or d_state
    checkpoint = checkpoint or f"{state}/_progress"
    keys = ["review_id", "order_id"]
    current = current_rows(spark, data_dir, "order_reviews", keys, [*keys, "review_score"], state, checkpoint)
    if current is None:
        return spark.createDataFrame([], "year_month string, reviews bigint, mean_score double")
    # Joined only now, so a review that came before its order counts as soon as the order is there.
    months = inp.current_orders(spark, data_dir, ["order_purchase_timestamp"]).select(
        "order_id", year_month("order_purchase_timestamp").alias("year_month"))
    return (current.where(F.col("review_score").isNotNull()).join(months, "order_id").where(F.col("year_month").isNotNull())
            .groupBy("year_month").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score")))


# ---------------------------------------------------------------- late rows

LATE_SCHEMA = ("order_id string, order_purchase_timestamp timestamp_ntz, high_mark timestamp_ntz, "
               "lateness_seconds bigint")


def running_marks(rows: DataFrame, carried: DataFrame | None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``high_mark``: the greatest purchase time among earlier rows of the same file.

    Rows are cut into blocks of ``block_rows`` by row index.  Block maxima
    give each block its carried-in mark (a small window over blocks), and
    each block runs its own window, so a huge file is still spread over
    many tasks.  ``carried`` holds (file, mark) from earlier batches.
    """
    x = rows.withColumn("_blk", F.floor(F.col(ROW_COL) / block_rows))
    blk = x.groupBy(FILE_COL, "_blk").agg(F.max("_p").alias("_bmax"))
    wb = Window.partitionBy(FILE_COL).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("_before", F.max("_bmax").over(wb)).drop("_bmax")
    wi = Window.partitionBy(FILE_COL, "_blk").orderBy(ROW_COL).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_within", F.max("_p").over(wi)).join(blk, [FILE_COL, "_blk"])
    mark = F.greatest(F.col("_within"), F.col("_before"))
    if carried is not None:
        x = x.join(carried.withColumnRenamed("mark", "_carried"), FILE_COL, "left")
        mark = F.greatest(mark, F.col("_carried"))
    return x.withColumn("high_mark", mark)


def stream_late_orders(spark: SparkSession, data_dir: str, state: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Rows whose purchase time is more than 48 hours before the file's running high mark."""
    d_state, d_ckpt = default_paths(spark, "late_orders", data_dir)
    state = state or d_state
    checkpoint = checkpoint or f"{state}/_progress"

    def handle(batch: DataFrame, batch_id: int):
        def apply():
            rows = batch.select("order_id", FILE_COL, ROW_COL,
                                parse_timestamp("order_purchase_timestamp").alias("_p"))
            carried = _current(spark, f"{state}/marks", "marks")
            marked = running_marks(rows, carried)
            lateness = F.timestamp_diff("SECOND", F.col("_p"), F.col("high_mark"))
            late = marked.where(F.col("_p").isNotNull() & (lateness > LATE_SECONDS)).select(
                "order_id", F.col("_p").alias("order_purchase_timestamp"), "high_mark",
                lateness.alias("lateness_seconds"))
            new_marks = rows.groupBy(FILE_COL).agg(F.max("_p").alias("mark"))
            marks = new_marks if carried is None else carried.unionByName(new_marks).groupBy(FILE_COL).agg(
                F.max("mark").alias("mark"))
            wr.write_committed(late, f"{state}/late", tag=str(batch_id))
            wr.write_committed({"marks": marks}, f"{state}/marks", tag=str(batch_id))

        if str(batch_id) in wr.committed_tags(spark, f"{state}/marks"):
            return
        apply()

    run_stream(feed_stream(spark, data_dir, "market_orders"), handle, checkpoint)
    return wr.read_all_committed(spark, f"{state}/late", LATE_SCHEMA)
