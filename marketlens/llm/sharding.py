"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import saved


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes, contiguous in doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored.  A row's size is
    its text's UTF-8 bytes plus one (null: one).  Returns doc_id, size,
    text_crc32 (of the bytes), shard and slot (the row's place in its shard,
    gapless from 0).  A shard's size differs from the mean by less than the
    largest row.  Nulls and repeats of doc_id are ordered by arrival; with fewer
    rows than shards some shards stay empty.

    The rows' sizes are range-partitioned by doc_id and written once.  Each
    partition's totals give the sums before it, so only one small row per
    partition meets in one place; a row's position then decides its shard.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.monotonically_increasing_id().alias("arrival"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = saved(sized.repartitionByRange(parts, "doc_id", "arrival").withColumn("part", F.spark_partition_id()), "sizes")

    order = Window.orderBy("part")
    totals = sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = totals.select("part", (F.sum("bytes").over(order) - F.col("bytes")).alias("bytes_before"),
                           (F.sum("rows").over(order) - F.col("rows")).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("doc_id", "arrival")
    # One row per partition: safe to send everywhere.
    placed = (sized.withColumn("upto", F.sum("size").over(inside)).withColumn("nth", F.row_number().over(inside))
              .join(F.broadcast(before), "part")
              .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
              .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
              .withColumn("row", F.col("rows_before") + F.col("nth") - 1))
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard", "row"), "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
