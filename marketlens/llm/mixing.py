"""Mix the sources of a corpus to target weights by repeating their documents.

Tokens are counted per source, which gives each source a rate: its target over
its size.  A document is taken floor(rate) times, and once more with the rest
of the rate as its probability, drawn from a hash of the document, so that
reruns and other partitionings take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import saved


def word_count(text: str | Column) -> Column:
    """Runs of anything but spaces, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per source of ``docs``, in code-point order with null last, with ``weights`` dealt in turn.

    Sources are numbered within ranges of names, and the ranges' sizes give the
    numbers before them, so no task holds all sources.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sources = saved(docs.select("source").distinct().repartitionByRange(parts, F.asc_nulls_last("source"))
                    .withColumn("part", F.spark_partition_id()), "sources")
    before = sources.groupBy("part").count() \
        .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1
    # One row per range: safe to send everywhere.
    return sources.withColumn("nth", nth).join(F.broadcast(before), "part") \
        .select("source", F.get(F.array(*(F.lit(float(w)) for w in weights)),
                                ((F.col("before") + F.col("nth")) % len(weights)).cast("int")).alias("weight"))


def source_targets(docs: DataFrame, weights: DataFrame, most: float = 3.0, size: Column | None = None) -> DataFrame:
    """Per source of ``docs``: source_size (null: none of its texts has a word) and target.

    Targets share the size of the whole corpus by ``weights`` (source, weight).
    None exceeds ``most`` times its source's size; what is over goes to the other
    sources by weight.  Sources without a weight get nothing.  If all weighted
    sources are at their limit, the mix is smaller than the corpus.
    """
    counted = docs.select("source", (word_count("text") if size is None else size).alias("size"))
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("named"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    sources = saved(sources.join(weighted, F.col("source").eqNullSafe(F.col("named")), "left")
                    .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                            (F.col("source_size") * float(most)).alias("limit")), "source-sizes")

    level, full = 0.0, -1
    while True:  # raises the level until no further source reaches its limit
        over = F.col("weight") * level > F.col("limit")
        now = sources.agg(F.count_if(over).alias("full"), F.sum("source_size").alias("all"),
                          F.sum(F.when(over, F.col("limit")).otherwise(0.0)).alias("held"),
                          F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        if now["full"] == full or not now["free"]:
            break
        full, level = now["full"], (now["all"] - now["held"]) / now["free"]
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _planned(docs: DataFrame, weights: DataFrame, most: float, seed: int) -> DataFrame:
    """Each row as the struct doc, with its size, source_size, target and number of copies."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("source").alias("from"),
                       word_count("text").alias("size"),
                       (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * 2.0 ** -53).alias("draw"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return rows.join(source_targets(docs, weights, most), F.col("from").eqNullSafe(F.col("source")), "left") \
        .withColumn("copies", (F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")).cast("int"))


def mixture(docs: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and copies.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Size is
    counted in words.  A null text counts as empty, and a null source is a source
    like others.  Rows equal in doc_id and text draw alike.  Every row is
    returned, also with 0 copies; an empty table gives an empty result.
    """
    return _planned(docs, weights, most, seed) \
        .select(F.col("doc.doc_id").alias("doc_id"), "source", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 42) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as ``mixture`` says."""
    return _planned(docs, weights, most, seed) \
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
