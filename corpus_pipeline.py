"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, documents kept so far, folder with the Parquet tables)
and returns the documents that go on, with their columns; the last returns the
packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, near_dedup, packing, secret_scan, toxicity
from marketlens.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the table ``labels`` rejects for their language."""
    learn = docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(learn, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest doc_id, or any if none has a doc_id."""
    # Rows may lack a doc_id or share one, so each gets a number, written once so that it stays.
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_row"), "component_id")
    groups = saved(groups.join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("first"), F.count("*").alias("rows"))
    extra = groups.join(first.where("rows > 1"), "component_id").where("_row != first").select("_row")
    return rows.join(extra, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the table ``benchmark``."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, and n_chars follows its text."""
    return secret_scan.redact(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into training sequences of power-of-two length, with their token ids."""
    return packing.numbered(packing.document_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
