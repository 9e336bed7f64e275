"""The corpus operators applied to whole tables, one function per job.

Each takes (spark, folder with the Parquet tables) and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, language_id, mixing, near_dedup, neighbours, packing, repeats, secret_scan, sharding, token_counts, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """The quarter of documents that classifiers never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies after packing, with a checksum of its token ids."""
    cut = packing.document_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.numbered(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs.where(~_held_out()), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model) \
        .select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "rejected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes, with each document's place."""
    return sharding.balanced_shards(_table(spark, folder, "documents"), 16) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that saw no label of the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~_held_out()).select("text", "lang"))
    return language_id.identify_languages(docs, model) \
        .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the items."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans."""
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def joined(spans: str) -> Column:
        return F.concat_ws(",", F.transform(F.expr(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as long)").alias(f"n_{kind}")
              for k, kind in enumerate(secret_scan.KINDS)]
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *counts[:3], F.sha2(joined("filter(spans, s -> s.kind < 3)"), 256).alias("base_sha256"),
        joined("spans").alias("spans"), counts[3])


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes that occur elsewhere are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("spans") \
        .withColumn("n_kept", F.col("n_bytes") - F.col("n_removed"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents")
    return mixing.mixture(docs, mixing.cycled_weights(docs, (5, 2, 1))) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four strongest components, scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"), 4)
