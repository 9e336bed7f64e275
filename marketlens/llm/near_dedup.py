"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. One pass over the texts reduces each document to a sketch: its number of
   distinct word shingles, a 128-bit digest of the set, and one hash per band.
   One-permutation hashing splits a document's shingle hashes into bins and
   keeps the smallest of each; empty bins copy the bin that a fixed random
   order reaches first (optimal densification: Shrivastava, 2017).
2. Documents with equal sets collapse to one representative.
3. Representatives that share a band hash form a bucket.  Each is compared with
   the bucket's smallest and largest id only, so a bucket of m gives fewer than
   2 m candidates.
4. Members of a bucket that are outside its largest component after that are
   compared with the bucket's other components, each pair in one of the buckets
   it shares, so a link that the stars missed is found.

Small bitmaps of the sets rule out most candidates that aren't similar enough,
and no others.  The rest are confirmed on the two whole shingle sets, which are
built for these documents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.storage import saved
from marketlens.llm.textarrays import IS_SPACE, LOWER, RangeHashes, mix, pieces, word_spans


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near duplicate, and how finely to search.

    Two sets with the similarity s share at least one of ``bands`` bands of
    ``rows`` minima with probability 1 - (1 - s^rows)^bands: with the defaults
    0.99999 at s = 0.75.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word-shingle hashes of each text, sorted, with the offsets of each text's run.

    Words are what spaces, tabs and line breaks separate, A-Z lower-cased.  A
    text with fewer than ``words`` words has one shingle, all its words; a text
    without words has none.
    """
    starts, ends, first = word_spans(~IS_SPACE[data], offsets)
    hashes = RangeHashes(LOWER[data]).of(starts, ends)
    total, counts = len(hashes), np.diff(first)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    run = np.zeros(max(0, total - words + 1), np.uint64)
    for k in range(words):
        run += hashes[k:k + len(run)] * factors[k]
    last = np.repeat(first[1:], counts)
    whole = np.flatnonzero(np.arange(len(run)) + words <= last[:len(run)])
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - words + 1, 0))
    values = mix(run[whole])
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        alone = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            has = counts[short] > k
            alone[has] += hashes[first[short[has]] + k] * factors[k]
        values = np.concatenate([values, mix(alone ^ counts[short].astype(np.uint64))])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        values, text = values[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1))


def minima(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of each set as a (sets, bins) array, empty bins densified.

    Rows of empty sets hold zeros.
    """
    sets = len(bounds) - 1
    out = np.zeros((sets, bins), np.uint64)
    filled = np.zeros((sets, bins), bool)
    cell = np.repeat(np.arange(sets), np.diff(bounds)) * bins \
        + (((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    new = np.ones(len(cell), bool)
    new[1:] = cell[1:] != cell[:-1]  # values are sorted, so the first of a bin is its smallest
    out.reshape(-1)[cell[new]] = values[new]
    filled.reshape(-1)[cell[new]] = True
    donors = np.random.default_rng(bins).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
    row, column = np.nonzero(~filled & (np.diff(bounds) > 0)[:, None])
    for k in range(bins):
        if not len(row):
            break
        donor = donors[column, k]
        found = filled[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return out


#: Longs that mark which of 1,024 cells a set's shingle hashes fall in.
_MARKS = 16


def _can_reach(how: NearDuplicates) -> Column:
    """Whether two sets can be similar enough, given their sizes and marks.

    A cell that only one of the sets marks holds a shingle that the other lacks,
    so the marks bound the intersection from above and no similar pair is lost.
    """
    def shared(one: str, other: str) -> str:
        lacking = " + ".join(f"bit_count(marks_{one}[{k}] & ~marks_{other}[{k}])" for k in range(_MARKS))
        return f"{100 + how.percent} * (n_{one} - ({lacking})) >= {how.percent} * (n_a + n_b)"
    return F.expr(f"100 * least(n_a, n_b) >= {how.percent} * greatest(n_a, n_b)") \
        & F.expr(shared("a", "b")) & F.expr(shared("b", "a"))


def sketches(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: doc_id, n_shingles, the set's digest (set_a, set_b), its marks and its band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, how.bands * how.rows + 1, dtype=np.uint64)).reshape(how.bands, how.rows) | np.uint64(1)
        for batch in batches:
            for start, end, data, offsets in pieces(batch.column("text")):
                values, bounds = shingle_sets(data, offsets, how.words)
                low = minima(values, bounds, how.bands * how.rows).reshape(-1, how.bands, how.rows)
                bands = mix((low * seeds).sum(axis=2, dtype=np.uint64)).view(np.int64)
                sizes = np.diff(bounds)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)
                        for x in (values, mix(values ^ np.uint64(how.words)))]
                digests = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]
                kept = np.where(sizes > 0, how.bands, 0)
                marks = np.zeros((end - start, 64 * _MARKS), bool)
                marks[np.repeat(np.arange(end - start), sizes), values % np.uint64(64 * _MARKS)] = True
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, end - start), pa.array(sizes.astype(np.int64)),
                    *map(pa.array, digests),
                    pa.ListArray.from_arrays(np.arange(end - start + 1, dtype=np.int32) * _MARKS,
                                             np.packbits(marks, axis=1).view(np.int64).ravel()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32),
                                             bands[sizes > 0].reshape(-1))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "marks", "bands"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, marks array<long>, bands array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, how: NearDuplicates) -> DataFrame:
    """doc_id and whole shingle set of the documents in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in pieces(batch.column("text")):
                values, bounds = shingle_sets(data, offsets, how.words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))], ["doc_id", "shingles"])
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    return texts.groupBy("doc_id").agg(F.max("text").alias("text")).mapInArrow(run, "doc_id long, shingles array<long>")


def _links(pairs: DataFrame, docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Those pairs (a, b) of documents whose whole shingle sets are similar enough."""
    pairs = saved(pairs, "pairs")
    # Written first, so that Spark knows its size: if few documents are in pairs, the other texts needn't move.
    ids = saved(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), "paired")
    sets = saved(_full_sets(docs, ids, how), "shingles")
    first, second = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b")).alias("shared")
    return saved(pairs.join(first, "a").join(second, "b")
                 .select("a", "b", shared, (F.size("set_a") + F.size("set_b")).alias("sizes"))
                 .where(f"100 * shared >= {how.percent} * (sizes - shared)").select("a", "b"), "links")


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Group documents whose shingle sets are linked by similarity, directly or over others.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles (size of the set), component_id (smallest
    doc_id reachable, itself included) and kept (doc_id = component_id).

    A null, empty or blank text has an empty set and is linked with nothing.
    Repeated texts are linked.  If several rows carry one doc_id with different
    texts, the greatest of the texts is compared with other documents.  A
    document without doc_id joins the component of an equal text that has one;
    else its component_id is null and it is kept.
    """
    sketch = saved(sketches(docs, how), "sketches")
    digest = ["set_a", "set_b", "n_shingles"]
    # One document stands for each distinct set, so that copies never meet each other in a bucket.
    single = saved(sketch.where("n_shingles > 0").groupBy(*digest)
                   .agg(F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"), F.first("bands").alias("bands"))
                   .where("doc_id is not null"), "sets")
    banded = single.select("doc_id", F.explode("bands").alias("key"))
    shared_keys = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    members = saved(banded.join(shared_keys, "key").distinct(), "buckets")
    sizes = single.select("doc_id", F.col("n_shingles").alias("n"), "marks")

    centres = members.groupBy("key").agg(F.array(F.min("doc_id"), F.max("doc_id")).alias("centres"))
    stars = members.join(centres, "key").select("doc_id", F.explode("centres").alias("centre")).where("doc_id != centre") \
        .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct()
    for side in "ab":
        stars = stars.join(sizes.select(*(F.col(c).alias(to) for c, to in zip(sizes.columns, (side, f"n_{side}", f"marks_{side}")))), side)
    stars = _links(stars.where(_can_reach(how)).select("a", "b").distinct(), docs, how)

    # What stars can't show: similar members of one bucket that are still in different components.
    parts = members.join(connected_components(stars).withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("part"))
    largest = parts.groupBy("key", "part").agg(F.count("*").alias("rows")).groupBy("key") \
        .agg(F.max_by("part", F.struct("rows", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    parts = saved(parts.join(largest.drop("parts"), "key")
                  .join(single.select("doc_id", F.col("n_shingles").alias("n"), "marks", "bands"), "doc_id"), "parts")
    first, second = (parts.select("key", "largest", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n", "marks", "bands", "part")))
                     for side in "ab")
    across = (first.where("part_a != largest").join(second.drop("largest"), "key")
              .where(F.expr("part_b = largest or part_a < part_b") & _can_reach(how)
                     & F.expr("array_min(array_intersect(bands_a, bands_b)) = key"))
              .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct())
    found = connected_components(stars.unionAll(_links(across, docs, how)))

    whole = single.select("doc_id", *digest).join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select(*digest, F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sketch.drop("marks", "bands").join(whole, digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
