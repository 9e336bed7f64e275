"""Long byte strings that occur more than once in a corpus, by a family of sparse suffix arrays.

A full suffix array has one entry per byte.  It is enough to keep the suffixes
that start at *anchors*: of every stretch of ``reach`` start positions, the one
where the next eight bytes have the smallest hash.  Equal strings of ``length``
bytes choose the same anchor, so two of them meet at suffixes that agree in
their first length - reach + 1 bytes.  Suffixes are ordered by a fingerprint of
those bytes.

The index is a family of levels in the way of a binary counter.  Documents come
in batches.  A new batch is scanned in order against each existing level and
itself for suffixes that agree; then levels of equal size are merged, so a
suffix is rewritten only about log2(batches) times.

Suffixes that agree are resolved exactly.  Each stands for a range of window
starts.  Ranges with equal text repeat as a whole.  Where texts differ, ranges
are cut into blocks of a few starts; a block can only matter if the bytes that
all its windows share occur again.  What is still open after that is compared
window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import RangeHashes, mix, pieces, utf8_bytes


def anchors(data: np.ndarray, offsets: np.ndarray, hashes: RangeHashes, length: int,
            reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and last start of the windows that each stands for."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    least = (hashes.windows(8) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data) - 7, dtype=np.uint64)
    width = 1
    while width < reach:  # smallest of 1, 2, 4, ... positions; of equal hashes the leftmost
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = [np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length]
    if not starts:
        return none, none, none
    start = np.concatenate(starts)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return anchor[first], start[first], start[np.append(first[1:], len(start)) - 1]


def suffixes(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """Sparse suffixes of each row of (doc_id, doc, text): suffix and range fingerprints, and the range of window starts.

    Every row also has one entry without a suffix that carries its doc_id, size and SHA-256.
    """
    names = ["doc_id", "doc", "suffix", "range", "low", "high", "lead", "sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column("text"), 1 << 19):
                hashes = RangeHashes(data)
                anchor, low, high = anchors(data, offsets, hashes, length, reach)
                suffix = hashes.of(anchor, anchor + length - reach + 1)
                whole = mix(hashes.of(low, high + length) ^ mix(((anchor - low) * length * 2 + high - low).astype(np.uint64)))
                source = np.searchsorted(offsets, low, "right") - 1
                doc = batch.column("doc").slice(row, end - row)
                raw = memoryview(data)
                totals = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(low), pa.int64()), doc.take(pa.array(source)), pa.array(suffix.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(low - offsets[source]), pa.array(high - offsets[source]),
                     pa.array(anchor - low), pa.nulls(len(low), pa.binary())], names)
                empty = pa.nulls(end - row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), doc, empty, empty, pa.array(np.zeros(end - row, np.int64)), pa.array(np.diff(offsets)), empty,
                     pa.array(totals, pa.binary())], names)
    return docs.mapInArrow(run, "doc_id long, doc long, suffix long, range long, low long, high long, lead long, sha256 binary")


class SuffixFamily:
    """Levels of distinct suffix fingerprints, and those found more than once so far."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}
        self.shared: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Scan a batch's suffixes against itself and all levels, then merge levels of equal size."""
        own = saved(batch.groupBy("suffix").agg((F.count("*") > 1).alias("again")).sortWithinPartitions("suffix"), "suffixes")
        self.shared.append(own.where("again").select("suffix"))
        level = own.select("suffix")
        self.shared += [level.hint("merge").join(other, "suffix") for other in self.levels.values()]
        size = 0
        while size in self.levels:
            level = saved(level.unionAll(self.levels.pop(size)).distinct().sortWithinPartitions("suffix"), "suffixes")
            size += 1
        self.levels[size] = level

    def repeated(self) -> DataFrame:
        """Distinct suffix fingerprints that occurred at least twice over all batches."""
        out = self.shared[0]
        for more in self.shared[1:]:
            out = out.unionAll(more)
        return out.distinct()


#: Window starts per block.
_BLOCK = 16


def _each_text(ranges: DataFrame, names: list[str], schema: str, made: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Rows that ``made`` derives from each text's hashes and its ranges (arrays low, high and lead)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, doc in enumerate(batch.column("doc").to_pylist()):
                data, _ = utf8_bytes(batch.column("text").slice(k, 1))
                own = batch.column("ranges")[k].values
                columns = made(RangeHashes(data), *(own.field(j).to_numpy() for j in range(3)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), doc)), *map(pa.array, columns)], ["doc", *names])
    return ranges.mapInArrow(run, schema)


def _blocks(ranges: DataFrame, length: int) -> DataFrame:
    """Ranges cut into blocks, in the columns of ``suffixes``: suffix is what all windows of a block share."""
    def made(hashes: RangeHashes, low: np.ndarray, high: np.ndarray, lead: np.ndarray) -> list[np.ndarray]:
        anchor = low + lead
        first = (anchor - high) // _BLOCK
        count = lead // _BLOCK - first + 1
        of = np.repeat(np.arange(len(low)), count)
        # Counted back from the anchor, so that equal windows are in equal blocks.
        start = anchor[of] - (first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * _BLOCK
        begin, end = np.maximum(low[of], start - _BLOCK + 1), np.minimum(high[of], start)
        whole = mix(hashes.of(begin, end + length) ^ mix(((start - begin) * _BLOCK + end - begin).astype(np.uint64)))
        return [hashes.of(start, start - _BLOCK + 1 + length).view(np.int64), whole.view(np.int64), begin, end, start - begin]
    return _each_text(ranges, ["suffix", "range", "low", "high", "lead"],
                      "doc long, suffix long, range long, low long, high long, lead long", made)


def _windows(ranges: DataFrame, length: int) -> DataFrame:
    """(doc, low, hash) of every window in the ranges."""
    def made(hashes: RangeHashes, low: np.ndarray, high: np.ndarray, _: np.ndarray) -> list[np.ndarray]:
        start = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)]))
        return [start, hashes.of(start, start + length).view(np.int64)]
    return _each_text(ranges, ["low", "hash"], "doc long, low long, hash long", made)


def _resolve(hits: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of ranges that repeat as a whole, and per doc the ranges whose suffix also stands before other text."""
    kinds = saved(hits.groupBy("suffix", "range")
                  .agg(F.count("*").alias("times"), F.min(F.struct("doc", "low", "high", "lead")).alias("one")), "ranges")
    whole = hits.join(kinds.where("times > 1").select("suffix", "range"), ["suffix", "range"], "left_semi") \
        .select("doc", "low", (F.col("high") + length).alias("end"))
    # Text that occurs several times is settled; it matters here only where other text is not.
    mixed = kinds.groupBy("suffix").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    unclear = kinds.join(mixed.select("suffix"), "suffix").select("one.*")
    return whole, unclear.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "lead")).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = 400, reach: int = 256, batches: int = 4) -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts count as
    UTF-8 bytes, null as empty; strings never cross texts but may repeat within
    one, and overlaps count.  Returns one row per input row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (of the bytes that
    stay, one after another) and spans (array of start and end).  Repeated rows
    repeat each other and lose all that is long enough; texts under ``length``
    bytes lose nothing.
    """
    # A row is known by the hash of its id and text; rows equal in both have equal results.
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("doc", F.xxhash64("doc_id", "text"))
    entries = saved(suffixes(keyed.select("doc_id", "doc", "text"), length, reach), "suffixes")
    found = entries.where("suffix is not null").drop("doc_id", "sha256")
    family = SuffixFamily()
    for k in range(batches):
        family.add(found.where(F.pmod("doc", F.lit(batches)) == k).select("suffix"))
    hits = saved(found.join(family.repeated(), "suffix", "left_semi"), "hits")

    touched = saved(keyed.join(hits.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", "text"), "texts")
    whole, unclear = _resolve(hits, length)
    blocks = saved(_blocks(touched.join(unclear, "doc"), length), "blocks")
    again = blocks.groupBy("suffix").agg(F.count("*").alias("times")).where("times > 1").select("suffix")
    whole_blocks, unclear = _resolve(saved(blocks.join(again, "suffix", "left_semi"), "hits"), length)
    windows = saved(_windows(touched.join(unclear, "doc"), length), "windows")
    twice = windows.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    single = windows.join(twice, "hash", "left_semi").select("doc", "low", (F.col("low") + length).alias("end"))
    spans = whole.unionAll(whole_blocks).unionAll(single).distinct() \
        .groupBy("doc").agg(F.collect_list(F.struct("low", "end")).alias("spans"))
    cut = saved(_cut(touched.join(spans, "doc")), "cut")

    rows = entries.where("suffix is null").select("doc_id", "doc", F.col("high").alias("n_bytes"), "sha256")
    return (rows.join(cut, "doc", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                    F.lower(F.hex(F.coalesce("kept", "sha256"))).alias("kept_sha256"),
                    F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans")))


def _cut(rows: DataFrame) -> DataFrame:
    """Merge each text's spans, and digest what they leave."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, spans = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans")):
                raw = text.encode()
                low, end = (own.values.field(k).to_numpy() for k in (0, 1))
                change = np.bincount(low, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
                gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                removed.append(int(gone.sum()))
                kept.append(hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone[1:-1]].tobytes()).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, span)],
                                             ["doc", "n_removed", "kept", "spans"])
    return rows.mapInArrow(run, "doc long, n_removed long, kept binary, spans array<struct<start:long,end:long>>")
