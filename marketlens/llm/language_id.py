"""Language identification by nearest centroid over TF-IDF n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.textarrays import LOWER, pieces

DIMENSIONS = 2048

#: Letters as bytes, lower-cased; everything else counts as a space.
_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint32)


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed counts of each text's two- and three-byte letter n-grams, as a (texts, DIMENSIONS) array."""
    letters = _LETTERS[data]
    # Capitals of the Latin-1 letters: the second byte after C3 is 32 lower.
    capital = np.flatnonzero((letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] <= 0x9E)) + 1
    letters[capital] += 32
    two = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] + letters[2:] * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - (DIMENSIONS.bit_length() - 1))
    cells = [((x ^ (x >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> shift for x in (two, three)]
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for n, cell in ((2, cells[0]), (3, cells[1])):
            if b - a >= n:
                out[k] += np.bincount(cell[a:b - n + 1], minlength=DIMENSIONS)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids with their language, inverse document frequencies, and the least cosine of each centroid."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; the first centres are spread out: each is the vector farthest from those before it."""
    centres = [x.mean(axis=0)]
    for _ in range(min(k, len(x)) - 1):
        centres.append(x[np.argmin((x @ np.array(centres).T).max(axis=1))])
    c = np.array(centres)
    for _ in range(steps):
        own = (x @ c.T).argmax(axis=1)
        sums = np.array([x[own == j].sum(axis=0) if (own == j).any() else c[j] for j in range(len(c))])
        c = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return c, (x @ c.T).argmax(axis=1)


def fit_languages(labelled: DataFrame, per_language: int = 400, centroids: int = 3, reject: float = 0.005) -> LanguageModel:
    """Learn from the columns text and lang of ``labelled``; rows without either are left out.

    Document frequencies come from all rows.  The centroids come from at most
    ``per_language`` distinct texts of each language, those with the smallest
    hash, and are ``centroids`` clusters of them.  ``reject`` is the share of a
    cluster's own texts that lie outside its accepted distance.  Without any row
    the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column("text")):
                held += (ngram_counts(data, offsets) > 0).sum(axis=0)
                texts += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(texts, held))], ["cell", "n"])

    found = dict(rows.select("text").mapInArrow(frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    total = found.pop(-1, 0)
    if not total:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32), np.zeros(0))
    held = np.array([found[k] for k in range(DIMENSIONS)], float)
    idf = np.log((1 + total) / (1 + held)) + 0.1

    # Only hashes are ranked, and each task sends per_language of a language at most; the texts are then taken where they lie.
    rows = rows.withColumn("pick", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("pick")
    last = dict(rows.select("lang", "pick").distinct().withColumn("nth", F.row_number().over(order))
                .where(F.col("nth") <= per_language).groupBy("lang").agg(F.max("pick")).collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("pick").to_pylist()))
            new = []
            for k, key in enumerate(keys):
                if key[1] <= last[key[0]] and key not in seen:
                    seen.add(key)
                    new.append(k)
            taken = batch.take(pa.array(new, pa.int64()))
            for start, end, data, offsets in pieces(taken.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(taken.column(c).slice(start, end - start) for c in ("lang", "pick")),
                     pa.array([row.tobytes() for row in ngram_counts(data, offsets)], pa.binary())], ["lang", "pick", "counts"])

    taken = rows.mapInArrow(count, "lang string, pick long, counts binary").dropDuplicates(["lang", "pick"]).toPandas() \
        .sort_values(["lang", "pick"])
    model = LanguageModel([], np.zeros((0, DIMENSIONS)), idf.astype(np.float32), np.zeros(0))
    languages, centres, least = [], [], []
    for lang, group in sorted(taken.groupby("lang")):
        x = model.vectors(np.frombuffer(b"".join(group["counts"]), np.float32).reshape(-1, DIMENSIONS))
        c, own = _clusters(x, centroids)
        for j in range(len(c)):
            if (own == j).any():
                languages.append(lang)
                centres.append(c[j])
                least.append(np.quantile(x[own == j] @ c[j], reject))
    return LanguageModel(languages, np.array(centres, np.float32), model.idf, np.array(least))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred, score and rejected.

    ``docs`` needs doc_id and text; other columns are ignored.  lang_pred is the
    language of the nearest centroid and score its cosine (0 to 1).  rejected
    marks texts farther from it than nearly all texts it was learned from.  A
    text that is null or has no letter is 'und' with score 0, and rejected; so is
    every text if the model knows no language.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            for start, end, data, offsets in pieces(batch.column("text")):
                cosine = model.vectors(ngram_counts(data, offsets)) @ model.centroids.T
                near = cosine.argmax(axis=1)
                score = np.clip(cosine[np.arange(len(near)), near], 0, 1)
                known = lettered.slice(start, end - start).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(np.where(known, names[near], "und"), pa.string()),
                     pa.array(np.where(known, score, 0).astype(float)), pa.array(~known | (score < model.least[near]))],
                    ["doc_id", "lang_pred", "score", "rejected"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
