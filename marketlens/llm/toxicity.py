"""Toxicity by a small convolutional text classifier, trained here in NumPy.

Words are hashed into a table of embeddings.  Filters of several widths slide
over the whole text, each keeps its strongest response, and a logistic layer
turns those into a score.  A filter of width w is a sum of w table look-ups per
position, so scoring costs a few array passes however long a text is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import LOWER, RangeHashes, pieces, word_spans

BUCKETS = 1 << 16
#: Steps of the score, from 0 to 1, by which texts are counted for thresholds.
STEPS = 1000
_IS_LETTER = (LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128)


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter runs of all texts, A-Z lower-cased, and the offset of each text's run."""
    starts, ends, first = word_spans(_IS_LETTER[data], offsets)
    return (RangeHashes(LOWER[data]).of(starts, ends) >> np.uint64(48)).astype(np.uint16), first


@dataclass
class ToxicityModel:
    """Embeddings, filters[w] of shape (w, dimensions, filters), output weights, and thresholds by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def responses(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's strongest response per filter (0 at least), and the position that gave it (-1: none)."""
        texts = len(first) - 1
        top, where = [], []
        for f in self.filters:
            width, count = f.shape[0], f.shape[2]
            out, at = np.zeros((texts, count), np.float32), np.full((texts, count), -1)
            if len(words) >= width:
                sums = sum((self.embeddings @ f[k])[words[k:len(words) - width + 1 + k]] for k in range(width))
                for t in range(texts):
                    a, b = first[t], first[t + 1] - width + 1
                    if b > a:
                        best = sums[a:b].argmax(axis=0)
                        value = sums[a:b][best, np.arange(count)]
                        out[t], at[t] = np.maximum(value, 0), np.where(value > 0, a + best, -1)
            top.append(out)
            where.append(at)
        return np.hstack(top), np.hstack(where)

    def scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.responses(words, first)[0] @ self.weights + self.bias)))


def _initial(words: list[np.ndarray], toxic: np.ndarray, dimensions: int, widths: tuple[int, ...], each: int,
             seen: int, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights; the first dimension starts as how surely a word tells toxic texts from others."""
    held = np.zeros((2, BUCKETS))
    for w, y in zip(words, toxic):
        held[int(y), np.unique(w)] += 1
    counts = np.array([(~toxic).sum(), toxic.sum()])[:, None]
    rest = counts - held
    odds = np.log((held[1] + .5) / (rest[1] + .5)) - np.log((held[0] + .5) / (rest[0] + .5))
    sure = odds / np.sqrt((1 / (held + .5)).sum(axis=0) + (1 / (rest + .5)).sum(axis=0))
    embeddings = rng.normal(0, .05, (BUCKETS, dimensions)).astype(np.float32)
    embeddings[:, 0] = np.clip(sure, -4, 4) / 4
    embeddings[held.sum(axis=0) < seen] = 0
    filters = [rng.normal(0, .1, (w, dimensions, each)).astype(np.float32) for w in widths]
    for f in filters:
        f[0, 0] += 1
    return ToxicityModel(embeddings, filters, np.full(each * len(widths), .5, np.float32), -2.0)


def train(words: list[np.ndarray], toxic: np.ndarray, dimensions: int = 8, widths: tuple[int, ...] = (1, 2, 3),
          each: int = 4, seen: int = 4, steps: int = 600, batch: int = 48, rate: float = .01, pull: float = 5.0,
          seed: int = 7) -> ToxicityModel:
    """Fit the network to hashed words and labels; only each filter's strongest position gets a gradient.

    Filters and output weights follow Adam at ``rate``; the few embeddings that
    a batch touches take plain gradient steps at ``pull``.
    """
    rng = np.random.default_rng(seed)
    model = _initial(words, toxic, dimensions, widths, each, seen, rng)
    common = model.embeddings.any(axis=1)
    order: np.ndarray = np.zeros(0, int)
    small = [model.weights, np.array([model.bias], np.float32), *model.filters]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in small]
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.concatenate([order, rng.permutation(len(words))])
        take, order = order[:batch], order[batch:]
        joined = np.concatenate([words[k] for k in take])
        first = np.concatenate([[0], np.cumsum([len(words[k]) for k in take])])
        top, where = model.responses(joined, first)
        error = (1 / (1 + np.exp(-(top @ model.weights + model.bias))) - toxic[take]).astype(np.float32) / len(take)
        back = error[:, None] * model.weights * (where >= 0)
        grads = [top.T @ error + 1e-4 * model.weights, np.array([error.sum()], np.float32)]
        column = 0
        for f in model.filters:
            width, count = f.shape[0], f.shape[2]
            at, g = where[:, column:column + count], back[:, column:column + count]
            text, which = np.nonzero(at >= 0)
            grad = np.zeros_like(f)
            for k in range(width):
                word = joined[at[text, which] + k]
                np.add.at(grad[k].T, which, g[text, which, None] * model.embeddings[word])
                np.subtract.at(model.embeddings, word, pull * (g[text, which] * common[word])[:, None] * f[k].T[which])
            grads.append(grad)
            column += count
        for p, g, (m, v) in zip(small, grads, moments):
            m += .1 * (g - m)
            v += .001 * (g * g - v)
            p -= rate * (m / (1 - .9 ** step)) / (np.sqrt(v / (1 - .999 ** step)) + 1e-8)
        model.bias = float(small[1][0])
    return model


def scaling(model: ToxicityModel, words: np.ndarray, first: np.ndarray, toxic: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """Slope and shift of the logits that make scores read as probabilities, fitted to texts the training didn't see.

    ``prior`` texts' worth of trust in the old slope and shift keep small samples steady.
    """
    logit = model.responses(words, first)[0] @ model.weights + model.bias
    x = np.stack([logit, np.ones_like(logit)], axis=1).astype(float)
    old = fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + prior * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, x.T @ (p - toxic) + prior * (fit - old)), -1, 1)
    return np.array([max(fit[0], .05), fit[1]])


def rescaled(model: ToxicityModel, fit: np.ndarray) -> ToxicityModel:
    return replace(model, weights=(model.weights * fit[0]).astype(np.float32), bias=float(model.bias * fit[0] + fit[1]))


def calibrate(counts: dict[str | None, np.ndarray], precision: float = .95, enough: int = 20) -> dict[str | None, float]:
    """The lowest threshold per language at which flagged texts are toxic with the given precision.

    ``counts`` has the number of texts by label (0 or 1) and score step.
    Languages with fewer than ``enough`` toxic texts, and None, use the
    threshold of all texts together.
    """
    def lowest(table: np.ndarray) -> float:
        clean, toxic = table[:, ::-1].cumsum(axis=1)[:, ::-1]
        fine = np.flatnonzero((toxic >= precision * (clean + toxic)) & (table.sum(axis=0) > 0))
        return max(.3, float(fine[0] / STEPS)) if len(fine) else .5

    own = {lang: lowest(table) for lang, table in counts.items() if lang is not None and table[1].sum() >= enough}
    return {None: lowest(sum(counts.values()))} | own


def _joined(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*words, np.zeros(0, np.uint16)]), np.cumsum([0, *map(len, words)])


def _fit_without(words: list[np.ndarray], toxic: np.ndarray, aside: np.ndarray) -> tuple[ToxicityModel, np.ndarray]:
    """A model of the texts that aren't put aside, and the scaling of its scores to those that are."""
    rest = np.flatnonzero(~aside)
    if not 0 < toxic[rest].sum() < len(rest):
        rest = np.arange(len(words))  # too few texts to spare any
    model = train([words[k] for k in rest], toxic[rest])
    return model, scaling(model, *_joined([w for w, a in zip(words, aside) if a]), toxic[aside])


def _nothing_learned(toxic: int, texts: int) -> ToxicityModel:
    """Every text scores the share of toxic labels (0 without labels), and none is rejected."""
    share = toxic / texts if texts else 0.0
    return ToxicityModel(np.zeros((BUCKETS, 1), np.float32), [np.zeros((1, 1, 1), np.float32)], np.zeros(1, np.float32),
                         float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30)), {None: math.inf})


def _smallest_hashes(labelled: DataFrame, texts: int, most_rows: int) -> int:
    """A hash that at most ``most_rows`` of the distinct ``hash`` values don't exceed, and nearly as many."""
    if texts <= most_rows:
        return 2 ** 63 - 1
    share = most_rows / texts
    while True:  # hashes are even, so the first try nearly always fits
        last = -2 ** 63 + int(share * (1 - 3 / math.sqrt(most_rows)) * 2 ** 64)
        if labelled.where(F.col("hash") <= last).count() <= most_rows:
            return last
        share *= .9


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text and perhaps lang) and their ``labels`` (doc_id, toxic: 0 or 1).

    The network learns from at most ``most_rows`` distinct texts, those with the
    smallest hash; their whole texts count.  Thresholds by language come from all
    distinct labelled texts, each scored by a network that didn't learn from it:
    besides the one of the whole sample there are four that each leave out a
    quarter.  lang serves the thresholds only, never the score.  Rows without
    text, doc_id or label aren't learned from.  Without both toxic and other
    texts all scores are the share of toxic labels, and nothing is rejected.

    Texts are hashed and scored where they lie; only hashes, labels and scores
    are joined.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.where("text is not null").select("doc_id", "text", lang.alias("lang"), F.xxhash64("text").alias("hash"))
    marks = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Equal texts count once: the row with the smallest doc_id stands for them.
    labelled = saved(texts.select("doc_id", "lang", "hash").join(marks, "doc_id").groupBy("hash")
                     .agg(F.max("toxic").alias("toxic"), F.min("lang").alias("lang"), F.min("doc_id").alias("doc_id")), "labelled")
    count, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < count:
        return _nothing_learned(bad, count)
    last = _smallest_hashes(labelled, count, most_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in pieces(batch.column("text")):
                words, first = word_buckets(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                     *(batch.column(c).slice(start, end - start) for c in ("toxic", "hash"))], ["words", "toxic", "hash"])
    # The sample has at most most_rows small rows: safe to send everywhere.
    sample = F.broadcast(labelled.where(F.col("hash") <= last).select("hash", "doc_id", "toxic"))
    taken = texts.where(F.col("hash") <= last).select("doc_id", "text", "hash").join(sample, ["hash", "doc_id"]).select("text", "toxic", "hash") \
        .mapInArrow(hashed, "words binary, toxic int, hash long").dropDuplicates(["hash"]).toPandas().sort_values("hash")
    words, toxic, hashes = [np.frombuffer(w, np.uint16) for w in taken["words"]], taken["toxic"].to_numpy() == 1, taken["hash"].to_numpy(np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return _nothing_learned(bad, count)
    parts = [_fit_without(words, toxic, hashes % 4 == part) for part in range(4)]
    whole = rescaled(train(words, toxic), np.mean([fit for _, fit in parts], axis=0))
    models = [*(rescaled(*part) for part in parts), whole]

    def stepped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in pieces(batch.column("text")):
                hashes, steps = batch.column("hash").to_numpy()[start:end], np.zeros(end - start, np.int32)
                by = np.where(hashes <= last, hashes % 4, 4)
                words, first = word_buckets(data, offsets)
                for part in np.unique(by):
                    own = np.flatnonzero(by == part)
                    steps[own] = models[part].scores(*_joined([words[first[k]:first[k + 1]] for k in own])) * STEPS
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(start, end - start) for c in ("doc_id", "hash")), pa.array(steps)],
                                                 ["doc_id", "hash", "step"])
    steps = texts.select(F.col("doc_id").cast("long"), "text", "hash").mapInArrow(stepped, "doc_id long, hash long, step int").distinct()
    counts: dict[str | None, np.ndarray] = {}
    for r in steps.join(labelled, ["hash", "doc_id"]).groupBy("lang", "toxic", "step").count().collect():
        counts.setdefault(r.lang, np.zeros((2, STEPS + 1), np.int64))[r.toxic, r.step] += r["count"]
    whole.thresholds = calibrate(counts)
    return whole


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that ``score_toxicity`` rejects; columns stay as they are, and no row is moved."""
    has_lang = "lang" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist() if has_lang else [None] * len(batch)
            limits = np.array([model.thresholds.get(x, model.thresholds[None]) for x in langs])
            for start, end, data, offsets in pieces(batch.column("text")):
                keep = model.scores(*word_buckets(data, offsets)).astype(float) < limits[start:end]
                yield batch.slice(start, end - start).filter(pa.array(keep))
    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id, score (0 to 1) and rejected (score at or over the threshold of the row's lang).

    ``docs`` needs doc_id and text, and may have lang; other columns are
    ignored.  The score depends on the text alone.  A null or empty text gets
    the score of a text without words.  Rows without lang, or with one that has
    no threshold of its own, use the common threshold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in pieces(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in ("doc_id", "lang")),
                     pa.array(model.scores(*word_buckets(data, offsets)).astype(float))], ["doc_id", "lang", "score"])
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    common = F.lit(model.thresholds[None])
    own = F.create_map(*(F.lit(x) for k, v in model.thresholds.items() if k is not None for x in (k, v)))
    limit = F.coalesce(F.try_element_at(own, "lang"), common) if len(model.thresholds) > 1 else common
    return docs.select(F.col("doc_id").cast("long"), "text", lang.alias("lang")) \
        .mapInArrow(run, "doc_id long, lang string, score double") \
        .select("doc_id", "score", (F.col("score") >= limit).alias("rejected"))
