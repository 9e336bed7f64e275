"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Two words so near agree in their first half or in their second half.  Words that
share a half and have the same or the next length form a block.  Within a block,
one matrix product of letter counts gives the squared distances between all of
its words; an edit moves them by two at most, so only those pairs are compared
letter by letter.  Large blocks are cut, and their parts meet in pairs, each pair
in its own row, so that no task holds more than two parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import saved

#: Letters of Western European languages, as one run.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: A-Z to a-z; other letters keep their case.
LOWER = {k: k + 32 for k in range(65, 91)}


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """word and n: the letter runs of all texts, A-Z lower-cased, of ``shortest`` letters and ``least`` occurrences or more.

    ``docs`` needs text; other columns are ignored, and null texts have no words.
    Tasks count before anything is sent.
    """
    def flushed(held: Counter[str]) -> pa.RecordBatch:
        runs, counts = [r.translate(LOWER) for r in held], list(held.values())
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(LETTERS.findall(text.as_py() or ""))
                if len(held) > 200_000:
                    yield flushed(held)
        yield flushed(held)
    return docs.select("text").mapInArrow(run, "word string, n long").where(F.char_length("word") >= shortest) \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _blocks(words: DataFrame, most: int) -> DataFrame:
    """Rows of words that share a half: size (length of the shorter words), first (which half), near and others.

    ``near`` and ``others`` hold about ``most`` words each (fewer if these have over 50 letters), with their n.  Words
    of ``near`` are to be compared with each other if ``others`` is null, else
    with those of ``others`` only.
    """
    size, length = F.col("key.size"), F.char_length("word")
    middle = F.floor(size / 2).cast("int")
    half = F.when(F.col("key.first"), F.substring("word", F.lit(1), middle)) \
        .otherwise(F.substring("word", length - size + middle + 1, length))
    keys = [F.struct((length - less).alias("size"), F.lit(first).alias("first")) for less in (0, 1) for first in (True, False)]
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).where(size > 0) \
        .withColumn("key", F.struct("key.size", "key.first", half.alias("half")))
    counts = keyed.groupBy("key").agg(F.count("*").alias("words")).where("words > 1") \
        .select("key", F.ceil(F.col("words") * F.greatest("key.size", F.lit(50)) / (50 * most)).cast("int").alias("parts"))
    dealt = keyed.join(counts, "key").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Blocks are small but costly to compare, so their number of partitions is fixed: by size they would end up in one task.
    return dealt.select("key", "part", F.struct("word", "n").alias("word"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")) \
        .repartition(parts, "key", "low", "high").groupBy("key", "low", "high") \
        .agg(F.collect_list(F.when(F.col("part") == F.col("low"), F.col("word"))).alias("near"),
             F.collect_list(F.when(F.col("part") > F.col("low"), F.col("word"))).alias("others")) \
        .select("key.size", "key.first", "near", F.when(F.col("low") < F.col("high"), F.col("others")).alias("others"))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word (a row of code points) holds each letter, and all characters outside the alphabet together."""
    column = np.where((letters >= 97) & (letters < 123), letters - 97, np.where((letters >= 0xC0) & (letters < 0x100), letters - 0xC0 + 26, 90))
    cells = np.arange(len(letters))[:, None] * 91 + column
    # Single precision is exact for the squares of short words.
    return np.bincount(cells.ravel(), minlength=len(letters) * 91).reshape(-1, 91).astype(np.float32 if letters.shape[1] < 2000 else float)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Per row of code points, whether one replaced letter, or one inserted if ``long`` is longer, turns ``short`` into ``long``."""
    same = short == long[:, :short.shape[1]]
    if short.shape == long.shape:
        return (~same).sum(axis=1) == 1
    before = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def near_pairs(size: int, first: bool, words: list[str], parted: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of a block that one edit tells apart; the first of each pair has the length ``size``.

    All words have that length or one letter more, and share their first half or,
    if ``first`` is false, their second; pairs that share both are left to the
    block of their first half.  With ``parted``, only pairs of a word before that
    position and one from it on count.
    """
    lengths = np.array([len(w) for w in words])
    at = [np.flatnonzero(lengths == size + more) for more in (0, 1)]
    letters = [np.frombuffer("".join(words[k] for k in own).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(len(own), size + more)
               for more, own in enumerate(at)]
    counts = [letter_counts(x) for x in letters]
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for more in (0, 1):
        squares = (counts[more] ** 2).sum(axis=1)
        for start in range(0, len(at[0]), 512):
            some = counts[0][start:start + 512]
            apart = (some ** 2).sum(axis=1)[:, None] + squares - 2 * some @ counts[more].T
            i, j = np.nonzero(apart <= 2)
            i += start
            fine = one_edit(letters[0][i], letters[more][j])
            if not more:
                fine &= i < j
            if not first:
                fine &= (letters[0][i, :size // 2] != letters[more][j, :size // 2]).any(axis=1)
            i, j = at[0][i[fine]], at[more][j[fine]]
            if parted is not None:
                fine = (i < parted) != (j < parted)
                i, j = i[fine], j[fine]
            found.append((i, j))
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame, block: int = 2000) -> DataFrame:
    """All pairs of distinct ``words`` (word, n) that one edit tells apart, in both directions: word, n, near, near_n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (size, first) in enumerate(zip(batch.column("size").to_pylist(), batch.column("first").to_pylist())):
                near, others = (batch.column(c)[k].values for c in ("near", "others"))
                word, n = (pa.concat_arrays([x.field(c) for x in (near, others) if x is not None]) for c in (0, 1))
                i, j = near_pairs(size, first, word.to_pylist(), None if others is None else len(near))
                if len(i):
                    one, two = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                    yield pa.RecordBatch.from_arrays([word.take(one), n.take(one), word.take(two), n.take(two)], ["word", "n", "near", "near_n"])
    return _blocks(words, block).mapInArrow(run, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 2, block: int = 2000) -> DataFrame:
    """For each of the distinct ``words`` (word, n): the more frequent word that it probably misspells.

    Returns word, n, n_near (words that one edit tells apart), form (the most
    frequent of these, ties to the first in code-point order, if it occurs at
    least ``times`` as often; else null), form_n, and root, which following the
    forms ends at (the word itself if it has none).  An empty table gives none.
    """
    words = saved(words.select("word", "n"), "words")
    best = near_words(words, block).groupBy("word") \
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    grown = -F.col("best.less") >= times * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(grown, F.col("best.near")).alias("form"), F.when(grown, -F.col("best.less")).alias("form_n")), "forms")

    # Counts grow with each step, so chains are short; each round doubles the steps taken.
    roots, moved = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(after, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
