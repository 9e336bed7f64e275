"""Documents that contain benchmark passages, found by q-gram filtering.

Every passage of a benchmark item of a fixed length is a window, wherever it
starts.  If a text region matches a window of n characters with at most k
edits, the two share at least n - q + 1 - k * q character q-grams, and these lie
on neighbouring diagonals (text position minus item position).  Shared q-grams
are therefore counted in overlapping bands of diagonals; windows that reach the
bound are verified by a banded alignment.  The filter loses no match within the edit budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.textarrays import LOWER, RangeHashes, mix, pieces

#: Pairs of equal q-grams in texts and items that are compared at once.
MANY = 100_000
#: Accented Latin, Greek and Cyrillic capitals in UTF-8: lead byte, first and last second byte.
_CAPITALS = [(0xC3, 0x80, 0x9E), (0xCE, 0x91, 0xAB), (0xD0, 0x90, 0xAF)]
_PLAIN = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 48) & (LOWER <= 57) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, everything between them as one space; with each text's offsets."""
    out = _PLAIN[data]
    for lead, low, high in _CAPITALS:
        capital = np.flatnonzero((out[:-1] == lead) & (out[1:] >= low) & (out[1:] <= high)) + 1
        carry = capital[out[capital] >= 0xA0]  # the small letter has the next lead byte
        out[capital] += 32
        out[carry] -= 64
        out[carry - 1] += 1
    keep = out != 32
    keep[1:] |= keep[:-1] & (out[1:] == 32)
    keep[offsets[:-1][offsets[:-1] < len(out)]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@dataclass(frozen=True)
class Passages:
    """Benchmark items, the windows to look for, and an index of the items' q-grams."""

    q: int
    items: list[int | None]
    text: np.ndarray       # of all items, one after another
    begin: np.ndarray      # where each item starts, and the end
    sizes: np.ndarray      # two rows: the length of each item's windows, and its own length if it is compared whole as well (0: not)
    edits: np.ndarray      # allowed in such a window
    grams: np.ndarray      # distinct hashes, sorted
    first: np.ndarray      # where each gram's occurrences start
    place: np.ndarray      # of each occurrence in the text
    maybe: np.ndarray      # by the top 20 bits of a hash: whether a gram can be here

    def windows(self) -> np.ndarray:
        """Number of windows of each item."""
        return np.where(self.sizes > 0, np.diff(self.begin) - self.sizes + 1, 0).sum(axis=0)


def passage_index(items: list[tuple[int, str]], q: int = 12, length: int = 50, rate: float = .07) -> Passages:
    """Index items (id, text): a window of ``length`` characters at every position, each allowing ``rate`` edits per character.

    Shorter items are one window.  Items of under three windows are compared
    whole as well: their edits may crowd where all windows overlap.
    """
    raw = [text.encode("utf-8", "replace") for _, text in items]
    text, begin = plain_text(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    own = np.diff(begin)
    sizes = np.stack([np.where(own >= 3 * q, np.minimum(own, length), 0), np.where((own > length) & (own < 3 * length), own, 0)])
    edits = np.maximum(np.minimum((sizes * rate).astype(int), (sizes - q) // q), 0)
    hashes = RangeHashes(text).windows(q)
    place = np.arange(len(hashes))
    place = place[place + q <= np.repeat(begin[1:], own)[:len(hashes)]]
    place = place[np.argsort(hashes[place], kind="stable")]
    grams, first = np.unique(hashes[place], return_index=True)
    maybe = np.zeros(1 << 20, bool)
    maybe[grams >> np.uint64(44)] = True
    return Passages(q, [item for item, _ in items], text, begin, sizes, edits, grams, np.append(first, len(place)), place, maybe)


def _edits(index: Passages, text: np.ndarray, window: np.ndarray, sizes: np.ndarray, budget: np.ndarray, low: np.ndarray, width: int,
           begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fewest edits between each window and any region of text[begin:end] that starts at low..low + width; over budget: budget + 1."""
    step = np.arange(width, dtype=np.int32)
    cost, out = np.zeros((len(window), width), np.int32), budget + 1
    alive = np.arange(len(window))
    for row in range(sizes.max()):
        if row % 6 == 5:  # costs never fall, so most windows drop out early
            stay = (cost.min(axis=1) <= budget) & (sizes > row)
            cost, alive = cost[stay], alive[stay]
            window, sizes, budget, low, begin, end = (x[stay] for x in (window, sizes, budget, low, begin, end))
        at = low[:, None] + step + row
        inside = (at >= begin[:, None]) & (at < end[:, None])
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == index.text[np.minimum(window + row, len(index.text) - 1), None])
        best = cost + ~same
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)   # a character that the text lacks
        cost = np.minimum.accumulate(best - step, axis=1) + step   # characters that the text adds
        done = sizes == row + 1
        if done.any():
            out[alive[done]] = np.minimum(cost[done].min(axis=1), budget[done] + 1)
    return out


def _exact(index: Passages, text: np.ndarray, window: np.ndarray, sizes: np.ndarray, low: np.ndarray, width: int,
           begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether text[begin:end] has each window unchanged at one of low..low + width - 1, by hash."""
    out = np.zeros(len(window), bool)
    if len(window):
        longest = int(sizes.max())
        distinct, which = np.unique(window, return_inverse=True)
        copies = index.text[np.minimum(distinct[:, None] + np.arange(longest), len(index.text) - 1)]
        wanted = RangeHashes(copies.ravel()).of(which * longest, which * longest + sizes)
        hashes = RangeHashes(text)
        for at in (low + step for step in range(width)):
            inside = np.flatnonzero(~out & (at >= begin) & (at + sizes <= end))
            out[inside] = hashes.of(at[inside], at[inside] + sizes[inside]) == wanted[inside]
    return out


def _windows_found(index: Passages, sizes: np.ndarray, budget: np.ndarray, text: np.ndarray, offsets: np.ndarray,
                   at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows (text number, item, edits), one per window that matches; at and place are of the q-grams that text and items share."""
    item = np.searchsorted(index.begin, place, "right") - 1
    used = sizes[item] > 0
    at, place, item = at[used], place[used], item[used]
    source = np.searchsorted(offsets, at, "right") - 1
    # Matching q-grams of one region spread over at most ``most`` diagonals, so one of two overlapping bands has all.
    most, reach = int(budget.max()) + 1, int(np.diff(index.begin).max())
    spread = (len(text) + reach) // most + 3
    key = (source * len(index.items) + item) * spread + (at - place + index.begin[item] + reach) // most + 1
    key, place = np.concatenate([key, key - 1]), np.concatenate([place, place])
    order = np.lexsort((place, key))
    first = np.concatenate([[0], np.cumsum(order < len(at))])
    key, place = key[order], place[order]
    pair, band = np.divmod(key, spread)
    item = pair % len(index.items)
    # A window that matches holds a run of ``bound`` shared q-grams, in the order of their places.
    last = np.arange(len(key)) + sizes[item] - index.q - budget[item] * index.q
    full = last < len(key)
    last[~full] = 0
    full &= (key[last] == key) & (place[last] - place <= sizes[item] - index.q)
    full &= first[last + 1] > first[:-1]  # else the next band has the whole run too
    key, band, pair, item, last, place = key[full], band[full], pair[full], item[full], place[last[full]], place[full]
    low = np.maximum(last + index.q - sizes[item], index.begin[item])
    high = np.minimum(place, index.begin[item + 1] - sizes[item])
    low[1:] = np.where(key[1:] == key[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:])
    times = np.maximum(high - low + 1, 0)
    upto = np.cumsum(times)
    run = np.repeat(np.arange(len(times)), times)
    window = np.arange(len(run)) + (low - upto + times)[run]
    source, item = np.divmod(pair[run], len(index.items))
    start = (band[run] - 2) * most - reach + window - index.begin[item]
    exact = _exact(index, text, window, sizes[item], start, 4 * most, offsets[source], offsets[source + 1])
    edits = np.where(exact, 0, budget[item] + 1)
    pairs = source * len(index.text) + window
    rest = np.flatnonzero(~np.isin(pairs, pairs[exact]))  # an exact copy settles a text's window
    for k in range(0, len(rest), 2000):
        part = rest[k:k + 2000]
        edits[part] = _edits(index, text, window[part], sizes[item[part]], budget[item[part]], start[part], 4 * most,
                             offsets[source[part]], offsets[source[part] + 1])
    good = edits <= budget[item]
    order = np.lexsort((edits[good], window[good], source[good]))
    rows, window = np.stack([source, item, edits])[:, good][:, order], window[good][order]
    new = np.ones(len(window), bool)
    new[1:] = (rows[0, 1:] != rows[0, :-1]) | (window[1:] != window[:-1])
    return rows[:, new]


def _in_new_region(text: np.ndarray, offsets: np.ndarray, reach: int) -> np.ndarray:
    """Marks the characters of regions of ``reach`` characters that don't start earlier in the same text as well."""
    source = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    hashes = RangeHashes(text).windows(reach)
    whole = np.flatnonzero(np.arange(len(hashes)) + reach <= np.repeat(offsets[1:], np.diff(offsets))[:len(hashes)])
    new = np.ones(len(text), bool)
    new[whole] = False
    new[whole[np.unique(hashes[whole] ^ mix(source[whole]), return_index=True)[1]]] = True
    starts = np.concatenate([np.zeros(reach, int), np.cumsum(new)])
    return starts[reach:] > starts[:-reach]


def matches(index: Passages, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (text number, item, edits): one per text and window of an item that it has within the window's budget.

    Where texts and items share very many q-grams, as when both repeat a word
    for pages, equal regions of a text are searched once and texts a few at a time.
    """
    none = np.zeros((3, 0), int)
    if not len(index.grams):
        return none
    hashes = RangeHashes(text).windows(index.q)
    at = np.flatnonzero(index.maybe[hashes >> np.uint64(44)])
    found = np.searchsorted(index.grams, hashes[at])
    true = index.grams[np.minimum(found, len(index.grams) - 1)] == hashes[at]
    at, found = at[true], found[true]
    times = index.first[found + 1] - index.first[found]
    if times.sum() > MANY:
        middle = int(np.searchsorted(offsets, len(text) // 2, "right"))
        middle = min(middle, len(offsets) - 2)
        if middle > 0:
            cut = offsets[middle]
            second = matches(index, text[cut:], offsets[middle:] - cut)
            second[0] += middle
            return np.concatenate([matches(index, text[:cut], offsets[:middle + 1]), second], axis=1)
        new = _in_new_region(text, offsets, int((index.sizes + index.edits).max()))[at]
        at, found, times = at[new], found[new], times[new]
    upto = np.cumsum(times)
    place = index.place[np.repeat(index.first[found] - upto + times, times) + np.arange(times.sum())]
    return np.concatenate([none, *(_windows_found(index, sizes, budget, text, offsets, np.repeat(at, times), place)
                                   for sizes, budget in zip(index.sizes, index.edits) if sizes.any())], axis=1)


def contaminated(docs: DataFrame, benchmark: DataFrame, block: int = 20_000, **how: float) -> DataFrame:
    """Documents with passages of benchmark items, whole or a window's length from anywhere, within the edit budget.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Returns one row per document and item: doc_id, item_id,
    windows (of the item), found (windows that the document has) and edits (in
    the closest of them).  Lengths and edits count UTF-8 bytes.  Punctuation, spacing
    and the case of Latin, Greek and Cyrillic letters don't count.  Null and
    empty texts match nothing, nor do items of under three q-grams' length.
    Repeated rows are reported each.

    Items are taken ``block`` at a time, each block's index going to every task,
    so memory doesn't grow with the benchmark; the documents are read once per
    block.
    """
    out = None
    for index in _indexes(benchmark, block, **how):
        found = _scan(docs, index)
        out = found if out is None else out.unionAll(found)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, block: int = 20_000, **how: float) -> DataFrame:
    """``docs`` without the rows that ``contaminated`` reports; columns stay as they are, and no row is moved."""
    spark, schema = docs.sparkSession, docs.schema
    for index in _indexes(benchmark, block, **how):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end, data, offsets in pieces(batch.column("text")):
                    keep = np.ones(end - start, bool)
                    keep[matches(shared.value, *plain_text(data, offsets))[0]] = False
                    yield batch.slice(start, end - start).filter(pa.array(keep))
        docs = docs.mapInArrow(run, schema)
    return docs


def _indexes(benchmark: DataFrame, block: int, **how: float) -> Iterator[Passages]:
    """Indexes over all benchmark items, about ``block`` items each; at least one."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // block))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield passage_index([(r.item_id, r.text) for r in part.toLocalIterator()], **how)


def _scan(docs: DataFrame, index: Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        items, totals = pa.array(index.items, pa.int64()), index.windows()
        for batch in batches:
            for first, _, data, offsets in pieces(batch.column("text")):
                found = matches(index, *plain_text(data, offsets))
                if not found.size:
                    continue
                pairs, at, counts = np.unique(found[:2], axis=1, return_inverse=True, return_counts=True)
                least = np.full(len(counts), np.iinfo(np.int64).max)
                np.minimum.at(least, np.ravel(at), found[2])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + pairs[0])), items.take(pa.array(pairs[1])),
                     pa.array(totals[pairs[1]], pa.int64()), pa.array(counts, pa.int64()), pa.array(least, pa.int64())],
                    ["doc_id", "item_id", "windows", "found", "edits"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, item_id long, windows long, found long, edits long")
