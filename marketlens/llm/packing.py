"""Packing tokenised documents into sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of the rest, longest
first.  Each piece is a whole training sequence, so no sequence crosses
documents and nothing is padded.  Sequences of equal length share a bucket and
are numbered one after another, ready for batches of one length (dataset
decomposition: Pouransari et al., 2024).
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import RangeHashes, pieces

#: White space too long for the encoder's pattern, which runs out of stack on it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: How byte-level BPE files cut text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level BPE files write each byte as one printable letter; this maps the letters back."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Token ids of whole texts, for a byte-level BPE file of the ``tokenizers`` library.

    A space before a visible character always starts a new token, so the
    stretches between such spaces are encoded one by one and remembered.
    Strings of the file's added tokens get those tokens' ids, and the text
    between them is encoded on its own.
    """

    #: Stretches, and tokens of all of them, remembered within a task before it starts afresh.
    MOST, MOST_IDS = 300_000, 4_000_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, added = file["model"]["vocab"], file.get("added_tokens") or []
        if any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self._added = {t["content"]: t["id"] for t in added}
        contents = sorted((c.encode() for c in self._added), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, contents))) if contents else None
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items()
                 if all(c in letters for c in token) and token not in self._added}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._opens = np.zeros(256, bool)  # bytes that start a character which is surely not white space
        self._opens[33:127] = True
        self._opens[0xC3:0xE1] = True
        self._opens[0xE4:0xF5] = True
        self.forget()

    def forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._starts = array("I"), array("q", [0])

    def _added_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand in the texts."""
        if self._special is None or not self._special.search(raw):
            return []
        return [m.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in self._special.finditer(raw, a, b)]

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without added tokens."""
        ids, at = [], 0
        for m in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The run is one piece, but its last character belongs to what follows.
            end = m.end() - (m.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at:m.start()]) + self._encoding._encode_single_piece(text[m.start():end])
            at = end
        return ids + self._encoding.encode_ordinary(text[at:])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offset of each text's run."""
        if len(self._known) > self.MOST or len(self._ids) > self.MOST_IDS:
            self.forget()
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & self._opens[data[1:]]
        raw = data.tobytes()
        added = self._added_spans(raw, offsets)
        for a, b in added:
            cut[max(a - 1, 0):b] = False  # a space before an added token ends its text
        cut[[x for span in added for x in span]] = True
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(RangeHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        place = np.empty(len(distinct), np.int64)
        for k, h in enumerate(distinct.tolist()):
            at = self._known.get(h)
            if at is None:
                at = self._known[h] = len(self._starts) - 1
                text = raw[starts[first[k]]:ends[first[k]]].decode("utf-8", "replace")
                self._ids.extend([self._added[text]] if text in self._added else self._plain(text))
                self._starts.append(len(self._ids))
            place[k] = at
        ids, bounds = np.frombuffer(self._ids, np.uint32) if self._ids else np.zeros(0, np.uint32), np.frombuffer(self._starts, np.int64)
        place = place[which]
        lengths = bounds[place + 1] - bounds[place]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        tokens = ids[np.repeat(bounds[place] - upto[:-1], lengths) + np.arange(upto[-1])]
        return tokens, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteBpe:
    return ByteBpe(path)


def decompose(length: int, longest: int) -> list[int]:
    """Powers of two that add up to ``length``: none above ``longest``, longest first."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def document_pieces(docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's tokens, cut into pieces of power-of-two length.

    ``docs`` needs doc_id and text; other columns are ignored.  A document's
    tokens are its text's ids and then ``end_id``, so a null or empty text is
    one piece of one token.  Repeated rows are packed as often as they occur.
    Returns doc_id, start (tokens of the document before the piece), length,
    doc_tokens, ids (the piece's ids as little-endian unsigned 32-bit numbers),
    and task and place, by which ``numbered`` gives sequence numbers.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, taken = _encoder(tokenizer_path), TaskContext.get().partitionId(), {}
        table = [decompose(k, longest) for k in range(longest)]
        for batch in batches:
            for first, _, data, offsets in pieces(batch.column("text")):
                ids, bounds = encoder.encode(data, offsets)
                raw = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                row, starts, lengths, places = [], [], [], []
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    at = 0
                    for n in [longest] * ((b - a) // longest) + table[(b - a) % longest]:
                        row.append(k)
                        starts.append(at)
                        lengths.append(n)
                        places.append(taken.get(n, 0))
                        taken[n] = places[-1] + 1
                        at += n
                totals = np.diff(bounds)[row]
                edges = np.concatenate([[0], np.cumsum(lengths)]) * 4
                blobs = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first).take(pa.array(row, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), blobs,
                     pa.array(np.full(len(row), task), pa.int64()), pa.array(places, pa.int64())],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "task", "place"])
        # The worker process lives on for other jobs, so give the memory back.
        encoder.forget()
        pa.default_memory_pool().release_unused()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary, task long, place long")


def numbered(cut: DataFrame) -> DataFrame:
    """Give each piece its sequence_id: gapless from 0, the longest bucket first, and its offset there (0).

    ``cut`` has the columns length, task and place of ``document_pieces``; it is
    written once, so that the numbers hold however often the result is read.
    """
    cut = saved(cut, "pieces")
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("rows"))
    buckets = counts.groupBy("length").agg(F.sum("rows").alias("bucket"))
    before = buckets.select("length", (F.sum("bucket").over(Window.orderBy(F.desc("length"))) - F.col("bucket")).alias("base"))
    tasks = counts.select("length", "task", (F.sum("rows").over(Window.partitionBy("length").orderBy("task"))
                                             - F.col("rows")).alias("earlier"))
    # A few small rows per writing task, so the pieces themselves needn't move.
    return (cut.join(F.broadcast(tasks.join(before, "length")), ["length", "task"])
            .withColumn("sequence_id", F.col("base") + F.col("earlier") + F.col("place"))
            .withColumn("offset", F.lit(0).cast("long")).drop("base", "earlier", "task", "place"))
