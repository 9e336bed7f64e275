"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to password-like names, access keys and long
hexadecimal strings.  Beyond them, every long run of letters and digits is
tested against the encoding that its characters suggest: even use of the
alphabet (chi-squared), runs above and below the middle, and correlation of
neighbours.  The tests reject strings with the structure of words, names and
paths.  What is rejected is decided over the whole corpus at a controlled
false-discovery rate, with more weight on longer strings, where the tests can
tell more; the rest look random and are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import LOWER, pieces, word_spans

KINDS = ("assign", "access", "hex", "random")

#: Assignments, access keys and hexadecimal strings.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_CODED = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_IS_CODED = np.zeros(256, bool)
_IS_CODED[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]] = True

#: Alphabets in the order of their values, each with three groups of neighbours.
_ENCODINGS = (("0123456789abcdef", (5, 5, 6)), ("0123456789ABCDEF", (5, 5, 6)),
              ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (13, 13, 6)), ("abcdefghijklmnopqrstuvwxyz234567", (13, 13, 6)),
              ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", (10, 13, 13)), ("0123456789abcdefghijklmnopqrstuvwxyz", (10, 13, 13)),
              ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26, 26, 12)))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all known forms, per kind leftmost and not overlapping."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), kind) for kind, form in ((1, _ACCESS), (2, _HEX)) for m in form.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def randomness(string: str) -> float | None:
    """p-value of the test battery if the string were random in its encoding; None if no encoding fits.

    A string needs letters and digits, else it is a word or a number.
    """
    if string.isalpha() or not any(c.isalpha() for c in string) or not any(c.isdigit() for c in string):
        return None
    string = string.replace("-", "+").replace("_", "/")
    alphabet, groups = next((a, g) for a, g in _ENCODINGS if set(string) <= set(a))
    values = np.array([alphabet.index(c) for c in string], float)
    n, size = len(values), len(alphabet)
    share = np.array(groups) / size
    seen = np.bincount(np.searchsorted(np.cumsum(groups), values, "right"), minlength=3)
    even = math.exp(-((seen - n * share) ** 2 / (n * share)).sum() / 2)

    high = values >= size / 2
    up = int(high.sum())
    down = n - up
    if up and down:
        mean = 2 * up * down / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = math.erfc(abs(1 + (high[1:] != high[:-1]).sum() - mean) / spread / math.sqrt(2))
    else:
        runs = 2.0 ** (1 - n)
    centred = values - values.mean()
    power = (centred ** 2).sum()
    serial = math.erfc(abs((centred[1:] * centred[:-1]).sum() / power) * math.sqrt(n / 2)) if power else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (even, runs, serial))  # Fisher's method, six degrees of freedom
    return math.exp(-half) * (1 + half + half * half / 2)


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """(start, end, p-value) of the strings outside ``spans`` (sorted by start) that an encoding fits."""
    starts, ends = [a for a, _, _ in spans], list(accumulate((b for _, b, _ in spans), max))
    found = []
    for m in _CODED.finditer(text):
        before = bisect_right(starts, m.start())  # the spans that start no later; the farthest end tells if one covers all
        p = None if before and ends[before - 1] >= m.end() else randomness(m[0])
        if p is not None:
            found.append((m.start(), m.end(), p))
    return found


def _scanned(texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]]:
    """Known spans and candidate strings of each text; most texts are ruled out by their bytes."""
    for first, end, data, offsets in pieces(texts):
        starts, ends, words = word_spans(_IS_CODED[data], offsets)
        long = np.concatenate([[0], np.cumsum(ends - starts >= 16)])[words]
        lowered = LOWER[data].tobytes()
        for k in range(end - first):
            if long[k + 1] > long[k] or any(lowered.find(x, offsets[k], offsets[k + 1]) >= 0 for x in _NAMES):
                text = texts[first + k].as_py()
                spans = known_spans(text)
                yield spans, _candidates(text, spans)
            else:
                yield [], []


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, known spans, and candidate strings with their p-value."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    string = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tested = [], []
            for spans, strings in _scanned(batch.column("text")):
                known.append([{"start": a, "kind": kind, "end": b} for a, b, kind in spans])
                tested.append([{"start": a, "end": b, "p": p} for a, b, p in strings])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, span), pa.array(tested, string)],
                                             ["doc_id", "known", "tested"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, known array<struct<start:long,kind:int,end:long>>, tested array<struct<start:long,end:long,p:double>>")


def _least_random(found: DataFrame, false_discoveries: float) -> tuple[float, int]:
    """Over all strings of ``found`` (from ``_scan``): their mean length, and the level above which they count as random.

    A string's level is a hundred times the logarithm of its p-value, weighted by
    length.  Levels are counted in whole steps, rounded up, so the cut-off needs a
    table of bounded size only.
    """
    strings = found.select(F.explode("tested").alias("s")).select("s.p", (F.col("s.end") - F.col("s.start")).alias("n"))
    mean = strings.agg(F.avg("n").alias("mean")).first()["mean"] or 1.0
    steps = strings.groupBy(F.expr(f"cast(ceil({_level('p', 'n', mean)}) as int)").alias("step")).agg(F.count("*").alias("strings"))
    ranked = steps.select("step", F.sum("strings").over(Window.orderBy("step")).alias("upto"),
                          F.sum("strings").over(Window.partitionBy()).alias("total"))
    cut = ranked.where(F.expr(f"pow(10, step / 100) <= {false_discoveries} * upto / total")).agg(F.max("step").alias("cut")).first()["cut"]
    return mean, -40_000 if cut is None else cut


def _level(p: str, n: str, mean: float) -> str:
    return f"least(0, greatest(-30000, 100 * log10(greatest({p}, 1e-300) * {mean!r} / ({n}))))"


def find_secrets(docs: DataFrame, false_discoveries: float = .05) -> DataFrame:
    """Per row: doc_id and spans, an array of (start, kind, end) in characters, ordered by start and kind.

    ``docs`` needs doc_id and text; other columns are ignored.  kind is a
    position in ``KINDS``.  A null or empty text has no spans; repeated rows are
    reported each.

    ``false_discoveries`` bounds the expected share of random strings among those
    dismissed as structured (Benjamini and Hochberg, 1995, with weights by
    length: Genovese et al., 2006), over all documents together.
    """
    found = saved(_scan(docs), "secrets")
    mean, cut = _least_random(found, false_discoveries)
    random = F.expr(f"transform(filter(tested, s -> {_level('s.p', 's.end - s.start', mean)} > {cut}), "
                    "s -> named_struct('start', s.start, 'kind', 3, 'end', s.end))")
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def redact(docs: DataFrame, false_discoveries: float = .05, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret that ``find_secrets`` reports replaced by ``mark`` in text; other columns stay.

    Overlapping secrets become one mark.  The first pass over the texts finds
    what counts as random, the second redacts each where it lies: no text is
    moved, and rows without a doc_id, or that share one, are redacted like others.
    """
    mean, cut = _least_random(saved(_scan(docs), "secrets"), false_discoveries)
    names = docs.columns

    def random(start: int, end: int, p: float) -> bool:
        return min(0, max(-30_000, 100 * math.log10(max(p, 1e-300) * mean / (end - start)))) > cut

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, (known, tested) in zip(batch.column("text"), _scanned(batch.column("text"))):
                text, at, parts = text.as_py(), 0, []
                for start, end in sorted([(a, b) for a, b, _ in known] + [(a, b) for a, b, p in tested if random(a, b, p)]):
                    if end > at:
                        parts += [text[at:start], mark] if start >= at else []
                        at = end
                out.append("".join([*parts, text[at:]]) if at else text)
            columns = [pa.array(out, pa.string()) if name == "text" else batch.column(k) for k, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays(columns, names)
    return docs.mapInArrow(run, docs.schema)
