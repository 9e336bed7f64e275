"""Token counts under a unigram vocabulary, without building the tokens.

Aho-Corasick finds every vocabulary piece that ends at each character of a
word.  Dynamic programming keeps, per character, the best score of a cut up to
there and its number of pieces.  Ties go to the cut whose last piece starts
earliest, and characters that no piece covers cost the lowest score less 10,
as in the common unigram tokenizers; a run of such characters is one token, or
one per byte where the vocabulary has all byte pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with log probabilities that follow their rank (Zipf's law).

    Works for models that store merge order instead of probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    weight = math.log(sum(1 / (k + 2) for k in range(len(pieces))))
    return [(p, -math.log(k + 2) - weight) for k, p in enumerate(pieces)]


class UnigramCounter(dict):
    """Number of tokens of each word (its leading space included); remembers the words it has seen."""

    #: Words remembered per worker process before it starts afresh.
    MOST = 1_000_000

    def __init__(self, vocabulary: list[tuple[str, float]], unknown: str = "<unk>"):
        super().__init__()
        self._unknown = min(score for _, score in vocabulary) - 10
        names = {piece for piece, _ in vocabulary}
        self._bytes = all(f"<0x{k:02X}>" in names for k in range(256))
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and piece != unknown:
                self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self._pieces.iter(word):
            ending[last + 1].append(match)
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            score = None
            # Longest first: of equal scores the earliest start stays.
            for length, own in sorted(ending[end], reverse=True):
                start = end - length
                if score is None or best[start] + own > score:
                    score, count[end], unknown[end] = best[start] + own, count[start] + 1, False
            if not any(length == 1 for length, _ in ending[end]):
                start = end - 1
                if score is None or best[start] + self._unknown > score:
                    score, unknown[end] = best[start] + self._unknown, True
                    more = len(word[start].encode("utf-8", "replace")) if self._bytes else not unknown[start]
                    count[end] = count[start] + more
            best[end] = score
        if len(self) > self.MOST:
            self.clear()
        self[word] = count[n]
        return count[n]

    def of_text(self, text: str) -> int:
        """Tokens of a whole text: a space starts a new word, and the text starts with one."""
        if not text:
            return 0
        words = text.split(" ")
        if not words[0]:
            del words[0]  # the text's own first space stands for the added one
        return sum(map(self.__getitem__, [SPACE + w for w in words]))


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(ranked_vocabulary(path))


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and n_tokens of each row's whole text under the model file's vocabulary.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty
    text has no tokens.  Repeated rows are counted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_path)
        for batch in batches:
            texts = batch.column("text")
            counts = np.fromiter((counter.of_text(t.as_py() or "") for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts)], ["doc_id", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
