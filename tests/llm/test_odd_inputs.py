"""Ties, empty tables, and long texts that repeat themselves.  All texts are made up for the tests."""

import os
import time

import numpy as np
import pytest

from marketlens.llm import decontamination, language_id, neighbours, packing, secret_scan, token_counts, toxicity
from tests.llm.test_operators import table


@pytest.fixture(scope="module")
def bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_scores_go_to_the_smallest_ids(spark):
    # Sixty different vectors with the same inner product with the query.
    rows = [(k, [1.0, float(k), 0.0]) for k in range(60)] + [(99, [1.0, 0.0, 5.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(1000, [1.0, 0.0, 0.0])], vectors.schema)
    found = neighbours.nearest(vectors, query, k=20, shard_rows=40).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(k + 1, k, 1.0) for k in range(20)]


def test_long_white_space_is_encoded_like_short(bpe):
    from tokenizers import Tokenizer
    tokenizer, encoder = Tokenizer.from_file(bpe), packing.ByteBpe(bpe)
    for run in (" " * 12_000, "\n" * 12_001, " \n\t" * 4_000 + " "):
        for text in (run, f"a b{run}c d", f"a{run} é", f"{run}<|endoftext|>{run}", f"x{run}　漢"):
            data = np.frombuffer(text.encode(), np.uint8)
            assert encoder.encode(data, np.array([0, len(data)]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_million_spaces_and_thousands_of_hashes_take_seconds(spark, bpe):
    began = time.time()
    pieces = packing.document_pieces(table(spark, ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]), bpe)
    assert pieces.selectExpr("max(doc_tokens)").first()[0] > 1000
    rng = np.random.default_rng(0)
    hashes = [rng.bytes(16).hex() for _ in range(30_000)]
    spans = secret_scan.find_secrets(table(spark, [" ".join(hashes)])).first().spans
    assert len(spans) == len(hashes) and time.time() - began < 60


def found_passages(index, texts):
    raw = [text.encode() for text in texts]
    plain = decontamination.plain_text(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    return sorted(map(tuple, decontamination.matches(index, *plain).T.tolist()))


def test_texts_that_repeat_a_word_for_pages_take_seconds_and_lose_no_passage(monkeypatch):
    index = decontamination.passage_index([(1, "ha " * 80), (2, "they said " + "ha " * 20 + "and the story ends with a long walk home")])
    began = time.time()
    few, many = (found_passages(index, ["ha " * n, "", "ha " * n]) for n in (200, 300_000))
    assert few == many and time.time() - began < 20
    rng = np.random.default_rng(3)
    for _ in range(5):
        unit = "".join(rng.choice(list("abc "), 9))
        items = [(k, "".join(rng.choice([unit, unit[:3], "x"], 20))) for k in range(3)]
        texts = ["".join(rng.choice([unit] * 6 + [unit[:3], "y"], 40)) for _ in range(3)] + [items[0][1]]
        index = decontamination.passage_index(items)
        results = []
        for pairs in (10 ** 12, 0):
            monkeypatch.setattr(decontamination, "MANY", pairs)
            results.append(found_passages(index, texts))
        assert results[0] == results[1] != []


def test_passages_in_capitals_are_found():
    for item in ("Съешь же ещё этих мягких французских булок да выпей чаю", "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία και φεύγω μακριά",
                 "Où est né l'élève qui a réussi à l'école de la forêt brûlée"):
        assert found_passages(decontamination.passage_index([(1, item)]), [item.upper()]) != []


def test_empty_tables_give_empty_results(spark, bpe):
    none, some = table(spark, []), table(spark, ["one text", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(none, labels)
    assert toxicity.score_toxicity(none, model).count() == toxicity.without_toxic(none, model).count() == 0
    languages = language_id.fit_languages(none)
    assert language_id.identify_languages(none, languages).count() == 0
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify_languages(some, languages).collect()} == {("und", 0, True)}
    assert secret_scan.find_secrets(none).count() == secret_scan.redact(none).count() == 0
    assert packing.numbered(packing.document_pieces(none, bpe)).count() == 0
    assert token_counts.token_counts(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(some, items).count() == decontamination.contaminated(none, items).count() == 0


def test_toxicity_without_both_labels_rejects_nothing(spark):
    docs = table(spark, ["one", "two", None])
    for toxic, score in ((0, 0), (1, 1)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame([(0, toxic), (1, toxic), (2, None), (None, 1)], "doc_id long, toxic int"))
        rows = toxicity.score_toxicity(docs, model).collect()
        assert [round(r.score, 6) for r in rows] == [score] * 3 and not any(r.rejected for r in rows)
