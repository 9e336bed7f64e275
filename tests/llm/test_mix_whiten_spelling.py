"""Source mixing, whitening and spelling variants against plain versions.  All rows are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing, queries, spelling, whitening

DOCS = "doc_id long, text string, source string, size string, target int, copies string, weight int, part string, doc string, draw int"


def documents(spark, rows):
    """(doc_id, text, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, "y", 2, "z", "d", 3) for r in rows], DOCS)


def targets(sizes, weights, most=3.0):
    """Plain version: share everything by weight, fix what is over its limit, share the rest again."""
    fixed = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()} if sum(free.values()) else dict.fromkeys(free, 0)
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_mixture_meets_its_targets(spark):
    lengths = {"a": 3, "b": 400, "é": 5, "Z": 90, None: 60}
    rows = [(k, " ".join(["w"] * n), s) for s, n in lengths.items() for k in range(40)]
    docs = documents(spark, rows)
    weights = mixing.cycled_weights(docs, (5, 2, 1))
    named = {r.source: r.weight for r in weights.collect()}
    assert named == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}  # code-point order, null last
    want = targets({s: 40 * n for s, n in lengths.items()}, named)
    got = mixing.mixture(docs, weights).toPandas()
    assert len(got) == 200
    for source, size in lengths.items():
        own = got[got.source.isna() if source is None else got.source == source]
        assert set(own["size"]) == {size} and set(own.source_size) == {40 * size}
        assert own.target.to_numpy() == pytest.approx(want[source])
        rate = want[source] / (40 * size)
        assert own.copies.between(np.floor(rate + 1e-9), np.ceil(rate - 1e-9)).all()
        assert abs(own.copies.mean() - rate) < .35  # over four standard deviations of 40 draws
    again = mixing.mixture(docs.repartition(7), weights).toPandas()
    key = ["source", "doc_id"]
    assert got.sort_values(key)["copies"].tolist() == again.sort_values(key)["copies"].tolist()
    mixed = mixing.mixed(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == got.copies.sum()


def test_mixture_without_words_weights_or_rows(spark):
    docs = documents(spark, [(1, None, "a"), (None, "", None), (2, " \n", "b"), (2, " \n", "b")])
    got = mixing.mixture(docs, mixing.cycled_weights(docs, (5, 2, 1))).collect()
    assert len(got) == 4 and all((r["size"], r.target, r.copies) == (0, 0, 0) for r in got)
    docs = documents(spark, [(1, "one two", "a"), (2, "three", "b")])
    only = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert {r.doc_id: r.target for r in mixing.mixture(docs, only).collect()} == {1: 3.0, 2: 0.0}
    assert mixing.mixture(docs.limit(0), mixing.cycled_weights(docs.limit(0), (5, 2, 1))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 30, 90])
def test_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, size))
    a = a @ a.T
    want = np.linalg.eigvalsh(a)[::-1]
    assert [whitening.eigenvalues_above(a, x * .9999) for x in want] == list(range(1, size + 1))
    values, vectors = whitening.strongest_components(a, 4)
    assert values == pytest.approx(want[:4], rel=1e-12)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * want[0] * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_components_of_equal_and_zero_eigenvalues():
    assert whitening.strongest_components(np.eye(7), 4)[0] == pytest.approx(np.ones(4))
    assert whitening.strongest_components(np.diag([3.0, 1, 1, 1, 1, 0]), 2)[0] == pytest.approx([3, 1])
    assert whitening.strongest_components(np.diag([2.0, 0, 0]), 4)[0] == pytest.approx([2])
    assert len(whitening.strongest_components(np.zeros((3, 3)), 4)[0]) == 0


def test_whitening_matches_plain_version(spark):
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32)
    x[7] = x[8] = x[9]
    rows = [(k, v.tolist(), "c", 1) for k, v in enumerate(x)]
    bad = [(900, None, "c", 1), (901, [], "c", 1), (902, [1.0] * 5 + [None], "c", 1), (903, [1.0] * 5 + [float("nan")], "c", 1),
           (904, [1.0] * 5 + [float("-inf")], "c", 1), (905, [1.0], "c", 1)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, component string, steps int")
    got = whitening.whiten(vectors, 4).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(256 * x.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (steps - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert got.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist() and set(got.n) == {298}
    assert got.deviation.tolist() == np.repeat(((n * steps - sums) ** 2).sum(axis=1), 4).tolist()
    assert np.abs(got.whitened.to_numpy().reshape(-1, 4)) == pytest.approx(np.abs(white), abs=1e-9)
    assert got.explained.to_numpy()[:4] == pytest.approx(values[::-1][:4] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_whitening_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(None, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line] == [(1, 1, 1)] * 2


def test_deviations_beyond_long_are_null():
    model = whitening.Whitening(10, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert whitening.squared_deviations(np.array([[3, 4], [1 << 40, 0]]), model) == [2500, None]


def variants(counts):
    """Plain version over all pairs."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in links.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(links[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("block", [2000, 7])
def test_spelling_variants_match_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    letters = list("abcé")
    counts = {"".join(rng.choice(letters, rng.integers(1, 7))): int(rng.integers(1, 200)) for _ in range(500)}
    # A chain of misspellings, a long word, and letters outside the alphabet.
    counts |= {"zzzzzz": 1, "zzzzz": 2, "zzzz": 4, "zzz": 8, "q" * 3000: 9, "q" * 3001: 3, "東京都": 5, "東京": 20}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), block=block)
    assert {tuple(r) for r in got.collect()} == variants(counts)
    assert got.count() == len(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Água ÁGUA água x2y naïve", "water Water WATER, naïve; wate", "naïve " + "word" * 500_000]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = spelling.count_words(documents(spark, [(k, t, "s") for k, t in enumerate(texts)]), shortest=4, least=1)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 4}
    assert spelling.spelling_variants(spelling.count_words(documents(spark, []))).count() == 0


def test_jobs_over_whole_tables(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    mix = queries.source_mixture(spark, tiny).toPandas()
    assert len(mix) == docs.count() and (mix.taken <= 3 * mix["size"]).all()
    assert mix.drop_duplicates("source_size")["source_size"].sum() <= mix["size"].sum()
    vectors = spark.read.parquet(f"{tiny}/embeddings.parquet").where(F.size("embedding") > 0)
    assert queries.whitened_vectors(spark, tiny).count() == 4 * vectors.count()
