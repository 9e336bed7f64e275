"""Corpus operators against brute force, round trips and held-out accuracy.  All texts are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, language_id, near_dedup, neighbours, packing, repeats, secret_scan,
                            sharding, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, task string, part int, shard int, low string"
SYLLABLES = "ka lo mi nu re sa to vi ze po da fe gu hi jo".split()


def words(rng, n):
    return ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with clashing extra columns."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None, None, "x", 1, 2, "y") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = np.random.default_rng(3)
    base = words(rng, 200)
    texts = [None, "", " \n\t ", "one", "one", "A b\x0bc d", " ".join(base), " ".join(base).upper()]
    for k in range(12):
        near = list(base)
        for at in rng.choice(200, k, replace=False):
            near[at] = "changed" + str(k)
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, 30)) for _ in range(10)] + [" ".join(words(rng, 30_000))] + ["é漢字 " * 300, "a" * 3000]
    return texts


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    sets = []
    for t in odd_texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, odd_texts)).collect()}
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(sets))] == [(len(s), p) for s, p in zip(sets, part)]
    assert all(got[k].kept == (part[k] == k) for k in got)


def test_near_duplicates_without_ids_and_rows(spark):
    text = "a b c d e f g"
    rows = near_dedup.near_duplicates(table(spark, [text, text, "other words here"], [4, None, None])).collect()
    assert sorted((r.doc_id is None, r.component_id is None, r.kept) for r in rows) == \
        [(False, False, True), (True, False, False), (True, True, True)]
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_repeats_match_brute_force(spark, odd_texts):
    length = 60
    raw = [(t or "").encode() for t in odd_texts]
    seen = {}
    for b in raw:
        for k in range(len(b) - length + 1):
            seen[b[k:k + length]] = seen.get(b[k:k + length], 0) + 1
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, odd_texts), length, reach=30, batches=3).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), gone.sum(), (gone[1:] > gone[:-1]).sum())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts, "it's  two  spaces \n\n end  ", "x   y", "a <|endoftext|> b", "<|endof", "text|> <|",
             "a  <|endoftext|><|endoftext|>  b <|endoftext|", " <|endoftext|> ", "\n <|endoftext|>\n\nb"]
    rows = packing.numbered(packing.document_pieces(table(spark, texts), path, longest=64)).collect()
    docs = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own = docs.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0
        own += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert docs == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    order = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in order] == list(range(len(rows)))
    assert [r.length for r in order] == sorted((r.length for r in rows), reverse=True)


def test_shards_are_contiguous_and_balanced(spark, odd_texts):
    texts = odd_texts[:28]
    rows = sorted(sharding.balanced_shards(table(spark, texts), 4).collect(), key=lambda r: r.doc_id)
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [r.size for r in rows] == sizes and [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(4):
        own = [r for r in rows if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 4) <= max(sizes)
    assert sharding.balanced_shards(table(spark, [])).count() == 0
    assert sharding.balanced_shards(table(spark, ["a", "b"], [None, None])).count() == 2


def test_token_counts_match_the_tokenizer_library(spark, odd_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.ranked_vocabulary(path)
    reference = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [*odd_texts, " leading", "two  spaces", "\U0001F9FF\U0001F9FF odd ก"]
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(table(spark, texts), path).collect()}
    assert got == {k: len(reference.encode(t or "").ids) for k, t in enumerate(texts)}


def edit_distance_inside(pattern, text):
    """Fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_passages_match_plain_alignment(spark):
    rng = np.random.default_rng(9)
    items = [" ".join(words(rng, 16)) for _ in range(4)]
    texts = [None, "", "short"]
    for k in range(24):
        passage = list(items[k % 4])
        for _ in range(k // 2):
            passage[rng.integers(len(passage))] = "q"
        texts.append(" ".join(words(rng, 20)) + " " + "".join(passage) + " " + " ".join(words(rng, 5)))
    texts.append(items[0].upper().replace(" ", ",\n "))
    bench = spark.createDataFrame([*enumerate(items), (9, None), (8, ""), (None, "tiny")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), bench, length=1000).collect()}
    want = set()
    for i, item in enumerate(items):
        budget = min(int(len(item) * .07), (len(item) - 12) // 12)
        for d, t in enumerate(texts):
            plain = " ".join(re.findall("[a-z0-9]+", (t or "").lower()))
            if plain and edit_distance_inside(item, plain) <= budget:
                want.add((d, i))
    assert got == want and (len(texts) - 1, 0) in got
    clean = decontamination.without_passages(table(spark, texts), bench, length=1000)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_excerpts_of_longer_items_are_found_wherever_they_start(spark):
    rng = np.random.default_rng(10)
    item = " ".join(words(rng, 60))
    around = [" ".join(words(rng, 20)) for _ in range(2)]
    texts = [f"{around[0]} . {item[k:k + 52]} . {around[1]}" for k in range(0, len(item) - 52, 7)]
    changed = [t[:len(around[0]) + 20] + "#q" + t[len(around[0]) + 22:] for t in texts]
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = decontamination.contaminated(table(spark, [*texts, *changed, " ".join(around)]), bench).collect()
    assert sorted(r.doc_id for r in found) == list(range(2 * len(texts)))
    assert all(r.windows == len(item) - 49 and r.found < r.windows for r in found)


def test_secrets(spark):
    # All credentials here are invented for the test.
    digits = "".join(np.random.default_rng(1).choice(list("0123456789abcdef"), 40))
    mixed = "".join(np.random.default_rng(2).choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 40))
    texts = [None, "", f"é Token = \"{digits}\"", "password: short", "key AKIA" + "Q7" * 8, f"see {mixed} there",
             "a-quite-long-file-name-2-of-many-others", digits + " " + digits]
    got = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans]
           for r in secret_scan.find_secrets(table(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [("assign", 2, 51), ("hex", 11, 51)], 3: [], 4: [("access", 4, 24)],
                   5: [("random", 4, 44)], 6: [], 7: [("hex", 0, 40), ("hex", 41, 81)]}
    docs = table(spark, texts)
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[2] == 'é [secret]"' and clean[5] == "see [secret] there" and clean[6] == texts[6] and clean[0] is None


def test_keys_of_one_letter_case_among_ordinary_names(spark):
    # All keys and names here are invented for the test.
    rng = np.random.default_rng(12)
    texts = ["see " + "-".join([*words(rng, 6), "2", *words(rng, 3)]) for _ in range(400)]
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (small + digits, small + "234567", small.upper() + digits):
        texts += ["key " + "".join(rng.choice(list(alphabet), 40)) for _ in range(10)]
    found = {r.doc_id for r in secret_scan.find_secrets(table(spark, texts)).where("size(spans) > 0").collect()}
    assert len([k for k in found if k >= 400]) >= 27


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)) * rng.uniform(.5, 2, (1500, 1))
    x[100:140] = x[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=600).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        assert [s for _, s in got[q]] == pytest.approx([score[i] for i, _ in got[q]])
        hits += len({i for i, _ in got[q]} & set(best))
    assert len(got) == 75 and hits >= .9 * 750
    assert [i for i, _ in got[100]] == list(range(101, 111)) or x[100] @ x[100] < (x @ x[100]).max()
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_classifiers_on_documents_they_did_not_see(spark, tiny, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held))
    seen = language_id.identify_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert seen.where("lang = lang_pred").count() >= .97 * seen.count()
    odd = {r.doc_id: r for r in language_id.identify_languages(table(spark, [None, "", "12 34", "the"]), model).collect()}
    assert [odd[k].lang_pred for k in range(3)] == ["und"] * 3 and odd[3].lang_pred in model.languages

    network = toxicity.fit_toxicity(docs.where(~held), labels)
    scored = toxicity.score_toxicity(docs, network).where(held).join(labels, "doc_id")
    means = {r.toxic: r.score for r in scored.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > means[0] + .2
    odd = toxicity.score_toxicity(table(spark, [None, "", "x"]), network).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)
    kept = toxicity.without_toxic(docs, network)
    assert kept.columns == docs.columns
    assert kept.count() == toxicity.score_toxicity(docs, network).where("not rejected").count()


def test_every_language_with_enough_toxic_texts_gets_its_own_threshold(spark):
    # Made-up labels and texts: the word "grr" stands for toxicity.
    rng = np.random.default_rng(6)
    rows = [(" ".join([*words(rng, 12), *["grr"] * (k % 4 == 0)]), int(k % 4 == 0), lang)
            for lang, count in (("aa", 1200), ("bb", 120), ("cc", 40)) for k in range(count)]
    labelled = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, toxic int, lang string")
    for most_rows in (12_000, 300):
        model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"), most_rows)
        assert set(model.thresholds) == {None, "aa", "bb"}
