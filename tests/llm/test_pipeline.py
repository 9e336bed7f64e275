import corpus_pipeline


def test_stages_keep_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    packed = corpus_pipeline.run(spark, tiny)
    kept = packed.select("doc_id").distinct().count()
    assert .7 * docs.count() <= kept < docs.count()
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` != `max(doc_tokens)`").count() == 0


def test_rows_without_or_with_shared_doc_id(spark):
    # Texts and credentials are invented for the test.
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"),
            (2, "password: hunter2hunter2"), (2, "nothing to hide in this plain text"), (None, "my token = abcdef123456 ok"),
            (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))
    clean = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in clean))) == sorted(map(str, [
        *rows[:3], (2, "[secret]"), rows[4], (None, "my [secret] ok"), *rows[6:]]))
