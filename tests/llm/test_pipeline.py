"""The corpus pipeline keeps clean documents and drops what each stage is for."""

import random

import corpus_pipeline


def test_stages_on_odd_rows(spark):
    pick = random.Random(3)
    # made-up texts of distinct words
    clean = [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(4)]
    near = clean[0].replace(clean[0].split()[40], "changed")
    texts = [clean[0], near, clean[1], None, "", "12 " * 90, "same words " * 60, clean[2], clean[2], clean[3]]
    rows = [(k, t, "en", "x", 1, "more") for k, t in enumerate(texts)]
    rows += [rows[2], (None, clean[3] + " tail", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        kept.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    assert kept == [[-1, 0, 1, 2, 2, 6, 7, 8, 9], [-1, 0, 1, 2, 2, 7, 8, 9], [-1, 0, 2, 7, 9]]
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {None, 0, 2, 7, 9}


def test_documents_without_languages_stay(spark):
    rows = [(0, "some words", None), (1, "12 34", None), (2, None, None), (3, "слова", None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_clear_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_all_stages_on_the_documents(spark, sf):
    packed = corpus_pipeline.run(spark, sf)
    sums = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert packed.count() > 400 and max(r[1] for r in sums) <= 4096


def test_stages_on_empty_tables_very_long_texts_and_shared_ids(spark):
    # made-up texts
    long_text = " ".join(f"word{n}" for n in range(150_000))
    others = [" ".join(f"{c}{n}" for n in range(60)) for c in ("left", "right")]
    docs = spark.createDataFrame([(1, long_text, "en"), (2, others[1], "en"), (2, others[0], "en")], "doc_id long, text string, lang string")
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, "").checkpoint(), stage(spark, empty, "").checkpoint()
    assert sorted((r.doc_id, r.text[:4]) for r in docs.collect()) == [(1, "word"), (2, "left")]
    assert empty.count() == corpus_pipeline.pack_sequences(spark, empty, "").count() == 0
