"""Language spans on mixed texts, and held-out accuracy on the documents."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import languages


def test_labels_equal_all_paths():
    pick = np.random.default_rng(3)
    count = np.array([4, 0, 1, 6])
    scores = pick.normal(0, 3, (count.sum(), 3)).astype(np.float32)
    first = np.cumsum(count) - count
    got = languages.label_words(scores, first, count, 2.0)
    for a, n in zip(first, count, strict=True):
        def cost(path, a=a):
            return sum(scores[a + i, k] for i, k in enumerate(path)) - 2.0 * sum(x != y for x, y in itertools.pairwise(path))
        if n:
            assert abs(cost(got[a : a + n]) - max(map(cost, itertools.product(range(3), repeat=int(n))))) < 1e-4


def test_spans_scripts_and_odd_rows(spark):
    # made-up training lines
    english, russian, german = "the house and the garden with that thing", "дом и сад это хорошо", "das haus und der garten mit dem schönen ding"
    rows = [(1, english, "en"), (2, russian, "ru"), (3, german, "de"), (4, None, "en"), (5, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    assert model.languages == ["de", "en", "ru"]
    mixed = f"{english}. {german}! {russian}"
    tests = [(1, mixed), (2, None), (3, ""), (4, "12 !?"), (5, "сад"), (5, "сад"), (6, f"{english} " * 20_000), (7, "ΩΩ")]
    got = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [(mixed[s.start : s.end], s.lang) for s in got[1].spans] == [(english, "en"), (german, "de"), (russian, "ru")]
    assert [(got[k].lang_pred, got[k].score) for k in (2, 3, 4)] == [("und", 0.0)] * 3
    assert (got[5].lang_pred, got[6].lang_pred, got[6].score) == ("ru", "en", 1.0)
    assert got[7].lang_pred in model.languages
    empty = languages.learn_languages(docs.limit(0))
    assert languages.identify_languages(docs.limit(1), empty).first().lang_pred == "und"


def test_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = languages.load_document_languages(spark, sf).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.98
