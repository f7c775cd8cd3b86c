"""Toxicity: held-out precision and recall, and odd rows."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import toxicity


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = toxicity.load_document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    caught, flagged, toxic = rows.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert caught / flagged > 0.95 and caught / toxic > 0.9


def test_odd_rows(spark):
    # made-up texts with an invented insult
    plain = "the cat sat on the mat and the dog lay by the door"
    rude = f"{plain} you grobnik"
    rows = [(k, rude if k % 4 == 0 else plain, int(k % 4 == 0), "x") for k in range(40)]
    labelled = spark.createDataFrame([*rows, (50, None, 1, "x"), (51, rude, None, "x")], "doc_id long, text string, toxic int, score string")
    model = toxicity.learn_toxicity(labelled)
    tests = [(1, rude), (2, plain), (3, None), (4, ""), (5, "!!"), (6, f"{plain} grobnikish"), (7, f"{plain} " * 30_000)]
    docs = spark.createDataFrame(tests, "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0}
    nothing = toxicity.learn_toxicity(labelled.limit(0))
    assert [r.score for r in toxicity.score_toxicity(docs, nothing).collect()] == [0.0] * 7


def test_scores_match_a_plain_version(spark):
    # made-up texts; each word's share of both models is counted again below
    texts = [("aa bb aa cc", 0), ("aa bb dd aa", 1), ("grobnik aa bb", 1), ("bb cc aa aa", 0), ("grobnik grobnik bb dd", 1), ("cc dd bb", 0)] * 8
    labelled = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled)
    counts, contexts = Counter(), {}
    for text, toxic in texts:
        words = text.split()
        for before, word in zip(["", *words], words):
            counts[word, toxic] += 1
            contexts.setdefault(word, set()).add(before)
    sizes = [sum(n for (_, c), n in counts.items() if c == toxic) for toxic in (0, 1)]
    d, types, every = toxicity.DISCOUNT, list(contexts), sum(map(len, contexts.values()))

    def ratio(word, backoff):
        likely = []
        for toxic in (0, 1):
            freed = sum(min(counts[w, toxic], d) for w in types) / sizes[toxic]
            spread = freed * len(contexts[word]) / every * (math.exp(backoff) if toxic else 1)
            likely.append(max(counts[word, toxic] - d, 0) / sizes[toxic] + spread)
        return math.log(likely[1] / likely[0])

    ratios = {w: ratio(w, ratio(w, 0)) for w in types}  # stems first; here they are the words, or begin one word alone
    assert {w: r for w, r in model.ratios.items() if w[-1] != "*"} == pytest.approx(ratios)
    for row in toxicity.score_toxicity(labelled, model).collect():
        own = [ratios[w] for w in texts[row.doc_id][0].split()]
        amount = sum(max(r - statistics.median(own) - model.slack, 0) for r in own) / len(own)
        assert row.score == pytest.approx(amount / (amount + model.half))


def test_odd_tables_to_score(spark):
    model = toxicity.ToxicityModel({"grobnik": 5.0}, 1.0, 0.5)
    docs = spark.createDataFrame([(1, "a grobnik b", 0.1), (1, "a grobnik b", 0.1), (None, "a", 0.2)], "doc_id long, text string, score double")
    assert sorted((r.doc_id or 0, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()) == [(0, 0), (1, 1), (1, 1)]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
