"""Class-based language model: counts by brute force, probabilities that sum to one, held-out gain."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import word_classes


def likelihood(pairs: np.ndarray, own: np.ndarray) -> float:
    member = np.eye(own.max() + 1)[own]
    joint = member.T @ pairs @ member
    return sum(float((n * np.log(np.maximum(n, 1))).sum()) * sign for n, sign in ((joint, 1), (joint.sum(0), -1), (joint.sum(1), -1)))


def test_exchange_reaches_a_local_optimum():
    pick = np.random.default_rng(0)
    hidden = np.array([0, *pick.integers(1, 4, 30)])
    rates = pick.integers(1, 60, (4, 4))
    pairs = pick.poisson(rates[hidden][:, hidden]).astype(float)
    own = word_classes.exchange(pairs, 4, rounds=50)
    best = likelihood(pairs, own)
    for item in range(1, len(own)):
        for k in range(1, 4):
            other = own.copy()
            other[item] = k
            assert likelihood(pairs, other) <= best + 1e-6


def test_scores_of_all_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), " "] for k, t in texts.items()}
    seen = Counter(w for k, words in tokens.items() if crc32(str(k).encode()) % 10 for w in words)
    total = sum(seen.values())
    got = {r.doc_id: r for r in word_classes.load_document_likelihoods(spark, sf).collect()}
    assert got.keys() == texts.keys()
    gains = []
    for k, words in tokens.items():
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        base = sum(log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        if r.held_out:
            gains.append((r.score - r.base_score) / r.n_tokens)
    assert np.median(gains) > 0.1 and np.mean(np.array(gains) > 0) > 0.9


def test_probabilities_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "FREQUENT", 3)
    # made-up sentences
    rows = [(1, "the cat sat"), (2, "the dog sat"), (3, None), (4, ""), (5, "A cat saw the dog"), (5, "A cat saw the dog"), (6, "new words " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    learned = docs.where("doc_id != 6").select("text")
    counts = learned.mapInArrow(word_classes.count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).cache()
    model, words = word_classes.learn_classes(learned, counts)
    follows = word_classes.learn_steps(word_classes.trace_texts(docs.where("doc_id != 6"), model, words), model)
    assert np.allclose((10**follows).sum(axis=1), 1)
    mass = np.zeros(word_classes.CLASSES)
    for r in counts.collect():
        k = model.class_of(bytes(r.word))
        mass[k] += (r.n - model.discount) / model.totals[k]
    assert (mass + 10**model.unseen <= 1 + 1e-9).all()
    got = word_classes.score_traces(word_classes.trace_texts(docs, model, words), follows).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[k].n_tokens for k in range(1, 7)] == [4, 4, 1, 1, 6, 100_001]
    assert by_id[3].score == by_id[4].score and by_id[6].n_known == 1
    nothing, none = word_classes.learn_classes(learned.limit(0), counts.limit(0))
    traces = word_classes.trace_texts(docs, nothing, none)
    follows = word_classes.learn_steps(traces.limit(0), nothing)
    assert word_classes.score_traces(traces, follows).where("score < 0").count() == len(rows)


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "ITEMS", 12)
    monkeypatch.setattr(word_classes, "ENDINGS", 4)
    monkeypatch.setattr(word_classes, "FREQUENT", 5)
    # made-up sentences; all rare words end alike, half of them are used like "cat", half like "runs"
    common = ["the cat runs off", "the dog runs off", "the cat sits off", "the dog sits off"] * 200
    things, deeds = [f"a{k}zz" for k in range(20)], [f"b{k}zz" for k in range(20)]
    rare = [f"the {w} runs off" for w in things] * 3 + [f"the cat {w} off" for w in deeds] * 3 + ["the a1zz b1zz off"]
    docs = spark.createDataFrame(list(enumerate(common + rare)), "doc_id long, text string")
    counts = docs.mapInArrow(word_classes.count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).cache()
    model, words = word_classes.learn_classes(docs, counts)
    found = {bytes(r.word).decode(): (r["class"], r.n) for r in words.collect()}
    assert {w.encode(): n for w, (_, n) in found.items()} == {bytes(r.word): r.n for r in counts.collect()}
    assert {found[w][0] for w in things}.isdisjoint({found[w][0] for w in deeds} | {0})
    assert 0 not in {found[w][0] for w in deeds}
    # every path has the classes of the table, also where rare words meet
    paths = Counter(bytes(r.path) for r in word_classes.trace_texts(docs, model, words).collect())
    assert paths == Counter(bytes(found[w][0] for w in [*t.split(), " "]) for t in common + rare)
