"""Ranked search against scores of every document. All texts are made up."""

import random
import re
from collections import Counter
from math import floor, log

from ledgerloom.llm import lexical_search
from ledgerloom.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, items, k=10):
    held = [(i, c, c.total()) for i, c in ((i, terms(t)) for i, t in docs) if c]
    many, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, own, n in held:
            m = 25 + 75 * n * many // length
            score = sum(c * floor(1000 * log((2 * many + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, c in terms(text).items() if t in own)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k=10):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as n", "3 as id")
    q = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as rank", "2 as doc_id")
    return sorted(map(tuple, search_documents(d, q, k).collect()), key=str)


def texts(pick, n, most):
    words = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(3_000)]
    return [(i, pick.choice([" ", ", ", "\x00"]).join(pick.choices(words, k=pick.randrange(most)))) for i in range(n)]


def test_matches_scores_of_all_documents(spark, monkeypatch):
    pick = random.Random(5)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 13)
    docs, items = texts(pick, 2_000, 80), texts(pick, 30, 25)
    docs += [(5_000 + i, items[3][1]) for i in range(300)]  # more equal scores than results
    assert ranked(spark, docs, items) == expected(docs, items)


def test_odd_rows(spark):
    docs = [(2, "Apple pie"), (1, "apple PIE"), (1, "apple"), (None, "apple pie"), (4, None), (5, ""), (6, "?!"), (7, "Äpfel ÄPFEL 字 x9"), (8, "filler " * 50_000 + "pie")]
    items = [(1, "apple, apple pie"), (1, "pie"), (2, None), (3, "..."), (4, "unknown"), (5, "äpfel ÄPFEL"), (None, "x9 字")]
    assert ranked(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
