"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from ledgerloom.llm import near_duplicates


def brute_force(texts: dict[int, str | None], words: int) -> dict[int, int]:
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (small + large - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {k: find(k) for k in ids}


def test_components_of_all_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = {r.doc_id: r.component_id for r in near_duplicates.load_near_duplicates(spark, sf).collect()}
    assert got == brute_force(texts, 2)


@pytest.mark.parametrize("limit", [2_000, 12])
def test_large_groups_chains_and_odd_rows(spark, monkeypatch, limit):
    """Groups beyond the limit are dealt over several tasks and lose no link."""
    monkeypatch.setattr(near_duplicates, "GROUP_DOCS", limit)
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", 3 * limit)
    pick = random.Random(limit)
    base = [str(pick.random()) for _ in range(60)]
    texts: dict = {1000: None, 1001: "", 1002: " \n", 1003: "one", 1004: "ONE", 1005: "one two"}
    for k in range(80):  # edits add up, so that the first and the last text differ
        base[pick.randrange(60)] = f"new{k}"
        texts[pick.randrange(10**6, 10**9)] = " ".join(base)
    for k in range(40):
        own = base.copy()
        for _ in range(pick.randrange(9)):
            own[pick.randrange(60)] = f"w{k}-{pick.random()}"
        texts[k] = " ".join(own)
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "one", "x")], "doc_id long, text string, component_id string")
    got = near_duplicates.near_duplicates(docs, words=2).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == brute_force(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
