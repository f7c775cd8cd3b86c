"""Passage removal against a plain comparison of all windows. All texts are made up."""

import random

import numpy as np

from ledgerloom.llm.repeated_passages import remove_repeats, word_hashes


def expected(docs, length):
    """What is left of each (id, text) without the windows that a smaller id has too."""
    owner = {}
    for i, text in docs:
        words = (text or "").encode().split()
        for at in range(len(words) - length + 1):
            if i is not None:
                window = tuple(words[at : at + length])
                owner[window] = min(i, owner.get(window, i))
    out = []
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            if i is not None and owner[tuple(words[at : at + length])] < i:
                gone.update(range(at, at + length))
        left = [w for k, w in enumerate(words) if k not in gone]
        out.append((i, len(words), len(gone), b" ".join(left).decode()))
    return sorted(out, key=str)


def removed(spark, docs, length):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    # columns that the operator uses itself must not get in its way
    table = table.selectExpr("*", "doc_id as id", "text as kept", "1 as first", "2 as n_words")
    return sorted(map(tuple, remove_repeats(table, length).collect()), key=str)


def test_matches_plain_comparison_on_edited_copies(spark):
    pick = random.Random(3)
    passages = [[pick.choice("abcdefgh") + str(pick.randrange(30)) for _ in range(60)] for _ in range(6)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(pick.randrange(5)):
            part = list(pick.choice(passages))[pick.randrange(30) :]
            if pick.random() < 0.5:
                part[pick.randrange(len(part))] = "edited"
            words += part + [str(pick.random())] * pick.randrange(3)
        docs.append((i, pick.choice([" ", "\n", " \t"]).join(words)))
    for length in (7, 20):
        assert removed(spark, docs, length) == expected(docs, length)


def test_repetitive_and_odd_rows(spark):
    loop, passage = "la " * 40, " ".join(f"w{n}" for n in range(25))
    docs = [(5, loop), (6, loop + "x"), (7, None), (8, ""), (9, "short text"), (3, passage), (3, passage), (4, "ähm " + passage + " 字"), (4, "other"), (None, passage), (None, loop)]
    assert removed(spark, docs, 10) == expected(docs, 10)


def test_large_group_of_copies_and_one_very_long_text(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    docs = [(i, f"start{i} {passage} end{i}" if i % 2 else passage) for i in range(3_000)] + [(9_999, " ".join(f"v{n}" for n in range(200_000)) + " " + passage)]
    found = removed(spark, docs, 50)
    assert found == expected(docs, 50)


def test_empty_table(spark):
    assert removed(spark, [], 50) == []


def test_word_hashes_tell_words_apart():
    words = [f"{a}{b}" for a in range(400) for b in "abcdefghij"]
    assert len(np.unique(word_hashes(" \n".join(words).encode()))) == len(set(words))
    assert (word_hashes(b" one two") == word_hashes(b"one\t\x0btwo\r\n")).all()
