"""Repeated substrings against a brute-force search."""

import random
import re

from ledgerloom.llm import repetition


def brute_force(text: str) -> tuple[int, int, int]:
    """Words in repeated windows of three, in repeated passages, and the longest repetition."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    longest, cover = 0, {3: set(), repetition.PASSAGE_WORDS: set()}
    for i in range(len(w)):
        for j in range(len(w)):
            if i != j:
                k = 0
                while max(i, j) + k < len(w) and w[i + k] == w[j + k]:
                    k += 1
                longest = max(longest, k)
                for least, own in cover.items():
                    if k >= least:
                        own.update(range(i, i + k))
    return len(cover[3]), len(cover[repetition.PASSAGE_WORDS]), longest


def test_figures_equal_brute_force():
    pick = random.Random(4)
    texts = ["", "a", "a a", "a a a a", "x\x1cy x\x1cy", *(" ".join(pick.choices("abcdefgh"[: pick.randint(1, 8)], k=pick.randint(0, 60))) for _ in range(150))]
    passage = " ".join(map(str, range(30)))
    texts += [f"{passage} a {passage}", f"{passage} {passage} {passage}"]
    got = repetition.repetition_figures(texts)
    for k, text in enumerate(texts):
        assert (got["n_repeat_words"][k], got["n_passage_words"][k], got["longest_repeat"][k]) == brute_force(text), text


def test_verdicts_of_odd_rows(spark):
    fine = " ".join(map(str, range(100)))
    rows = [(1, fine), (1, fine), (2, None), (3, ""), (4, f"{fine}\n{fine}"), (5, "a " * 200_000), (6, f"#1 *\n \n#1 *\n{fine}"), (7, fine[:150])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert {k: r.kept for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True}
    assert (got[6].n_dup_lines, got[6].n_symbols, got[6].word_chars, got[6].n_words) == (1, 4, 196, 104)
    assert (got[5].n_repeat_words, got[5].longest_repeat) == (200_000, 199_999)
    assert repetition.judge_repetition(docs.limit(0)).count() == 0
