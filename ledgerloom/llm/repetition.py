"""Quality rules for repetitive texts, from a suffix array over the words of each text.

Sorting all suffixes puts the two ends of every repetition next to each other. The longest common
prefix of neighbours gives the maximal repeated substrings; the union of their spans is the part of
the text that is said more than once. A text is rejected if that part or its longest repetition is
too large.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.texts import BLANKS, map_texts, read_table, words_of

#: Repetitions of at least so many words count as passages that are said again.
PASSAGE_WORDS = 10
#: Largest share of a text's words that may stand in repeated passages.
MOST_COVERED = 0.3
#: Longest repetition allowed, in words.
LONGEST_REPEAT = 200


def common_prefixes(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest substring from there that occurs twice in its text.

    ``words`` numbers the words of many texts, one after the other, with different numbers for equal
    words of different texts; ``ends`` has, for each position, the end of its text. Suffixes are
    sorted by prefix doubling. A suffix that is told apart from all others keeps its rank, so later
    passes handle only what still repeats.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.diff(words[order], prepend=-1) != 0
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, step = [rank.copy()], 1
    while True:
        sizes = np.bincount(rank[:n], minlength=n)
        tied = order[sizes[rank[order]] > 1]  # in the order of ranks
        if not len(tied):
            break
        then = tied + step
        behind = np.where(then < ends[tied], rank[np.minimum(then, n)] + 1, 0)
        by = np.lexsort((behind, rank[tied]))
        places = np.flatnonzero(sizes[rank[order]] > 1)
        tied, behind = tied[by], behind[by]
        old = rank[tied]
        order[places] = tied
        new = (np.diff(old, prepend=-1) != 0) | (np.diff(behind, prepend=-1) != 0)
        rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        ranks.append(rank.copy())
        step *= 2
    one, two = order[:-1], order[1:]
    length = np.zeros(max(n - 1, 0), np.int64)
    near = np.flatnonzero(words[one] == words[two])
    one, two, own = one[near], two[near], np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + own, two + own
        inside = (a < ends[one]) & (b < ends[two])
        same = inside & (ranks[level][np.minimum(a, n)] == ranks[level][np.minimum(b, n)])
        own += same * (1 << level)
    length[near] = own
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = length
    longest[order[1:]] = np.maximum(longest[order[1:]], length)
    return longest


def covered_words(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Which positions stand in a repeated substring of at least so many words."""
    begins = np.flatnonzero(longest >= at_least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + longest[begins], -1)
    return np.cumsum(change[:-1]) > 0


def repetition_figures(texts: list[str]) -> dict[str, list[int]]:
    """Of each text: words, words in repeated windows of three, words in repeated passages, longest repetition."""
    numbers, sizes = [], []
    for text in texts:
        table: dict[bytes, int] = defaultdict(count().__next__)
        own = np.array(list(map(table.__getitem__, words_of(text))), np.int64)
        numbers.append(own)
        sizes.append(len(own))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = np.concatenate([x + s for x, s in zip(numbers, starts, strict=True)])
    longest = common_prefixes(words, np.repeat(ends, sizes))
    sums = [np.concatenate([[0], np.cumsum(covered_words(longest, k))]) for k in (3, PASSAGE_WORDS)]
    most = [int(longest[a:b].max()) if b > a else 0 for a, b in zip(starts, ends, strict=True)]
    three, passages = ((s[ends] - s[starts]).tolist() for s in sums)
    return {"n_words": sizes, "n_repeat_words": three, "n_passage_words": passages, "longest_repeat": most}


def line_repeats(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def judge_repetition(
    docs: DataFrame,
    most_covered: float = MOST_COVERED,
    longest_repeat: int = LONGEST_REPEAT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Id, repetition and symbol figures, ``base_failed`` and ``kept`` of every row.

    ``base_failed`` is true below 50 words and where more than half of the words stand in repeated
    windows of three words. ``kept`` is false then, and where repeated passages exceed
    ``most_covered`` or ``longest_repeat``. Null and empty texts have no words and fail.
    """

    def score(texts: list[str]) -> dict[str, list]:
        found = repetition_figures(texts)
        n, windows, covered, longest = found.values()
        failed = [w < 50 or 100 * r > 50 * w for w, r in zip(n, windows, strict=True)]
        fine = [c <= most_covered * w and x <= longest_repeat for w, c, x in zip(n, covered, longest, strict=True)]
        return found | {
            "word_chars": [len(t) - sum(map(t.count, BLANKS)) for t in texts],
            "n_symbols": [sum(map(t.count, "#*$%&|<>")) for t in texts],
            "n_dup_lines": [line_repeats(t) for t in texts],
            "base_failed": failed,
            "kept": [not f and g for f, g in zip(failed, fine, strict=True)],
        }

    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_passage_words long, longest_repeat long"
    )
    return map_texts(docs, score, added, id_col, text_col)


def load_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and verdicts of all documents."""
    return judge_repetition(read_table(spark, sf_dir, "documents"))
