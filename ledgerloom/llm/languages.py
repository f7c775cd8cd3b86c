"""Language identification by spans.

A word's script narrows the languages it can belong to. Letter trigrams then score the word for each
of them, and a Viterbi pass over the words of a text finds the most likely sequence of languages,
where every change costs a penalty. A stretch in another language thus becomes a span of its own,
while a single borrowed word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts, read_table, text_blocks

UNDETERMINED = "und"

#: First and last code point of the main scripts; letters outside all of them share script 0.
SCRIPTS = [
    (0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0530, 0x058F), (0x0590, 0x05FF), (0x0600, 0x077F),
    (0x0900, 0x097F), (0x0980, 0x09FF), (0x0B80, 0x0BFF), (0x0E00, 0x0E7F), (0x10A0, 0x10FF), (0x1E00, 0x1EFF),
    (0x3040, 0x30FF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF),
]

TRIGRAMS = 1 << 16

#: A language is a candidate for a script that makes up at least this share of its letters.
SCRIPT_SHARE = 0.01

#: Texts are labelled together in larger blocks than usual, since a block takes a step per word of its longest text.
BLOCK_CHARS = 3_000_000

#: Natural logarithm of how much less likely a change of language is than none.
SWITCH_PENALTY = 12.0


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter, or 0 if it is no letter; and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    script = np.zeros(0x110000, np.uint8)
    for k, (first, last) in enumerate(SCRIPTS, 1):
        script[first : last + 1] = k
    return lower, script


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all letters in ``texts``: position in the joined texts, trigram, script; and where texts begin."""
    lower, script = letter_tables()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    small = lower[codes]
    at = np.flatnonzero(small)
    wide = small.astype(np.uint64)
    mixed = wide[at - 1] * np.uint64(0x9E3779B97F4A7C15) + wide[at] * np.uint64(0xC2B2AE3D27D4EB4F) + wide[at + 1] * np.uint64(0x165667B19E3779F9)
    starts = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
    return at, ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64), script[codes[at]], starts


@dataclass(frozen=True)
class LanguageModel:
    """``trigrams`` has a log-probability for each trigram and language; ``scripts`` tells which
    languages are candidates for each script."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count trigrams and scripts by language over all rows that have a text and a language.

    Every task adds up its own rows, so the shuffle and the model are bounded by the number of
    languages and trigrams, not by the number of documents.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block, texts in text_blocks(batches):
            at, trigram, script, starts = letters_of(texts)
            ends = np.searchsorted(at, starts)
            for k, lang in enumerate(block.column("lang").to_pylist()):
                own = slice(ends[k], ends[k + 1])
                total = sums.setdefault(lang, np.zeros(TRIGRAMS + 256, np.int64))
                found, n = np.unique(trigram[own], return_counts=True)
                total[found] += n
                total[TRIGRAMS:] += np.bincount(script[own], minlength=256)
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "feature": found, "n": total[found]})

    found = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    sums = np.zeros((TRIGRAMS + 256, len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    sums[found["feature"].to_numpy(), [column[x] for x in found["lang"].to_pylist()]] = found["n"].to_numpy()
    trigrams, scripts = sums[:TRIGRAMS] + 0.5, sums[TRIGRAMS:]
    likely = np.log(trigrams / np.maximum(trigrams.sum(axis=0), 1))
    known = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    known[~known.any(axis=1)] = True  # a script that no language uses rules out none
    return LanguageModel(languages, likely.astype(np.float32), known)


def label_words(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word by Viterbi, for many texts at once.

    ``scores`` has a row per word; text k has ``count[k]`` words from row ``first[k]`` on. Texts are
    ordered by length, so that step i handles the (i+1)-th word of all texts which have one.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")  # texts longer than i
    stay = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int32)
    state = np.zeros((len(count), scores.shape[1]), np.float32)
    for i, n in enumerate(active):
        row, now = first[:n] + i, state[:n]
        if i:
            top = now.argmax(axis=1)
            change = now[np.arange(n), top][:, None] - penalty
            stay[row] = now >= change
            best_before[row] = top
            now = np.maximum(now, change)
        now = now + scores[row]
        state[:n] = now - now.max(axis=1, keepdims=True)
    label = np.zeros(len(scores), np.int32)
    current = state.argmax(axis=1)
    for i in range(len(active) - 1, -1, -1):
        n = active[i]
        row = first[:n] + i
        label[row] = current[:n]
        if i:
            current[:n] = np.where(stay[row, current[:n]], current[:n], best_before[row])
    return label


def find_spans(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[list[tuple[int, int, str, int]]]:
    """Of each text: its spans (start, end, language, letters), in code points. No letters: no spans."""
    at, trigram, script, starts = letters_of(texts)
    if not len(at) or not model.languages:
        return [[] for _ in texts]
    begins = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    begins[0] = 0
    begins = np.unique(np.concatenate([[0], begins]))
    scores = np.add.reduceat(model.trigrams[trigram], begins, axis=0)
    scores = np.where(model.scripts[script[begins]], scores, scores.min() - penalty)
    begin_at, end_at = at[begins], at[np.append(begins[1:], len(at)) - 1] + 1
    first = np.searchsorted(begin_at, starts)
    label = label_words(scores, first[:-1], np.diff(first), penalty)
    letters = np.diff(np.append(begins, len(at)))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    new = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(new[1:], len(label)) - 1
    out: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
    columns = (owner[new], begin_at[new], end_at[last], label[new], np.add.reduceat(letters, new))
    for k, a, b, lang, n in zip(*(c.tolist() for c in columns), strict=True):
        out[k].append((a - int(starts[k]), b - int(starts[k]), model.languages[lang], n))
    return out


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``lang_pred``, ``score`` and ``spans`` of every row.

    ``lang_pred`` is the language with the most letters, on a tie the first by name, and ``score``
    its share of all letters. A text that is null or has no letter gets ``und``, 0 and no spans.
    Repeated rows get equal results.
    """

    def score(texts: list[str]) -> dict[str, list]:
        spans = find_spans(texts, model, penalty)
        langs, shares = [], []
        for own in spans:
            sums: dict[str, int] = {}
            for _, _, lang, n in own:
                sums[lang] = sums.get(lang, 0) + n
            best = min(sums, key=lambda x: (-sums[x], x), default=UNDETERMINED)
            langs.append(best)
            shares.append(sums[best] / sum(sums.values()) if own else 0.0)
        named = [[{"start": a, "end": b, "lang": lang} for a, b, lang, _ in own] for own in spans]
        return {"lang_pred": langs, "score": shares, "spans": pa.array(named, SPANS)}

    added = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return map_texts(docs, score, added, id_col, text_col, names=("lang_pred", "score", "spans"), block_chars=BLOCK_CHARS)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def load_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")
