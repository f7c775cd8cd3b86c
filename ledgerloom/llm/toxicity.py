"""Toxicity scores from two language models, one of toxic and one of ordinary texts.

Both are interpolated Kneser-Ney models over expressions: a word backs off to its stem, and a stem to
the share of contexts that it follows in either class. A rare expression is therefore about as likely
in both models and says little, while one that only toxic texts use stands out even where its exact
form is new. A text's score comes from how much likelier the toxic model finds it, per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import WordTable, map_texts, read_table, text_blocks, written

WORDS = re.compile(r"\w+")
STEM_CHARS = 5

#: Labelled rows to learn from, at most in expectation; rows are drawn by a hash of their id.
TRAINING_ROWS = 20_000

#: Expressions seen less often, in both classes together, leave the score to their backoff.
LEAST_COUNT = 4
DISCOUNT = 0.75

#: Score from which on a text counts as toxic.
THRESHOLD = 0.7

#: One labelled row in so many is set aside to fit what passes for chance and where toxic texts begin.
ASIDE = 4
SLACKS = tuple(k / 4 for k in range(17))
#: Cuts whose F1 score falls short of the best by no more than this are as good.
NEAR_BEST = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ``ratios`` of words and, marked by a final ``*``, stems; ratios up to ``slack`` above a
    text's median pass for chance, and ``half`` is the evidence per word that gives a score of one half."""

    ratios: dict[str, float]
    slack: float = 0.0
    half: float = 1.0


def expressions_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by class, kept apart by the word before it."""
    for block, texts in text_blocks(batches):
        sums: Counter = Counter()
        for text, toxic in zip(texts, block.column("toxic").to_pylist(), strict=True):
            words = expressions_of(text)
            sums.update(zip(words, ["", *words], [toxic] * len(words), strict=False))
        rows = list(zip(*sums, strict=True)) or [[], [], []]
        named = {"word": pa.array(rows[0], pa.string()), "before": pa.array(rows[1], pa.string()), "toxic": pa.array(rows[2], pa.int32())}
        yield pa.RecordBatch.from_pydict(named | {"n": pa.array(list(sums.values()), pa.int64())})


def log_ratios(rows: pa.Table, sizes: np.ndarray, backoff: np.ndarray | float = 0.0) -> np.ndarray:
    """Logarithm of the toxic over the ordinary probability of each expression.

    ``rows`` has its ``ordinary`` and ``toxic`` counts and the ``contexts`` it follows in either class.
    """
    counts = np.array([rows["ordinary"].to_numpy(), rows["toxic"].to_numpy()], float)
    contexts = rows["contexts"].to_numpy().astype(float)
    shared = contexts / max(contexts.sum(), 1)
    left = np.minimum(counts, DISCOUNT).sum(axis=1) / sizes  # what discounting frees for the backoff
    spread = np.maximum(left, 1e-9)[:, None] * shared * np.exp([np.zeros(len(shared)), np.zeros(len(shared)) + backoff])
    likely = np.maximum(counts - DISCOUNT, 0) / sizes[:, None] + spread
    return np.log(likely[1] / likely[0])


def learn_ratios(pairs: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of every frequent word and, marked by a final ``*``, stem of labelled texts."""
    seen = pairs.mapInArrow(count_expressions, "word string, before string, toxic int, n long")

    def counted(key) -> pa.Table:
        by_context = seen.groupBy(key.alias("key"), "before").agg(
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        )
        sums = by_context.groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.count("*").alias("contexts"))
        return sums.where(F.col("ordinary") + F.col("toxic") >= LEAST_COUNT).toArrow()

    words, stems = counted(F.col("word")), counted(F.substring("word", 1, STEM_CHARS))
    sizes = np.array([max(1, sum(stems[c].to_pylist())) for c in ("ordinary", "toxic")], float)
    by_stem = dict(zip(stems["key"].to_pylist(), log_ratios(stems, sizes).tolist(), strict=True))
    backoff = np.array([by_stem.get(w[:STEM_CHARS], 0.0) for w in words["key"].to_pylist()])
    return {f"{s}*": r for s, r in by_stem.items()} | dict(zip(words["key"].to_pylist(), log_ratios(words, sizes, backoff).tolist(), strict=True))


def learn_toxicity(
    labelled: DataFrame,
    most_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Both language models, and the cut between their likelihoods, from labelled texts alone.

    ``labelled`` has texts and labels 0 or 1; rows without one of them are left out. Learning is
    bounded by ``most_rows``; beyond it, rows are drawn by a hash of their id. The cut is fitted on rows that
    the language models have not seen; then these learn from all rows.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
    n = rows.count()
    if n > most_rows:
        rows = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(most_rows / n * (1 << 30)))
    aside = F.coalesce(F.pmod(F.xxhash64(F.lit("aside"), id_col), F.lit(ASIDE)) == 0, F.lit(False))
    pairs = written(rows.select(aside.alias("aside"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")))
    slack, half = fit_cut(pairs, learn_ratios(pairs.where("not aside")))
    return ToxicityModel(learn_ratios(pairs), slack, half)


def fit_cut(pairs: DataFrame, ratios: dict[str, float]) -> tuple[float, float]:
    """``slack`` and ``half`` that best tell apart the toxic texts among the rows set aside (``text``, ``toxic``, ``aside``).

    The cut lies in the middle of all that reach nearly the best F1 score, with the slack for which they
    span most. Where the rows set aside lack a class, all rows are used.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(ratios)  # bounded by the rows learned from

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(partial(ratios_of, ratios=shared))
        for block, texts in text_blocks(batches):
            found = [expressions_of(t) for t in texts]
            table.cover(found)
            amounts = [[evidence(words, table, slack) for slack in SLACKS] for words in found]
            yield pa.RecordBatch.from_arrays([block.column("toxic"), block.column("aside"), pa.array(amounts, pa.list_(pa.float64()))], ["toxic", "aside", "amounts"])

    rows = pairs.mapInArrow(measure, "toxic int, aside boolean, amounts array<double>").toArrow()
    toxic, aside = (rows[c].to_numpy().astype(bool) for c in ("toxic", "aside"))
    if len(set(toxic.tolist())) < 2:
        return 0.0, 1.0
    if len(set(toxic[aside].tolist())) < 2:
        aside = np.ones(len(toxic), bool)
    amounts = np.array(rows["amounts"].to_pylist())[aside]
    toxic, found = toxic[aside], []
    for own in amounts.T:
        order = np.argsort(-own, kind="stable")
        caught = np.cumsum(toxic[order])
        found.append((np.maximum(own[order], 1e-9), 2 * caught / (np.arange(1, len(order) + 1) + toxic.sum())))
    best = max(f1.max() for _, f1 in found)
    widest = (-1.0, 0.0, 0.0)
    for slack, (near, f1) in zip(SLACKS, found, strict=True):
        good = np.flatnonzero(f1 >= best - NEAR_BEST)
        if len(good):
            high, low = near[good[0]], near[min(good[-1] + 1, len(near) - 1)]
            widest = max(widest, (float(np.log(high / low)), slack, float(np.sqrt(high * low))))
    _, slack, cut = widest
    return slack, cut * (1 - THRESHOLD) / THRESHOLD


def ratio_of(word: str, ratios: dict[str, float]) -> float:
    known = ratios.get(word)
    return known if known is not None else ratios.get(f"{word[:STEM_CHARS]}*", 0.0)


def evidence(words: list[str], table: dict[str, float], slack: float) -> float:
    """What speaks for the toxic model, per word.

    The median ratio of a text shows how its language and topic as a whole are spread over the
    classes. It is taken off, so that a text does not seem toxic for being in a certain language.
    """
    if not words:
        return 0.0
    ratios = np.fromiter(map(table.__getitem__, words), np.float64, len(words))
    return float(np.maximum(ratios - np.median(ratios) - slack, 0).mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    Null and empty texts, and texts without a word, score 0. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)  # bounded by the rows learned from
    table = WordTable(partial(ratios_of, ratios=shared))
    slack, half = model.slack, model.half

    def score(texts: list[str]) -> dict[str, list]:
        found = [expressions_of(t) for t in texts]
        table.cover(found)
        amounts = [evidence(words, table, slack) for words in found]
        return {"score": [x / (x + half) for x in amounts]}

    scored = map_texts(docs, score, "score double", id_col, text_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def ratios_of(words: list[str], ratios) -> list[float]:
    return [ratio_of(w, ratios.value) for w in words]


def load_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    found = score_toxicity(docs, learn_toxicity(docs.where(~held_out).join(labels, "doc_id")))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
