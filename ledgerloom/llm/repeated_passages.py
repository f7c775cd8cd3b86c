"""Removal of passages that another document has already, by seed and extend.

Seeds are winnowed anchors (Schleimer, Wilkerson and Aiken, 2003): of the word runs that start in the first
half of a window of ``length`` words, the one with the smallest hash. Equal windows have equal anchors, so
documents that share a long passage meet at its anchors.

From each anchor a match extends both ways over its reach: all words of the windows that chose the anchor.
Where the whole reach occurs in an earlier document, all its windows do. Only where one anchor has several
different reaches, as at the ends of a passage or next to an edit, are single windows compared. So copies, however
many, cost a row per anchor and task, and no pairs of documents are ever listed. Overlapping windows
together are the maximal repeats.

Words, runs and windows are compared by 64-bit hashes, the latter two within one anchor, so by 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import read_table, text_blocks, written

#: Least number of consecutive words that count as a repeated passage.
LENGTH = 50
#: A key with more than this share of all rows is joined apart; there are at most 1 / HOT of them.
HOT = 0.001

BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)  # odd, so they have inverses
INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], np.uint64)
BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64, from a table that grows with the longest text."""
    known = POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base)
        known[0] = 1
        POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value, in one-to-one fashion."""
    values = (values ^ values >> np.uint64(32)) * BASES[2]
    return values ^ values >> np.uint64(29)


class Runs:
    """Hashes of any runs of ``values``, from sums over all that is before each end."""

    def __init__(self, values: np.ndarray, which: int):
        n = len(values) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * powers(BASES[which], n - 1), out=self.sums[1:])
        self.back = powers(INVERSES[which], n)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        length = (stop - start).astype(np.uint64)
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start] + length)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word of ``text``, ``[^\\x20\\x09-\\x0D]+``, in order."""
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[letters], prepend=True, append=True))
    return Runs(letters.astype(np.uint64) + np.uint64(1), 0).between(edges[::2], edges[1::2])


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbours where the first of their least values is."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[: len(at) - step], at[step:]
        at, reach = np.where(values[right] < values[left], right, left), reach + step
    return at


class Passages:
    """The anchors of one document: where they are, and the first and last window that chose each."""

    def __init__(self, text: bytes, length: int):
        self.length = length
        self.words = word_hashes(text)
        self.runs = Runs(self.words, 1)
        seed, n = length - length // 2, len(self.words)
        windows = max(0, n - length + 1)
        self.first = self.last = self.anchor = self.whole = np.zeros(0, np.int64)
        if windows:
            start = np.arange(n - seed + 1)
            hashes = self.runs.between(start, start + seed)
            chosen = leftmost_least(hashes, length - seed + 1)
            new = np.flatnonzero(np.diff(chosen, prepend=-1))
            self.first, self.last = new, np.append(new[1:], windows) - 1
            self.anchor = hashes[chosen[new]].view(np.int64)
            self.whole = self.runs.between(self.first, self.last + length).view(np.int64)

    def has(self, first: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which runs from the ``first`` to the ``last`` window have these hashes; tells rows with one id apart."""
        fits = last + self.length <= len(self.words)
        first, last = np.where(fits, first, 0), np.where(fits, last + self.length, 0)
        return fits & (self.runs.between(first, last).view(np.int64) == hashes)

    def windows(self, start: np.ndarray) -> np.ndarray:
        return self.runs.between(start, start + self.length).view(np.int64)


def join_back(rows: DataFrame, found: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Join ``found`` (one row per key, with its number ``n`` of rows) to ``rows``.

    Keys with many of the rows are joined without a shuffle. Each has more than ``HOT`` of all rows, so
    they are few at any size of the data.
    """
    hot = F.col("n") > F.lit(int(total * HOT) + 1)
    few = F.broadcast(found.where(hot))
    others = rows.join(F.broadcast(found.where(hot).select(*keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(others.join(found.where(~hot), keys)).drop("n")


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """All anchors: ``id``, ``anchor``, ``whole`` (hash of its reach), ``first`` and ``last`` window."""
    kind = texts.schema["id"].dataType.simpleString()
    names, types = ["anchor", "whole", "first", "last"], ["i8", "i8", "i4", "i4"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in text_blocks(batches):
            own = [Passages(t.encode("utf-8", "surrogatepass"), length) for t in found]
            ids = block.column("id").take(pa.array(np.repeat(np.arange(len(own)), [len(p.first) for p in own])))
            seeds = [pa.array(np.concatenate([getattr(p, name) for p in own]).astype(t)) for name, t in zip(names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *seeds], ["id", *names])

    return texts.mapInArrow(run, f"id {kind}, anchor long, whole long, first int, last int")


def asked_ranges(block: pa.RecordBatch, row: int, own: Passages) -> np.ndarray:
    """The ranges in column ``ranges`` that hold for this text: rows of (first, last, anchor)."""
    ranges = block.column("ranges")[row].values
    if ranges is None:
        return np.zeros((0, 3), np.int64)
    first, last, hashes, anchor = (ranges.field(k).to_numpy().astype(np.int64) for k in range(4))
    return np.stack([first, last, anchor], axis=1)[own.has(first, last, hashes)]


def with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Texts with their ranges (``id``, ``first``, ``last``, ``hash``, ``anchor``) as an array."""
    return texts.join(ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last", "hash", "anchor")).alias("ranges")), "id", how)


def window_rows(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """Every window in the ranges ``asked`` for: ``id``, ``anchor``, ``first`` and ``window``, its hash."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in text_blocks(batches):
            for row, text in enumerate(found):
                own = Passages(text.encode("utf-8", "surrogatepass"), length)
                ranges = asked_ranges(block, row, own)
                if len(ranges):
                    sizes = ranges[:, 1] - ranges[:, 0] + 1
                    start = np.arange(sizes.sum()) + np.repeat(ranges[:, 0] - np.cumsum(sizes) + sizes, sizes)
                    ids = block.column("id").take(pa.array(np.full(len(start), row)))
                    columns = [pa.array(np.repeat(ranges[:, 2], sizes)), pa.array(start.astype("i4")), pa.array(own.windows(start))]
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "anchor", "first", "window"])

    return with_ranges(texts, asked, "inner").mapInArrow(run, f"id {kind}, anchor long, first int, window long")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of windows that start in an earlier text too: ``id``, ``first`` and ``last`` window, ``hash``, ``anchor``."""
    anchors = written(find_anchors(texts.where("id is not null"), length))
    shared = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("id") < F.max("id")).alias("met"), (F.min("whole") < F.max("whole")).alias("differ")
    )
    met = written(join_back(anchors, shared.where("met").drop("met"), ["anchor"], anchors.count()))
    keys = ["anchor", "whole"]
    reaches = met.groupBy(*keys).agg(F.min("id").alias("owner"), F.count("*").alias("n"))
    # a reach that an earlier text has is a repeat as a whole; where an anchor has several, one text of each
    # compares its windows
    owned = written(join_back(met, reaches, keys, met.count()).where("id > owner or differ").withColumnRenamed("whole", "hash"))
    names = ["id", "first", "last", "hash", "anchor"]
    windows = written(window_rows(texts, owned.where("id = owner").select(*names), length))
    keys = ["anchor", "window"]
    earliest = windows.groupBy(*keys).agg(F.min("id").alias("owner"), F.max("id").alias("other"), F.count("*").alias("n"))
    alike = join_back(windows, earliest.where("owner < other").drop("other"), keys, windows.count()).where("id > owner")
    single = alike.select("id", "first", F.col("first").alias("last"), F.col("window").alias("hash"), "anchor")
    return owned.where("id > owner").select(*names).unionByName(single)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from every text the words of each passage that a text with a smaller id has as well.

    A passage has ``length`` consecutive words or more, ``[^\\x20\\x09-\\x0D]+``. Passages are judged on the input, not
    on what is left. Returns the id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    blanks, one row per input row.

    Null, empty and short texts have no passage. Rows that share an id don't remove each other's words. Rows
    without an id stay whole and remove nothing. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in text_blocks(batches):
            counts, removed, kept = [], [], []
            for row, text in enumerate(found):
                raw = text.encode("utf-8", "surrogatepass")
                left = words = raw.split()
                if block.column("ranges")[row].is_valid:
                    ranges = asked_ranges(block, row, Passages(raw, length))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, ranges[:, 0], 1)
                    np.add.at(change, ranges[:, 1] + length, -1)
                    left = [words[k] for k in np.flatnonzero(change.cumsum()[:-1] == 0)]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([block.column("id"), *columns], ["id", "n_words", "n_removed", "kept"])

    return with_ranges(texts, repeated_ranges(texts, length), "left").mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def load_documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier one has; the rest as a SHA-256."""
    left = remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
