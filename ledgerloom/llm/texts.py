"""Helpers shared by the text operators: reading columns, and Arrow tasks over whole texts."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_folder

#: ASCII white space, which separates words: tab, line feed, vertical tab, form feed, return, blank.
BLANKS = " \t\n\r\x0b\x0c"

#: Texts are handled in blocks of about this many characters, so that a task's memory depends on
#: neither the number nor the usual length of its rows. One longer text forms a block of its own.
BLOCK_CHARS = 1_000_000

#: Bytes that a worker's table of distinct words may take, about, before it starts afresh.
TABLE_BYTES = 100_000_000
#: Bytes that an entry takes besides the characters of its word and its value.
ENTRY_BYTES = 160
#: Words beyond this length are forgotten after their block. Texts without blanks are such words.
LONG_WORD = 200


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder: smaller than a checkpoint, and read by column."""
    folder = work_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_of(text: str) -> list[bytes]:
    """The words of a text, ``[^\\x20\\x09-\\x0D]+``, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into blocks of bounded text, each with its texts; null texts read as empty.

    ``column`` may name a field of a struct column, as in ``row.text``.
    """
    drop_old_tables()
    name, _, field = column.partition(".")
    for batch in batches:
        start, size, texts = 0, 0, []
        for at, value in enumerate(batch.column(name).field(field) if field else batch.column(name)):
            text = value.as_py() or ""
            if texts and size + len(text) > chars:
                yield batch.slice(start, at - start), texts
                start, size, texts = at, 0, []
            texts.append(text)
            size += len(text)
        if texts:
            yield batch.slice(start), texts


def map_texts(
    df: DataFrame,
    score: Callable[[list[str]], dict[str, list]],
    added: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    names: tuple[str, ...] = (),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add columns computed from each whole text, without a shuffle.

    ``score`` gets the texts of a block and returns a list per added column. ``added`` names the
    columns and their types, ``names`` just the columns where a type has commas. The result holds the
    id, under its own name, and the added columns, one row per input row; every other input column
    stays out, so that no name can clash. The id may be a struct that holds the text: with ``text_col`` as
    in ``row.text``, each text is sent once.
    """
    names = names or tuple(part.split()[0] for part in added.split(","))
    inside = text_col.startswith(f"{id_col}.")
    column = "id." + text_col.removeprefix(f"{id_col}.") if inside else "text"
    rows = df.select(F.col(id_col).alias("id"), *([] if inside else [F.col(text_col).cast("string").alias("text")]))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {added}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, column, block_chars):
            found = score(texts)
            yield pa.RecordBatch.from_arrays([block.column("id"), *(found[n] if isinstance(found[n], pa.Array) else pa.array(found[n]) for n in names)], ["id", *names])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


class WordTable(dict):
    """What is known of each distinct word, found once per worker and not once per occurrence.

    ``learn`` maps a list of new words to their values. The table starts afresh beyond ``most_bytes``,
    and forgets long words with every block. That costs time alone: a forgotten word is found again.
    """

    def __init__(self, learn: Callable[[list], Iterable], most_bytes: int = TABLE_BYTES):
        super().__init__()
        self.learn, self.most_bytes = learn, most_bytes
        self.bytes, self.long = 0, []

    def clear(self) -> None:
        super().clear()
        self.bytes, self.long = 0, []

    def cover(self, texts: list[list]) -> None:
        """Make sure that every word of ``texts`` has an entry."""
        for word in self.long:
            del self[word]
        self.long = []
        new: set = set()
        for words in texts:
            new.update(words)
        missing = [w for w in new if w not in self]
        # a value has about as many bytes as its word
        size = sum(ENTRY_BYTES + 2 * len(w) for w in missing if len(w) <= LONG_WORD)
        if self and self.bytes + size > self.most_bytes:
            self.clear()
            missing = list(new)
            size = sum(ENTRY_BYTES + 2 * len(w) for w in missing if len(w) <= LONG_WORD)
        self.bytes += size
        self.long = [w for w in missing if len(w) > LONG_WORD]
        for at in range(0, len(missing), 20_000):
            part = missing[at : at + 20_000]
            self.update(zip(part, self.learn(part), strict=True))


#: The tables of the stage that this worker works for.
STAGE_TABLES: dict = {}


def drop_old_tables() -> None:
    """Forget the tables of earlier stages, since Spark keeps workers for later ones."""
    context = TaskContext.get()
    stage = context and context.stageId()
    if STAGE_TABLES.get("stage") != stage:
        STAGE_TABLES.clear()
        STAGE_TABLES["stage"] = stage


def stage_table(key: object, learn: Callable[[list], Iterable]) -> WordTable:
    """A table that the tasks of one stage share in a worker."""
    drop_old_tables()
    if key not in STAGE_TABLES:
        STAGE_TABLES[key] = WordTable(learn)
    return STAGE_TABLES[key]


class WordRows:
    """Numbers for the distinct words of a task, and a row of figures for each, in arrays.

    ``learn`` maps a list of new words to an array with a row each.
    """

    def __init__(self, learn: Callable[[list[bytes]], np.ndarray], most_bytes: int = TABLE_BYTES):
        self.learn, self.most_bytes = learn, most_bytes
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.figures, self.bytes = None, 0

    def number(self, texts: list[list[bytes]]) -> np.ndarray:
        """The number of every word of ``texts``; ``figures`` then has a row for each number."""
        if self.bytes > self.most_bytes:
            self.clear()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        new = list(islice(self.numbers, known, None))
        if new or self.figures is None:
            rows = self.learn(new)
            if self.figures is None:
                self.figures = rows
            else:
                if len(self.numbers) > len(self.figures):  # grow by half, so that rows are seldom copied
                    grown = np.zeros((len(self.numbers) * 3 // 2, *rows.shape[1:]), rows.dtype)
                    grown[:known] = self.figures[:known]
                    self.figures = grown
                self.figures[known : len(self.numbers)] = rows
            self.bytes += sum(map(len, new)) + ENTRY_BYTES * len(new)
        return found

    def figures_of(self, texts: list[list[bytes]]) -> np.ndarray:
        """The row of every word of ``texts``."""
        found = self.number(texts)
        return self.figures[found]
