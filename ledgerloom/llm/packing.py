"""Packing of tokenized documents into training sequences of a fixed capacity.

The plan needs only the number of pieces of each length. Linear grouping sorts the large pieces, cuts
them into groups of equal cardinality and rounds every length up to the largest of its group. With so
few sizes left, the fullest configurations of a sequence are found by looking at all of them. The actual
pieces then take the places of the rounded ones, and small pieces go, best fit first, where room
remains. Each step handles all sequences that look alike at once, so planning costs the same for a
thousand documents and for a trillion.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import read_table, stage_table, text_blocks, tokenizer_path
from ledgerloom.session import cut_lineage

CAPACITY = 4096
END_ID = 1

#: Numbers of groups to plan with; the plan with the fewest sequences is taken.
GROUPS = (8, 16, 32)

#: Pieces of one length are numbered in so many parts, since one length may be very common.
PARTS = 64


#: A punctuation mark behind a letter, both ASCII: the tokenizer always cuts there.
CUTS = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z].)")


def parts_of(text: str) -> list[bytes]:
    """Words in lower case, apart from the punctuation behind them, so that fewer are distinct.

    Texts that may hold special strings keep their words whole and their case as it is.
    """
    raw = text.encode("utf-8", "surrogatepass")
    return raw.split() if b"<|" in raw else CUTS.sub(rb" \g<0>", raw.lower()).split()


@cache
def encoder_of(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """What finds the ids of words, as little-endian unsigned 32-bit numbers.

    For vocabularies that drop white space and case, the ids of a text are those of its words in order.
    Plain lower-case words go straight to the merges, since nothing before them changes such a word.
    """
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    merge = library.model.tokenize
    apart = [t.id for w in ("plain", "b", "'s", "1", "words", ",") for t in merge(w)]
    if library.encode(" Plain b\n's  1 wordS,", add_special_tokens=False).ids != apart:
        raise ValueError(f"{path} keeps white space or case, so words depend on their surroundings")

    def learn(words: list[bytes]) -> list[bytes]:
        ids = {w: [t.id for t in merge(w.decode())] for w in words if w.isalpha() and w.islower()}  # ASCII alone
        others = [w for w in words if w not in ids]
        found = library.encode_batch_fast([w.decode("utf-8", "replace") for w in others], add_special_tokens=False)
        ids.update((w, e.ids) for w, e in zip(others, found, strict=True))
        return [np.array(ids[w], "<u4").tobytes() for w in words]

    return learn


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document, with ``end_id`` behind them, in pieces of at most ``capacity``.

    Returns the id, ``piece`` from 0, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers). Only documents longer than ``capacity`` are cut. Null and empty texts consist of the end id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = stage_table(("ids", tokenizer_file), encoder_of(tokenizer_file))
        for block, texts in text_blocks(batches):
            found = [parts_of(t) for t in texts]
            table.cover(found)
            owner, piece, ids = [], [], []
            for k, words in enumerate(found):
                whole = b"".join(map(table.__getitem__, words)) + end
                for n, at in enumerate(range(0, len(whole), width)):
                    owner.append(k)
                    piece.append(n)
                    ids.append(whole[at : at + width])
            number = pa.array(piece, pa.int64())
            start = pa.array(np.array(piece, np.int64) * capacity)
            length = pa.array(np.array([len(x) // 4 for x in ids], np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner)), number, start, length, pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece long, start long, length long, ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


class SequencePlan:
    """Where the pieces of each length go.

    ``places`` has rows (length, first, sequence, each, offset): pieces of that length, numbered from
    ``first`` on, go ``each`` at a time into the sequences from ``sequence`` on, starting at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self.placed = dict.fromkeys(counts, 0)
        self.room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
        self.rooms: list[int] = []
        lengths = sorted(counts, reverse=True)
        large = [n for n in lengths if 4 * n > capacity]
        self.pack_large([(n, counts[n]) for n in large], groups)
        for n in lengths[len(large) :]:
            self.best_fit(n, counts[n])

    def put(self, length: int, sequence: int, many: int, each: int, offset: int) -> None:
        self.places.append((length, self.placed[length], sequence, each, offset))
        self.placed[length] += many

    def leave(self, room: int, first: int, many: int) -> None:
        if room and many:
            if room not in self.room:
                self.room[room] = []
                insort(self.rooms, room)
            self.room[room].append((first, many))

    def pack_large(self, runs: list[tuple[int, int]], groups: int) -> None:
        total = sum(n for _, n in runs)
        size = -(-total // groups)
        members: list[list[list[int]]] = []  # of each group: [length, how many], longest first
        room = 0
        for length, n in runs:
            while n:
                if not room:
                    members.append([])
                    room = size
                took = min(n, room)
                members[-1].append([length, took])
                n, room = n - took, room - took
        rounded = [g[0][0] for g in members]
        left = [sum(n for _, n in g) for g in members]
        shapes = [s for k in (1, 2, 3) for s in combinations_with_replacement(range(len(rounded)), k) if sum(rounded[g] for g in s) <= self.capacity]
        shapes.sort(key=lambda s: -sum(rounded[g] for g in s))
        for group in range(len(rounded)):
            own = [s for s in shapes if group in s]
            while left[group]:
                shape = next(s for s in own if all(left[g] >= s.count(g) for g in s))
                many = min(left[g] // shape.count(g) for g in shape)
                for g in shape:
                    left[g] -= many
                self.substitute([members[g] for g in shape], many)

    def substitute(self, members: list[list[list[int]]], many: int) -> None:
        """Fill ``many`` sequences of one configuration with the next actual pieces of its groups."""
        while many:
            # as many sequences as get the same lengths; where a group's next length runs out, one
            run = min(many, *(max(1, g[0][1] // sum(x is g for x in members)) for g in members))
            took = []
            for g in members:
                took.append(g[0][0])
                g[0][1] -= run
                if not g[0][1]:
                    g.pop(0)
            offset = 0
            for length in took:
                self.put(length, self.sequences, run, 1, offset)
                offset += length
            self.leave(self.capacity - offset, self.sequences, run)
            self.sequences += run
            many -= run

    def best_fit(self, length: int, n: int) -> None:
        while n:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                first, many = self.room[room].pop()
                if not self.room[room]:
                    del self.room[room], self.rooms[at]
            else:
                room, first = self.capacity, self.sequences
                many = -(-n // (room // length))
                self.sequences += many
            each = min(n, room // length)
            used = min(many, n // each)
            self.put(length, first, used * each, each, self.capacity - room)
            self.leave(room - each * length, first, used)
            self.leave(room, first + used, many - used)
            n -= used * each


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> SequencePlan:
    return min((SequencePlan(counts, capacity, groups) for groups in GROUPS), key=lambda plan: plan.sequences)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every sequence is filled from 0 on without gaps. Only the count of each length reaches the driver,
    at most ``capacity`` times ``PARTS`` numbers. Repeated rows are packed like all others.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(*kept, F.col(length_col).cast("long").alias("_length"))
    rows = cut_lineage(rows.withColumn("_part", F.pmod(F.xxhash64(*kept), F.lit(PARTS)).cast("int")))
    sums = rows.groupBy("_length", "_part").count().toArrow()
    before = np.zeros((capacity + 1, PARTS + 1), np.int64)
    before[sums["_length"].to_numpy(), sums["_part"].to_numpy() + 1] = sums["count"].to_numpy()
    before = before.cumsum(axis=1)
    counts = {int(n): int(before[n, -1]) for n in np.flatnonzero(before[:, -1])}
    places = np.array(sorted(plan_sequences(counts, capacity).places), np.int64).reshape(-1, 5)
    number = F.row_number().over(Window.partitionBy("_length", "_part").orderBy(*kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, part, n = (batch.column(c).to_numpy() for c in ("_length", "_part", "_n"))
            rank = n - 1 + before[length, part]
            place = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            behind = rank - place[:, 1]
            sequence = place[:, 2] + behind // place[:, 3]
            offset = place[:, 4] + behind % place[:, 3] * length
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    schema = pieces.select(*kept).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return rows.withColumn("_n", number).mapInArrow(run, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces that still have their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place, and a checksum of their ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def load_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the 49k word vocabulary."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
