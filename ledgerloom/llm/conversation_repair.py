"""Repair of damaged conversations by the cheapest edits, found with Knuth's lightest-derivation agenda.

A good conversation has an optional system turn and then pairs of a user and an assistant turn. Its turns
may be kept, given the other role or deleted, and empty turns may be inserted; each edit has a cost. A repair
item says how the turns from one place on can be finished after the output so far ended in a given role. Items
follow from others by one edit more. The agenda finalises them lightest first, so that the first derivation
popped for the whole conversation is the best, and items that cost more are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import BLANKS

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of leaving a turn whose text breaks off.
UNMENDED = 5

#: The role initials that the output may end in before a turn of each role; "" is the start.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",), "": ()}
ROLES = {"u": "user", "a": "assistant"}

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role, text): no text, a copy of an earlier turn, or no final mark."""
    seen, faults = set(), []
    for role, text in turns:
        shown = text.rstrip(BLANKS)
        key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        faults.append(BLANK if not shown else DUPLICATE if key in seen else TRUNCATED if shown[-1] not in ".!?" else None)
        seen.add(key)
    return faults


def lightest_repair(initials: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and steps of the cheapest repair; a step is an edit and the role initial that it puts out.

    Of equally cheap repairs the one whose edits come first in ASCII order is taken. An item is ordered by its
    cost, then by the turns it covers, then by its first edit. Each deduction only adds to this order and keeps
    it, even where an edit is free, as Knuth's method asks. An edit leads from an item to one other item
    alone, so the first edit settles the order of whole edit strings.
    """
    n = len(initials)
    best: dict[tuple[int, str], tuple[str, str, int, str]] = {}
    agenda = [(0, 0, "", n, end, n, end) for end in ("", "a")]
    while True:
        cost, covered, edit, at, last, to, then = heappop(agenda)
        if (at, last) in best:
            continue
        best[at, last] = edit, then, to, last
        if (at, last) == (0, ""):
            break
        if at:
            fault, initial = faults[at - 1], initials[at - 1]
            extra = UNMENDED if fault == TRUNCATED else 0
            heappush(agenda, (cost + COSTS[DELETE], covered + 1, DELETE, at - 1, last, at, last))
            if fault not in (BLANK, DUPLICATE):
                for before in BEFORE[last]:
                    if initial == last:
                        heappush(agenda, (cost + COSTS[KEEP] + extra, covered + 1, KEEP, at - 1, before, at, last))
                    if last in ROLES:
                        heappush(agenda, (cost + COSTS[REROLE] + extra, covered + 1, REROLE, at - 1, before, at, last))
        if last in ROLES:
            for before in BEFORE[last]:
                heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, at, before, at, last))
    steps, place = [], (0, "")
    while True:
        edit, then, to, _ = best[place]
        if not edit:
            return cost, steps
        steps.append((edit, "" if edit == DELETE else then))
        place = to, then


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The report on one conversation: its turn numbers, and role and text of its turns in order."""
    faults = first_faults(turns)
    initials = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, steps = lightest_repair(initials, faults)
    repaired, rest = [], iter(turns)
    for edit, initial in steps:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            repaired.append({"role": role if edit == KEEP else ROLES[initial], "text": text})
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": "".join(edit for edit, _ in steps),
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """Faults, edits and repaired turns of every conversation in ``turns`` (id, ``turn``, ``role``, ``text``).

    Returns one row per conversation: its id, ``gaps`` (missing turn numbers), the number of turns whose
    first fault is ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost``, ``audit`` (the edits by their initials) and ``repaired`` (roles and texts).

    Turns are taken by number, those without one first, and then by role and text. A null role or text
    reads as one blank. Rows without an id form one conversation. Conversations of ``ids`` without any turn
    have no faults and an empty repair. An empty table gives no rows; other columns are ignored.

    A conversation is one row of the result, so a task holds the turns of one conversation at a time.
    """
    blank = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), blank).alias("role"),
        F.coalesce(F.col("text"), blank).alias("text"),
    )
    if ids is not None:  # a row without a role stands for the conversation itself
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(ids.select(F.col(id_col).alias("id"), *nothing).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers, own = None, [], []

        def report() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"id": current[0]} | repair(numbers, own)], schema)

        for batch in batches:
            for key, number, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (key,):
                    if current:
                        yield report()
                    current, numbers, own = (key,), [], []
                if role is not None:
                    numbers.append(number)
                    own.append((role, text))
        if current:
            yield report()

    kind = rows.schema["id"].dataType.simpleString()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = [(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")]
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), *counts, ("audit", pa.string()), ("repaired", pa.list_(turn))])
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"id {kind}, {REPORT}").withColumnRenamed("id", id_col)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The reports with a SHA-256 of the repaired ``role:text`` lines in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
