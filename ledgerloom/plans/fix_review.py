"""How much each proposed fix changes its file, so that reviewers know which fixes to read."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.corpus import routed_files
from ledgerloom.plans.fixes import extract_fixes
from ledgerloom.sources.tables import read_table

#: Lines of a file that are compared at once; it bounds the memory for very long files.
BLOCK_LINES = 4_096


def lines_of(text: str) -> list[str]:
    """Lines end at a line feed; a last one opens no new line."""
    lines = text.split("\n")
    return lines if lines[-1] else lines[:-1]


def common_lines(old: list[str], new: list[str]) -> int:
    """Length of the longest common subsequence of both lists.

    Each bit of ``row`` stands for an old line, and a sum moves all bits of a block at once. What a
    sum carries over for a new line goes on into the next block of old lines.
    """
    carried, common = [0] * len(new), 0
    for start in range(0, len(old), BLOCK_LINES):
        block = old[start : start + BLOCK_LINES]
        places: dict[str, int] = {}
        for k, line in enumerate(block):
            places[line] = places.get(line, 0) | 1 << k
        full = row = (1 << len(block)) - 1
        for k, line in enumerate(new):
            same = row & places.get(line, 0)
            moved = row + same + carried[k]
            carried[k] = moved >> len(block)
            row = moved & full | row - same
        common += len(block) - row.bit_count()
    return common


def changed_lines(old: str, new: str) -> tuple[int, int]:
    """The fewest lines to take out of ``old``, and to put into it, so that it becomes ``new``."""
    a, b = lines_of(old), lines_of(new)
    common = common_lines(a, b)
    return len(a) - common, len(b) - common


def count_changed_lines(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    found = [(None, None) if a is None or b is None else changed_lines(a, b) for a, b in zip(old, new, strict=True)]
    return pd.DataFrame(found, columns=["removed_lines", "added_lines"], dtype="Int32")


def fix_review(files: DataFrame, fixes: DataFrame) -> DataFrame:
    """Removed and added lines of every file with a proposed fix, and the kind of change.

    ``change`` is 'none' without changed lines, 'white_space' where both texts are equal but for white
    space, else 'text'. All three are NULL for files that could not be decoded.
    """
    proposed = fixes.filter(F.col("status") == "fixed").select("path", "language", "fixed")
    both = proposed.join(files.select("path", "content"), "path")
    count = F.pandas_udf(count_changed_lines, "removed_lines int, added_lines int")
    counted = both.withColumn("lines", count("content", "fixed"))
    removed, added = F.col("lines.removed_lines"), F.col("lines.added_lines")
    dense = [F.regexp_replace(c, r"(?U)\s+", "") for c in ("content", "fixed")]
    change = F.when(removed + added == 0, "none").when(dense[0] == dense[1], "white_space").when(F.col("content").isNotNull(), "text")
    return counted.select("path", "language", change.alias("change"), removed.alias("removed_lines"), added.alias("added_lines"))


def load_fix_review(spark: SparkSession, root: str) -> DataFrame:
    files = routed_files(read_table(spark, root, "source_files"))
    return fix_review(files, extract_fixes(files, read_table(spark, root, "tool_outputs")))
