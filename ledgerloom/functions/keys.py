"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts: Column, sep: str = "") -> Column:
    """Concatenate the parts as text; any NULL part makes the whole text NULL."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)


def surrogate_key(text: Column) -> Column:
    """A 60-bit non-negative integer hash of ``text``; NULL text gives a NULL key.

    It is the first 15 hex digits of the MD5 digest, so any engine with MD5 can recompute it
    (for example ``('0x' || substr(md5(s), 1, 15))::BIGINT``). Equal texts give equal keys.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
