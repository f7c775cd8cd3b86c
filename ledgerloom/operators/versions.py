"""Merging row versions into a current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Written as a grouped ``max`` over a struct whose first field is the version, so Spark runs
    a partial aggregation before the shuffle: identical repeats and older versions inside one
    input partition collapse before any byte crosses the network. Distinct rows tied on the
    version resolve deterministically by the remaining columns. Rows with a NULL version lose to
    any dated version. Re-running on its own output, or on the input plus that output, gives the
    same rows (the merge is idempotent).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    merged = df.groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("_latest"))
    return merged.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]]).select(*df.columns)


def latest_of_copies(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key`` with the greatest ``version``, for tables whose rows that agree on
    key and version are copies of each other.

    Each column is taken with its own ``max_by`` over the version. Since rows tied on the
    version are identical, every column comes from the same newest version. Unlike a struct
    of all columns, separate aggregates let Catalyst drop the columns no consumer reads, so
    the Parquet scan and the shuffle carry only what is used. Partial aggregation still runs
    before the shuffle. Rows with a NULL version never win.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    dated = df.filter(F.col(version).isNotNull())
    merged = dated.groupBy(*keys).agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in others])
    return merged.select(*df.columns)


def latest_whole_rows(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """The rows of ``latest_of_copies`` for consumers that read every column.

    Rows are merged whole, so the shuffle carries the version once and not beside each column.
    """
    return latest_version(df.filter(F.col(version).isNotNull()), key, version)
