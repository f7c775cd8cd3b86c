"""Dimension lookups with the two sentinel members.

Every dimension carries key ``0`` ('Undefined': the value was missing) and key ``-1``
('Invalid': the lookup failed). Lookups are left joins: a miss keeps the row and labels what was
fetched as 'Invalid' (text) or ``-1`` (keys).
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ledgerloom.functions.labels import INVALID, UNDEFINED
from ledgerloom.operators.sizing import broadcast_if_small


_LOOKUP_IDS = itertools.count()


def add_sentinels(df: DataFrame, key_cols: Sequence[str], overrides: Mapping[str, Mapping[int, object]] | None = None) -> DataFrame:
    """Append the 'Undefined' (0) and 'Invalid' (-1) members.

    ``key_cols`` (and other integer key columns) get 0 and -1, text columns 'Undefined' and
    'Invalid', everything else NULL. ``overrides`` maps a column to ``{0: value, -1: value}``.
    The rows are appended without checking whether real keys 0 or -1 already exist.
    """
    overrides = overrides or {}
    rows = []
    for marker, text in ((0, UNDEFINED), (-1, INVALID)):
        cols: list[Column] = []
        for field in df.schema.fields:
            name, dtype = field.name, field.dataType
            if name in overrides and marker in overrides[name]:
                value = F.lit(overrides[name][marker])
            elif name in key_cols:
                value = F.lit(marker)
            elif isinstance(dtype, StringType):
                value = F.lit(text)
            else:
                value = F.lit(None)
            cols.append(value.cast(dtype).alias(name))
        rows.append(df.sparkSession.range(1).select(*cols))
    return df.unionByName(rows[0]).unionByName(rows[1])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    fetch: Mapping[str, str],
    miss_text: str = INVALID,
    miss_key: int = -1,
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``dim`` on ``df[left_key] = dim[right_key]`` and add the columns in ``fetch``.

    ``fetch`` maps output name to the dimension column. On a miss, fetched text becomes
    ``miss_text`` and fetched integer keys ``miss_key``; columns in ``keep_null`` (and non-text,
    non-key columns) stay NULL. The row's own foreign key is untouched. The dimension side is
    broadcast only when its estimated size is under the broadcast limit; otherwise Spark (and
    AQE at run time) choose the join.
    """
    alias = f"_lk{next(_LOOKUP_IDS)}"
    dim_cols = {right_key, *fetch.values()}
    right = dim.select(*[F.col(c) for c in dim_cols])
    right = right.select(*[F.col(c).alias(f"{alias}_{c}") for c in right.columns])
    joined = df.join(broadcast_if_small(right), F.col(left_key) == F.col(f"{alias}_{right_key}"), "left")
    fields = {f.name: f.dataType for f in dim.schema.fields}
    out = []
    for name, src in fetch.items():
        col = F.col(f"{alias}_{src}")
        dtype = fields[src]
        if name in keep_null:
            out.append(col.alias(name))
        elif isinstance(dtype, StringType):
            out.append(F.when(F.col(f"{alias}_{right_key}").isNull(), F.lit(miss_text)).otherwise(col).alias(name))
        elif isinstance(dtype, IntegralType):
            out.append(F.when(F.col(f"{alias}_{right_key}").isNull(), F.lit(miss_key).cast(dtype)).otherwise(col).alias(name))
        else:
            out.append(col.alias(name))
    return joined.select(*df.columns, *out)
