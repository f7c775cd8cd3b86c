"""Connected components of large graphs, by alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest among them and the node itself.

    The large star moves greater neighbours, the small star the smaller ones. Minima are combined
    before the shuffle, so a node with very many neighbours costs no task more than its share.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.where("b > a") if large else near
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, of every node in ``edges`` (``a``, ``b``).

    The number of rounds grows with the logarithm of the longest path. Every round ends in a
    checkpoint, so a lost executor repeats one round alone. Nothing is collected but sums.
    """
    kept = edges.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct()
    before, kept = None, cut_lineage(kept)
    while True:
        mark = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        kept = cut_lineage(star(star(kept, large=True), large=False))
    roots = kept.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return kept.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
