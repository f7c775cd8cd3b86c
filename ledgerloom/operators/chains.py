"""Following parent and next links through a table, for chains of any length.

Every join doubles the distance that a walk has covered, so the number of rounds grows with the
logarithm of the longest chain. Each round writes only the rows still walking (reliable checkpoint),
and a lost executor recomputes one round. No row carries the nodes of its chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

DANGLING = "dangling"
CYCLE = "cycle"


def follow_links(links: DataFrame, stop_on_self: bool, self_status: str = "root", end_status: str = "end") -> DataFrame:
    """Walk ``links(id, next)`` from every id to the last node of its chain.

    A walk stops when ``next`` is NULL (``end_status``), equals the current node and
    ``stop_on_self`` (``self_status``), names no id ('dangling') or names a node already on
    the chain ('cycle'). Returns id, last (the last node reached), hops (links followed) and
    status. ``links`` must have one row per id.
    """
    links = cut_lineage(links.select("id", "next"))
    # A missing link ends its chain at once; a shared NULL would send those rows to one task of the join.
    finished = links.filter(F.col("next").isNull()).select("id", F.col("id").alias("last"), F.lit(0).alias("hops"), F.lit(end_status).alias("status"))
    known = links.select(F.col("id").alias("_known"))
    linked = links.filter(F.col("next").isNotNull()).join(known, F.col("next") == F.col("_known"), "left")
    status = F.when(F.lit(stop_on_self) & (F.col("next") == F.col("id")), F.lit(self_status)).when(F.col("_known").isNull(), F.lit(DANGLING))
    step = cut_lineage(
        linked.select(
            "id",
            F.when(status.isNull(), F.col("next")).otherwise(F.col("id")).alias("last"),
            F.when(status.isNull(), 1).otherwise(0).alias("hops"),
            F.col("id").alias("least"),
            status.alias("status"),
        )
    )
    reach, before = 1, None
    while True:
        finished = finished.unionByName(step.filter(F.col("status").isNotNull()).drop("least"))
        walking = step.filter(F.col("status").isNull())
        n = walking.count()
        # Every unfinished chain has a node that the next round finishes, unless it leads into a cycle.
        if n == 0 or n == before and reach >= n:
            break
        before = n
        ahead = finished.withColumn("least", F.col("id")).unionByName(walking)
        ahead = ahead.select(F.col("id").alias("_at"), F.col("last").alias("_last"), F.col("hops").alias("_hops"), F.col("least").alias("_least"), F.col("status").alias("_status"))
        moved = walking.drop("status").join(ahead, F.col("last") == F.col("_at"))
        step = cut_lineage(
            moved.select(
                "id",
                F.col("_last").alias("last"),
                (F.col("hops") + F.col("_hops")).alias("hops"),
                F.least("least", "_least").alias("least"),
                F.col("_status").alias("status"),
            )
        )
        reach *= 2
    return finished if n == 0 else finished.unionByName(_close_cycles(walking, links))


def _close_cycles(walking: DataFrame, links: DataFrame) -> DataFrame:
    """Results of the rows whose chain never ends.

    They have all walked further than their number, so the nodes they stand on are those of the
    cycles, and ``least`` is the same for the nodes of one cycle and different for others.
    """
    on_cycle = cut_lineage(walking.join(walking.select(F.col("last").alias("id")).distinct(), "id", "left_semi").select("id", "least"))
    sizes = on_cycle.groupBy("least").agg((F.count("*") - 1).cast("int").alias("hops"))
    # a walk from a node of a cycle ends at the node before it
    previous = links.join(on_cycle.select("id"), "id", "left_semi").select(F.col("next").alias("id"), F.col("id").alias("last"))
    round_trips = cut_lineage(on_cycle.join(sizes, "least").join(previous, "id").select("id", "last", "hops", F.lit(CYCLE).alias("status")))
    tails = cut_lineage(walking.select("id").join(on_cycle, "id", "left_anti").join(links, "id"))
    if tails.isEmpty():
        return round_trips
    entry = tails.select(F.col("id").alias("_tail_end"), F.col("next").alias("_entry"))
    around = round_trips.select(F.col("id").alias("_entry"), F.col("last").alias("_last"), F.col("hops").alias("_hops"))
    led_in = follow_links(tails, stop_on_self=False).join(entry, F.col("last") == F.col("_tail_end")).join(around, "_entry")
    return round_trips.unionByName(
        led_in.select("id", F.col("_last").alias("last"), (F.col("hops") + 1 + F.col("_hops")).alias("hops"), F.lit(CYCLE).alias("status"))
    )


def ancestors(nodes: DataFrame) -> DataFrame:
    """All (id, ancestor, distance) pairs of a parent-linked table, any depth.

    ``nodes(id, parent)``: a row is its own ancestor at distance 0; links stop at NULL or 0
    parents and at ids that name no row. Each pair appears once at its smallest distance, so a
    cycle ends the walk. A round writes its new pairs alone.
    """
    parent = nodes.filter(F.col("parent").isNotNull() & (F.col("parent") != 0)).select(F.col("id").alias("_child"), F.col("parent").alias("_parent"))
    ids = nodes.select(F.col("id").alias("_id")).distinct()
    edges = cut_lineage(parent.join(ids, F.col("_parent") == F.col("_id"), "left_semi"))
    pairs = frontier = cut_lineage(nodes.select("id").distinct().select("id", F.col("id").alias("ancestor_id"), F.lit(0).alias("distance")))
    d = 0
    while True:
        d += 1
        nxt = (
            frontier.join(edges, F.col("ancestor_id") == F.col("_child"))
            .select("id", F.col("_parent").alias("ancestor_id"), F.lit(d).alias("distance"))
            .distinct()
            .join(pairs, ["id", "ancestor_id"], "left_anti")
        )
        frontier = cut_lineage(nxt)
        if frontier.isEmpty():
            return pairs
        pairs = pairs.unionByName(frontier)
