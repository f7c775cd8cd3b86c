"""Approximate nearest neighbours by cross-polytope hashing.

Signs and fast Hadamard transforms turn every unit vector by a pseudo-random rotation. The signed
axis nearest to the result is the vector's bucket; each table has a rotation of its own. A query looks
into the buckets of its several nearest axes in every table, and what it finds there is ranked by exact
cosine. Equal vectors are searched for once, whatever their number.

How many buckets a query must look into depends on the vectors: few where they lie in clusters, most
where they are random. So some queries are first compared with all vectors, and the search takes the
probes that would have found nearly all of their neighbours. Where hashing would save nothing, and for
queries that find too little, all buckets of one table are searched, which misses no vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import read_table
from ledgerloom.session import cut_lineage

TABLES = 8
#: Share of the measured neighbours that the probes must find.
RECALL = 0.96
#: Queries that are compared with all vectors to measure it.
MEASURED = 200

#: Vectors, and queries, of a bucket that meet in one task, about. Fuller buckets are dealt over several.
GROUP_VECTORS = 4_000
GROUP_QUERIES = 4_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def padded(size: int) -> int:
    """The power of two to which vectors are filled up."""
    return 1 << max(1, int(size) - 1).bit_length()


def all_buckets(size: int) -> tuple[int, int]:
    """One table with all of its buckets probed."""
    return 1, 2 * padded(size)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each vector the ``probes`` signed axes nearest to it after the table's rotation, nearest first."""
    width = padded(vectors.shape[1])
    pick = np.random.default_rng([table, width])
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(3):
        turned = hadamard(turned * pick.choice([-1.0, 1.0], width))
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([part.flatten().to_numpy().reshape(len(part), -1) for part in parts if len(part)]).astype(np.float64)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch for each length of vector."""
    sizes = pc.list_value_length(batch.column("vector")).to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def measure_reach(asking: DataFrame, rows: DataFrame, sizes: Iterable[int], k: int, tables: int, recall: float) -> dict[int, tuple[int, int]]:
    """Tables, and probes in each, that find the share ``recall`` of true neighbours, for each length of vector.

    ``MEASURED`` queries are compared with all ``rows``. A neighbour needs as many probes as its bucket
    has places in the query's order of axes, in the table where it comes first.
    """
    asked: dict[int, list] = {}
    for row in asking.select("key", "vector").dropDuplicates(["key"]).orderBy(F.xxhash64("key")).limit(MEASURED).collect():
        asked.setdefault(len(row.vector), []).append((row.key, row.vector))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict = {}
        for batch in batches:
            for size, part in by_size(batch):
                if size not in asked:
                    continue
                own, ours = np.array([key for key, _ in asked[size]]), np.array([vector for _, vector in asked[size]], float)
                if size not in places:
                    places[size] = [np.argsort(nearest_axes(ours, table, 2 * padded(size)), axis=1) for table in range(tables)]
                keys, theirs = part.column("key").to_numpy(), matrix(part.column("vector"))
                score = (ours / np.linalg.norm(ours, axis=1, keepdims=True)) @ (theirs / np.linalg.norm(theirs, axis=1, keepdims=True)).T
                score[own[:, None] == keys] = -2
                near = np.argsort(-score, axis=1)[:, :k]
                at = np.arange(len(ours))[:, None]
                needs = np.min([places[size][table][at, nearest_axes(theirs, table, 1)[near, 0]] for table in range(tables)], axis=0) + 1
                columns = [np.repeat(own, near.shape[1]), score[at, near].ravel(), np.full(near.size, size), needs.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "score", "size", "needs"])

    found = rows.select("key", "vector").mapInArrow(run, "query long, score double, size long, needs long").where("score > -2")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    needs: dict[int, list[int]] = {}
    for row in found.withColumn("n", best).where(F.col("n") <= k).collect():
        needs.setdefault(row["size"], []).append(row["needs"])
    reach = {}
    for size in sizes:
        probes = int(np.quantile(needs[size], recall, method="higher")) if size in needs else 2 * padded(size)
        reach[size] = (tables, probes) if tables * probes < 2 * padded(size) else all_buckets(size)
    return reach


def add_buckets(rows: DataFrame, tables: int, reach: dict[int, tuple[int, int]], asks: bool) -> DataFrame:
    """A row per table and bucket, with the vector's length as part of the bucket.

    A vector lies in one bucket of each table, and one that ``asks`` looks into all that ``reach`` names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in by_size(batch):
                vectors = matrix(part.column("vector"))
                used, probed = reach[size]
                for table in range(used):
                    axes = nearest_axes(vectors, table, probed if asks else 1)
                    at = np.repeat(np.arange(len(axes)), axes.shape[1])
                    bucket = (np.int64(size) * tables + table) * (4 * np.int64(size) + 4) + axes.ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), *part.take(pa.array(at)).columns], ["bucket", "key", "vector"])

    return rows.mapInArrow(run, f"bucket long, key long, vector {rows.schema['vector'].dataType.simpleString()}")


def deal_buckets(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``turn`` and ``slice``, so that each query of a full bucket meets each of its vectors in one task.

    The queries of a bucket are dealt over its turns and its vectors over its slices, by their numbers. Only
    full buckets are broadcast, and there are no more buckets than signed axes in all tables.
    """

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        full = rows.groupBy("bucket").count().where(F.col("count") > most)
        return F.broadcast(full.select("bucket", F.ceil(F.col("count") / most).cast("int").alias(name)))

    slices, turns = parts(theirs, GROUP_VECTORS, "slices"), parts(ours, GROUP_QUERIES, "turns")

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(slices, "bucket", "left").join(turns, "bucket", "left")
        rows = rows.withColumn(own, F.pmod(F.xxhash64("key"), F.coalesce(f"{own}s", F.lit(1))).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(f"{other}s", F.lit(1)) - 1))).drop("slices", "turns")

    return deal(ours, "turn", "slice"), deal(theirs, "slice", "turn")


def best_in_bucket(k: int):
    """Rank a bucket's vectors for each of its queries; keep the best ``k`` and all ties with the last."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "key": [], "score": []}
        if len(queries) and len(rows):
            ours, theirs, keys = matrix(queries["vector"]), matrix(rows["vector"]), rows["key"].to_numpy()
            norms = np.sqrt((theirs * theirs).sum(axis=1))
            for query, vector in zip(queries["key"].to_pylist(), ours, strict=True):
                # sums along rows do not depend on which vectors share the bucket
                score = (theirs * vector).sum(axis=1) / (norms * np.sqrt((vector * vector).sum()))
                least = np.partition(score, -k)[-k] if len(score) > k else -2
                best = np.flatnonzero(score >= least)
                best = best[np.lexsort((keys[best], -score[best]))][:k]
                out["query"] += [query] * len(best)
                out["key"] += keys[best].tolist()
                out["score"] += score[best].tolist()
        return pa.table({"query": pa.array(out["query"], pa.int64()), "key": pa.array(out["key"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    tables: int = TABLES,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds, its own id left out.

    Returns ``query_id``, ``rank`` from 1, the found row's id and ``score``, the cosine in double
    precision; ties go to the smaller id. Rows without an id, and vectors that are null, empty, zero or
    hold a null or non-finite component, take no part; repeated rows count once. Vectors of different
    length never meet. Of different vectors with one id the smallest counts. ``recall`` is the share of true
    neighbours to find.
    """
    # single precision stays so until vectors are compared, since every table ships them all
    single = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    value = F.transform(vector_col, lambda x: x.cast("float" if single else "double"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    # the smallest ids of equal vectors are enough to fill k places after a query's own is left out
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.select("id", "vector").withColumn("n", first).where(F.col("n") <= k + 1)
    distinct = cut_lineage(few.groupBy("vector").agg(F.min("id").alias("key"), F.collect_list("id").alias("ids")))
    asking = rows.where("asks").select("id", "vector").join(distinct.select("key", "vector"), "vector")
    asking = cut_lineage(asking.select("id", "key", "vector"))
    sizes = [r.size for r in distinct.select(F.size("vector").alias("size")).distinct().collect()]

    def search(asking: DataFrame, reach: dict[int, tuple[int, int]]) -> DataFrame:
        ours = add_buckets(asking.select("key", "vector").dropDuplicates(["key"]), tables, reach, True)
        ours, theirs = deal_buckets(ours, add_buckets(distinct.select("key", "vector"), tables, reach, False))
        by = ["bucket", "slice", "turn"]
        found = ours.groupBy(*by).cogroup(theirs.groupBy(*by)).applyInArrow(best_in_bucket(k + 1), "query long, key long, score double")
        found = found.dropDuplicates(["query", "key"])
        top = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        found = found.withColumn("n", top).where(F.col("n") <= k + 1).join(distinct.select("key", "ids"), "key")
        pairs = found.join(asking.select(F.col("id").alias("query_id"), F.col("key").alias("query")), "query")
        pairs = pairs.select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

    reach = measure_reach(asking, distinct, sizes, k, tables, recall)
    found = search(asking, reach)
    hashed = [size for size in sizes if reach[size] != all_buckets(size)]
    if not hashed:
        return found
    found = cut_lineage(found)
    filled = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = cut_lineage(asking.where(F.size("vector").isin(hashed)).join(filled, "id", "left_anti"))
    if short.isEmpty():
        return found
    again = search(short, {size: all_buckets(size) for size in sizes})
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)


def load_nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
