"""Nearest neighbours: recall against brute force, ties, copies and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import neighbours


def test_recall_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None]
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    got: dict = {}
    for r in neighbours.load_nearest_embeddings(spark, folder).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for q in np.flatnonzero(ids % 50 == 0):
        cosine = matrix @ matrix[q]
        cosine[q] = -2
        best = ids[np.argsort(-cosine)[:5]]
        assert len(got[ids[q]]) == 5
        hits += [x in got[ids[q]] for x in best]
        assert all(abs(cosine[np.searchsorted(ids, x)] - s) < 1e-9 for x, s in got[ids[q]].items())
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("kind", ["float", "double"])
def test_copies_ties_and_odd_vectors(spark, kind):
    copies = [(k, [1.0, 2.0, 0.5]) for k in range(1, 200)]
    odd = [(300, None), (301, [0.0] * 3), (302, [1.0, None, 1.0]), (303, [float("nan")] * 3), (304, []), (None, [1.0] * 3), (305, [1.0])]
    rows = [(0, [1.0, 2.0, 0.5]), *copies, copies[5], *odd, (306, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], f"vec_id long, embedding array<{kind}>, score string")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id").isin(0, 3, 150, 300, 305)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(q, x) for q in (0, 3, 150) for x in [y for y in range(7) if y != q][:5]]
    assert all(abs(r.score - 1) < 1e-12 for r in got)
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("rows", "width"), [(6, 64), (4, 64), (2000, 256)])
def test_few_or_wide_vectors_miss_nothing(spark, rows, width):
    matrix = np.random.default_rng(3).normal(size=(rows, width))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") < 20).orderBy("query_id", "rank").collect()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    order = [[x for x in np.argsort(-(matrix @ matrix[q])) if x != q][:5] for q in range(min(rows, 20))]
    assert [(r.query_id, r.vec_id) for r in got] == [(q, x) for q, best in enumerate(order) for x in best]


@pytest.mark.parametrize("width", [384, 768])
def test_clustered_vectors_take_few_probes(spark, monkeypatch, width):
    """Wide vectors in clusters, a third of them in one, so that its buckets are very full."""
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", 100)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 10)
    pick = np.random.default_rng(width)
    centres = pick.normal(size=(150, width))
    own = np.where(np.arange(3000) % 3 == 0, 0, np.arange(3000) % 150)
    vectors = centres[own] + 0.5 * pick.normal(size=(3000, width))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    seen = []
    measure = neighbours.measure_reach
    monkeypatch.setattr(neighbours, "measure_reach", lambda *a: seen.append(measure(*a)) or seen[-1])
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()
    tables, probes = seen[0][width]
    assert tables * probes <= neighbours.padded(width) // 2  # a quarter of one table's buckets
    vectors = vectors.astype(np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(found) == len(got) == 150 * 5
    best = {(q, int(x)) for q in range(0, 3000, 20) for x in [x for x in np.argsort(-(vectors @ vectors[q])) if x != q][:5]}
    assert len(found & best) >= 0.9 * len(best)
