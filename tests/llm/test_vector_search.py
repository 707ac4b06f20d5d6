"""Nearest vectors against all distances, on random vectors that the test makes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, id int"


def expected(rows, k):
    ids, vectors = zip(*rows)
    ids, vectors = np.array(ids), np.array(vectors, np.float32).astype(float)
    out = {}
    for i in range(len(ids)):
        if ids[i] % 5 == 0:
            apart = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
            order = [j for j in np.lexsort([ids, apart]) if ids[j] != ids[i]][:k]
            out[int(ids[i])] = [(int(ids[j]), apart[j]) for j in order]
    return out


def searched(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    out = {}
    for r in nearest_vectors(df, F.col("vec_id") % 5 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_all_cells_give_the_exact_neighbours(spark):
    # Many equal vectors, so that ties decide, one repeated row, and vectors that take no part.
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)] + [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(60, 100)]
    odd = [(200, None), (205, [0.0] * 6), (210, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (215, [float("nan")] + [1.0] * 5),
           (220, [float("inf")] * 6), (225, [1.0]), (230, []), (None, [1.0] * 6), rows[3], rows[65]]
    for unit_rows in (250_000, 4):
        got = searched(spark, rows + odd, k=7, recall=1.0, unit_rows=unit_rows)
        want = expected(rows, 7)
        assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}
        assert all(a[1] == pytest.approx(b[1], abs=1e-12) for q in want for a, b in zip(got[q], want[q]))


def test_recall(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 32)))]
    got, want = searched(spark, rows), expected(rows, 10)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert np.mean(hits) / 10 >= 0.9


def test_few_and_no_vectors(spark):
    assert searched(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0])]) == {0: [(1, pytest.approx(2 ** 0.5))]}
    assert searched(spark, [(0, [1.0, 0.0])]) == {}
    assert searched(spark, [(0, None)]) == {} and searched(spark, []) == {}
