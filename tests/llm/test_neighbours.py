"""Neighbour search against brute force on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgewatch.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_equals_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "CELL", 100)
    monkeypatch.setattr(neighbours, "PART", 40)
    monkeypatch.setattr(neighbours, "QUERIES", 10)
    monkeypatch.setattr(neighbours, "WINDOW", 16)
    pick = np.random.default_rng(4)
    x = pick.normal(size=(600, 12)) * (0.1 if clustered else 1)
    x += pick.normal(size=(8, 12))[pick.integers(0, 8, 600)] if clustered else 0
    x = x.astype(np.float32)
    x[50:60] = x[40]
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(x)]
    bad = [(700, None, "x", 1), (720, [0.0] * 12, "x", 1), (740, [float("nan")] * 12, "x", 1), (760, [None] + [1.0] * 11, None, None),
           (780, [float("inf")] * 12, "x", 1), (800, [1.0] * 3, "x", 1), (None, [9.0] * 12, "x", 1), rows[20]]
    got = neighbours.nearest(spark.createDataFrame(rows + bad, SCHEMA), F.col("vec_id") % 20 == 0, k=7).collect()
    exact = x.astype(float)
    want = {}
    for q in range(0, 600, 20):
        score = (exact * exact[q]).sum(axis=1)
        want[q] = [(i, float(score[i])) for i in np.lexsort((np.arange(600), -score)).tolist() if i != q][:7]
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in got} == {(q, n + 1): v for q, vs in want.items() for n, v in enumerate(vs)}


def test_few_rows_and_empty_table(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x", 1), (1, [-1.0, 0.0], "x", 1)], SCHEMA)
    assert [(r["query_id"], r["id"], r["score"]) for r in neighbours.nearest(few, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, -1.0)]
    assert neighbours.nearest(few.limit(0), F.col("vec_id") % 20 == 0).collect() == []
