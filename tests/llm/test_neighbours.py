"""Nearest neighbours found on the graph against all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import neighbours


def _expected(rows, is_query, count):
    """All distances; rows are told apart by their place."""
    out = []
    for i, (q, a, _) in enumerate(rows):
        if is_query(q):
            near = sorted((float(np.sqrt(np.square(np.subtract(a, b, dtype=float)).sum())), v is None, v or 0) for j, (v, b, _) in enumerate(rows) if j != i)
            out += [(q, rank + 1, None if none else v, pytest.approx(d)) for rank, (d, none, v) in enumerate(near[:count])]
    return out


def test_copies_ties_and_odd_vectors(spark):
    values = np.random.default_rng(6).normal(size=(150, 8)).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(values)]
    rows += [(1000 + i, rows[5][1], "a") for i in range(40)] + [(7, rows[7][1], "a"), (None, rows[7][1], "a"), (2000, (-values[9]).tolist(), "a")]
    odd = [(3000, None, "a"), (3010, [], "a"), (3020, [0.0] * 8, "a"), (3030, [float("nan")] * 8, "a"), (3040, [None] * 8, "a"), (3050, [1.0, 2.0], "a")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node string").repartition(5)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0)
    key = lambda r: (r[0], r[1])
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(_expected(rows, lambda q: q is not None and q % 10 == 0, 10), key=key)


def test_fewer_candidates_than_asked(spark):
    rows = [(i, [float(i), 1.0], "") for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label string")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 1)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda q: q == 1, 10)
    assert neighbours.nearest_neighbours(table.where("vec_id = 1"), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(table, F.lit(None).cast("boolean")).count() == 0
    empty = neighbours.nearest_neighbours(table.where("false"), F.lit(True))
    assert empty.count() == 0 and empty.dtypes == got.dtypes


def test_recall_over_many_small_parts(spark):
    """Parts of 100 rows, far groups of a few vectors among them: most neighbours must be found by descent and search."""
    random = np.random.default_rng(8)
    values = np.concatenate([random.normal(size=(3000, 12)), 100 + random.normal(size=(6, 12)), -100 + random.normal(size=(5, 12))])
    rows = [(i, v.tolist(), "") for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(4)
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, part_rows=100).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    far = np.linalg.norm(values[::50, None] - values, axis=2)
    far[np.arange(len(far)), np.arange(0, len(values), 50)] = np.inf
    shares = [len(got[50 * i] & set(np.argsort(f)[:10].tolist())) / 10 for i, f in enumerate(far)]
    assert all(len(found) == 10 for found in got.values()) and np.mean(shares) >= 0.95
