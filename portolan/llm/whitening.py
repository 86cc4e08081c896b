"""Whitening of vectors by their leading principal components.

The covariance matrix is never formed. Jacobi-Davidson on the driver asks for
its products with a few columns; Spark computes each product from the centred
vectors in one pass, and only sums of the size of those columns move. Entries
become whole numbers first, so sums and deviations are exact and centring
loses no digits, however large the common offset is.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import map_batches, type_of
from portolan.llm.eigen import leading_eigenpairs
from portolan.sources.files import written

COMPONENTS = 8
#: An entry ``c`` becomes ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000


def _sound(value: Column) -> Column:
    return value.isNotNull() & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def whole_entries(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``(vec_id, x)`` with the entries of each sound vector as whole numbers.

    Vectors that are NULL or hold NULL or non-finite entries are left out, and
    so are those of another length than most (of the longer one in a tie).
    """
    value = F.col("embedding").cast("array<double>")
    whole = written(vectors.where(_sound(value)).select("vec_id", F.transform(
        value, lambda c: F.floor(c * scale) + F.lit(offset)).cast("array<bigint>").alias("x")), "whole-vectors")
    sizes = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("x") == (sizes["size"] if sizes else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _summed(whole: DataFrame, columns: int, rows_of) -> np.ndarray:
    """Sum over all vectors of the matrix that ``rows_of`` makes from a batch of them."""
    def make():
        total = [lambda m: range(len(m)), *(lambda m, j=j: m[:, j] for j in range(columns))]
        return lambda batch: [list(f(m)) for m in [rows_of(_matrix(batch["x"]))] for f in total]

    names = [f"c{j}" for j in range(columns)]
    parts = map_batches(whole.select("x"), "line int, " + ", ".join(f"{n} double" for n in names), make)
    found = parts.groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).orderBy("line").collect()  # one row per dimension
    return np.array([row[1:] for row in found], float).reshape(-1, columns)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Project vectors on their leading components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. All vectors that
    ``whole_entries`` keeps are fitted and projected. Returns one row per
    vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (exact sum over dimensions
    of ``(n*x - S)**2``, with ``S`` the sums over all vectors), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest absolute entry of the covariance of
    ``whitened`` minus the identity). A component without variance has a NULL
    ``whitened`` value and does not count for ``identity_error``; where nothing
    varies, ``explained`` and ``identity_error`` are NULL too. Rows that share
    an id, or have none, are projected one by one.
    """
    whole = whole_entries(vectors, scale, offset)
    entry = whole.select(F.posexplode("x").alias("dimension", "x"))
    sums = entry.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("dimension").collect()
    n, size = (sums[0]["n"], len(sums)) if sums else (0, 0)
    total = np.array([int(row["s"]) for row in sums], np.int64)
    centred = lambda x: (n * x - total) / max(n, 1)

    def product(columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``columns``."""
        return _summed(whole, columns.shape[1], lambda x: (y := centred(x)).T @ (y @ columns)) / n

    values, axes = leading_eigenpairs(product, size, components) if size else (np.zeros(0), np.zeros((0, 0)))
    variance = float(_summed(whole, 1, lambda x: np.square(centred(x)).sum().reshape(1, 1)).sum()) / n if n else 0.0
    varies = values > size * np.finfo(float).eps * max(variance, 0)
    onto = axes[:, varies] / np.sqrt(values[varies])
    error = None
    if varies.any():
        own = _summed(whole, onto.shape[1], lambda x: (w := centred(x) @ onto).T @ w) / n
        error = float(np.abs(own - np.eye(len(own))).max())
    explained = [float(v) / variance if variance else None for v in values]

    def make():
        def work(batch: pa.RecordBatch) -> list:
            exact = n * _matrix(batch["x"]) - total
            most = int(np.abs(exact).max(initial=0))
            wide = exact if most * most * size < 2**63 else exact.astype(object)
            deviation = pa.array([Decimal(int(d)) for d in np.square(wide).sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(exact)), len(values)))
            white = np.full((len(exact), len(values)), np.nan)
            white[:, varies] = exact / n @ onto
            repeated = lambda column: pa.array(list(column) * len(exact))
            return [batch["vec_id"].take(each), repeated(range(1, len(values) + 1)), pa.array(np.full(len(each), n)), deviation.take(each),
                    pa.array(white.ravel(), from_pandas=True), pa.array(explained * len(exact), pa.float64()), pa.array([error] * len(each), pa.float64())]
        return work

    return map_batches(whole, f"vec_id {type_of(vectors, 'vec_id')}, component int, n bigint, deviation decimal(38,0), "
                              "whitened double, explained double, identity_error double", make)
