"""Exact near-duplicate vectors from int8 tile products with error bounds.

Vectors of one label (and one length) are dealt into blocks, and every pair of
blocks is one tile. In a tile, all products of the int8 vectors come from one
matrix multiplication. Each vector knows how far its int8 form is from the
true one, which bounds the error of every product. Only pairs that could reach
the threshold within that bound are computed again in double precision.

A tile returns one row per linked vector (its number of links, and the
smallest vector of its group in the tile), never the pairs, so a large group
of near copies does not grow the output with its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import type_of
from portolan.operators.graph import connected_components
from portolan.sources.files import written

THRESHOLD = 0.98
#: Vectors in a block; a tile holds two blocks.
BLOCK_ROWS = 4096
_CHUNK = 512
_RECHECK = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 form, scale and distance from the true vector, for unit-length rows."""
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows; float32 sums of up to 1,000 such products are exact."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1000):
        total += a[:, at:at + 1000].astype(np.float32) @ b[:, at:at + 1000].astype(np.float32).T
    return total


def linked_pairs(unit: np.ndarray, rows: np.ndarray, cols: np.ndarray, threshold: float = THRESHOLD):
    """Yield index arrays ``(i, j)``, ``i`` from ``rows`` and ``j`` from ``cols``, whose cosine reaches ``threshold``.

    With ``u = u' + e`` and ``v = v' + f``, the product ``u.v`` is at most
    ``u'.v' + |e| + |f| + |e||f|`` for unit vectors.
    """
    small, scale, error = quantise(unit)
    for at in range(0, len(rows), _CHUNK):
        r = rows[at:at + _CHUNK]
        bound = integer_products(small[r], small[cols]) * scale[r][:, None] * scale[cols]
        bound += error[r][:, None] + error[cols] + error[r][:, None] * error[cols] + 1e-9
        i, j = np.nonzero(bound >= threshold)
        for k in range(0, len(i), _RECHECK):
            a, b = r[i[k:k + _RECHECK]], cols[j[k:k + _RECHECK]]
            true = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            yield a[true], b[true]


def smallest_reachable(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower ``label`` (indices into itself) until both ends of every link carry the same one."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _tile(threshold: float, id_type: pa.DataType):
    schema = pa.schema([("vec_id", id_type), ("n_links", pa.int64()), ("smallest", id_type)])

    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        first, second, size = (x.as_py() for x in key[-3:])
        ids, block = table["vec_id"].combine_chunks(), table["block"].to_numpy()
        x = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, size).astype(np.float64)
        x /= np.abs(x).max(axis=1)[:, None]
        x /= np.linalg.norm(x, axis=1)[:, None]
        number = pc.rank(ids, tiebreaker="dense").to_numpy()
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        rows, cols = np.flatnonzero(block == first), np.flatnonzero(block == second)
        for a, b in linked_pairs(x, rows, cols, threshold):
            other = number[a] < number[b] if first == second else number[a] != number[b]
            a, b = a[other], b[other]
            links += np.bincount(a, minlength=len(x)) + np.bincount(b, minlength=len(x))
            label = smallest_reachable(label, a, b)
        some = np.flatnonzero(links)
        return pa.Table.from_arrays([ids.take(some), pa.array(links[some]), ids.take(label[some])], schema=schema)
    return work


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between the vectors of each label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row
    per ``vec_id``: ``n_links``, the smallest id reachable over links as
    ``component_id``, and ``kept``, true for the vector that stands for its
    group. Vectors with a NULL label, of different lengths, that are NULL,
    empty or all zero, or that hold a NULL or non-finite component link with
    nothing. Rows that repeat an id never link with each other and count as
    separate vectors under that id.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.exists(value, lambda x: x != 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = vectors.where(sound).select("vec_id", value.alias("vector"), "label", F.size("embedding").alias("size"))
    groups = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    dealt = usable.join(groups, ["label", "size"]).withColumn("block", block)
    tiles = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")).select(
        "vec_id", "vector", "block", "label", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"), "size")
    kind = type_of(vectors, "vec_id")
    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    found = written(
        tiles.groupBy("label", "first", "second", "size")
        .applyInArrow(_tile(threshold, id_type), f"vec_id {kind}, n_links bigint, smallest {kind}"), "vector-links")
    nodes = vectors.select(F.col("vec_id").alias("node")).distinct()
    owners = connected_components(nodes, found.select(F.col("vec_id").alias("src"), F.col("smallest").alias("dst")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (owners.withColumnRenamed("node", "vec_id").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.col("component").alias("component_id"), (F.col("component") == F.col("vec_id")).alias("kept")))
