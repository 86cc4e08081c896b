"""Relational operators that Spark has no single call for.

A size-checked broadcast, reducing a lookup table to one row per key, and
gap-free row numbering that does not funnel all rows through one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.session import checkpoint_dir

# Largest lookup side, in rows and in measured bytes of its values, that is
# hinted as a broadcast. Anything larger is joined by shuffle, and adaptive
# execution may still broadcast it if its size at run time turns out small.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes of one value of a fixed-width type.
_FIXED_WIDTH = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4, "date": 4,
    "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def sql_with_ctes(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` (CTEs, aliases and ordinals allowed) over DataFrames.

    ``{name}`` in the text stands for the DataFrame of that name in ``tables``.
    Views of the session stay as they are.
    """
    return spark.sql(sql, **tables)


def value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text and binary by length, other values by width.

    Nested values are measured by the length of their JSON text. Each row
    also counts 8 bytes of overhead.
    """
    total = F.lit(8)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if kind in ("string", "binary") or kind.startswith(("char", "varchar", "string collate")):
            total = total + F.coalesce(F.octet_length(c), F.lit(0))
        elif kind in _FIXED_WIDTH:
            total = total + F.lit(_FIXED_WIDTH[kind])
        elif kind.startswith("decimal"):
            total = total + F.lit(16)
        else:
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return total.cast("bigint")


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` as a broadcast side only when its measured size is within bounds.

    One aggregate counts the rows and the bytes of their values, combined
    inside each task, so the check reads the side once and moves one row per
    task. A side with more than ``max_rows`` rows or ``max_bytes`` bytes is
    returned unchanged and joins by shuffle.
    """
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(value_bytes(df)).alias("bytes")).first()
    fits = size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if fits else df


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Column | str,
                    values: Sequence[str] | None = None) -> DataFrame:
    """Reduce ``df`` to the row with the smallest ``order`` for every key.

    Used to make a lookup side unique before a left join, so the join never
    multiplies the left rows. An aggregate, not a window: copies of a hot key
    are reduced inside each task before the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    packed = F.min_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def lookup_join(left: DataFrame, right: DataFrame, left_key: str | Sequence[str],
                right_key: str | Sequence[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to a lookup ``right`` that holds at most one row per key.

    The lookup key columns are dropped from the result. ``right`` is
    broadcast when its size is within ``max_broadcast_rows``.
    """
    lk = [left_key] if isinstance(left_key, str) else list(left_key)
    rk = [right_key] if isinstance(right_key, str) else list(right_key)
    renamed = {k: f"_lk_{i}" for i, k in enumerate(rk)}
    r = right.withColumnsRenamed(renamed)
    r = broadcast_if_bounded(r, max_broadcast_rows)
    cond = [left[a] == r[renamed[b]] for a, b in zip(lk, rk)]
    return left.join(r, cond, how).drop(*renamed.values())


def identity_id(df: DataFrame, order: Sequence[Column], name: str = "id",
                start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without gaps.

    Rows are range-partitioned and sorted by ``order``, then numbered inside
    each partition; a small table of per-partition counts (one row per
    partition) gives each partition its offset. No step gathers the rows in
    one task. The sorted rows are checkpointed so the counts and the numbering
    see the same partitions. Equal rows get consecutive numbers. Rows that tie
    on ``order`` are ordered by a hash of the whole row, so ties are numbered
    the same way on every run, and many distinct rows sharing one order key
    are spread over several range partitions instead of landing in one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    sorted_rows = df.orderBy(*order, tie).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + F.lit(start)).alias("_offset"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return numbered.select(
        (F.col("_offset") + local).cast("bigint").alias(name), *[F.col(c) for c in df.columns]
    )


def surrogate_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique 64-bit id per row, with gaps; values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())
