"""Data-quality checks over staged tables.

Every check returns rows of ``(table_name, check_name, observed, passed)``
and never stops the job; callers decide what a failure means. Checks that
look at the large fact first reduce it to one row per key value (with
partial aggregation), so a key check or an orphan count never joins or
sorts whole fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.relational import broadcast_if_bounded
from portolan.plans.reports import settle

CHECK_SCHEMA = "table_name string, check_name string, observed bigint, passed boolean"


def _check(df_one_row: DataFrame, table: str, name: str, observed: Column,
           passed: Column | None = None) -> DataFrame:
    obs = observed.cast("bigint")
    return df_one_row.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), obs.alias("observed"),
        (passed if passed is not None else obs == 0).alias("passed"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, its row count and whether it is above 0."""
    parts = []
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("n"))
        parts.append(_check(row, name, "not_empty", F.col("n"), F.col("n") > 0))
    return union_all(parts)


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL plus rows whose key value occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    row = per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("bad"))
    return _check(row, table, f"primary_key:{key}", F.col("bad"))


def check_foreign_key(child: DataFrame, child_table: str, child_col: str, parent: DataFrame,
                      parent_table: str, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key equal to no parent value (exact text)."""
    per_key = (child.where(F.col(child_col).isNotNull())
               .groupBy(F.col(child_col).alias("_key")).agg(F.count(F.lit(1)).alias("n")))
    parents = broadcast_if_bounded(parent.select(F.col(parent_col).alias("_key")).distinct())
    orphans = per_key.join(parents, "_key", "left_anti")
    row = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("bad"))
    name = f"foreign_key:{child_col}->{parent_table}.{parent_col}"
    return _check(row, child_table, name, F.col("bad"))


def check_widths(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """Per column with a declared width, non-NULL values longer than it, in one scan."""
    row = settle(df.agg(*[F.count_if(F.length(c) > w).alias(f"w_{i}") for i, (c, w) in enumerate(widths.items())]))
    return union_all([_check(row, table, f"width:{c}", F.col(f"w_{i}"))
                      for i, c in enumerate(widths)])


def check_casts(raw: DataFrame, table: str, casts: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Per target column, non-NULL raw values that the stage job's parse turns into NULL.

    ``casts`` maps a target column to ``(raw column, parsed expression)``.
    """
    row = settle(raw.agg(*[
        F.count_if(F.col(src).isNotNull() & parsed.isNull()).alias(f"c_{i}")
        for i, (src, parsed) in enumerate(casts.values())
    ]))
    return union_all([_check(row, table, f"cast:{target}", F.col(f"c_{i}"))
                      for i, target in enumerate(casts)])


def row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: rows of its raw source, rows of its staged output and the difference."""
    parts = []
    for name, (raw, staged) in pairs.items():
        parts.append(raw.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_in"),
                             F.lit(None).cast("bigint").alias("rows_out")))
        parts.append(staged.agg(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("rows_in"),
                                F.count(F.lit(1)).alias("rows_out")))
    both = union_all(parts).groupBy("table_name").agg(
        F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"))
    return both.select("table_name", F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
                       (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_removed"))
