"""Profiling: missing values, numeric summaries, inferred types and schemas.

Per-column statistics are computed as one wide aggregate per table (one
scan, partial aggregation in every task) and only the resulting single row
is turned into one row per column. Exact quartiles are the exception: they
need ranked values, so they come from a distributed sort (see
``exact_quantiles``) rather than from an aggregate that would hold every
distinct value of a column in one task. Only values near a quartile are
sorted one by one (see ``merge_far_values``).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from portolan.session import checkpoint_dir
from portolan.sources.files import written

log = logging.getLogger(__name__)

# Share of missing values above which a column counts as mostly missing.
SPARSE_THRESHOLD = 0.6

# Share of a column's values on either side of a quantile that are kept apart when it is looked for.
NEAR_QUANTILE = 0.005

# Order in which a text column's values are tried as types.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def _unpivot_row(row_df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with ``{field}__{i}`` columns into one row per name."""
    structs = [
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, name in enumerate(names)
    ]
    return row_df.select(F.inline(F.array(*structs)))


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_missing, n_rows)`` for every column, one scan."""
    aggs = [F.count_if(missing(df, c)).alias(f"n_missing__{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs, *[F.count(F.lit(1)).alias(f"n_rows__{i}") for i in range(len(df.columns))])
    long = _unpivot_row(row, df.columns, ["n_missing", "n_rows"])
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("n_missing").cast("bigint"), F.col("n_rows").cast("bigint"))


def sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """``(column_name, missing_share, dropped)``: dropped when the share exceeds ``threshold``.

    Without rows nothing is known to be missing: the share is NULL and no column is dropped.
    """
    counts = missing_values(df, "t")
    share = F.try_divide("n_missing", "n_rows")
    return counts.select("column_name", share.alias("missing_share"),
                         F.coalesce(share > threshold, F.lit(False)).alias("dropped"))


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """``df`` without its mostly-missing columns (one small aggregate decides)."""
    report = sparse_columns(df, threshold).where("dropped").select("column_name").collect()
    return df.drop(*[r.column_name for r in report])


def schema_report(df: DataFrame, table_name: str) -> list[tuple]:
    """Position, name and Spark SQL type of every column, from the schema alone."""
    return [(table_name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def schema_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def _clean_value(c: str) -> Column:
    return F.nanvl(F.col(c).cast(DoubleType()), F.lit(None).cast(DoubleType()))


def _wide_moments(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    out = []
    for i, c in enumerate(cols):
        v = _clean_value(c)
        out += [
            F.count(v).alias(f"count__{i}"), F.avg(v).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"stddev__{i}"), F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
    return out


SUMMARY_FIELDS = ["count", "mean", "stddev", "min", "q25", "median", "q75", "max"]


def numeric_summary_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Describe-style summary with sketch quartiles, in one pass over ``df``.

    Count, mean, sample deviation, min and max are exact; quartiles come from
    ``percentile_approx`` (rank error at most 1/``accuracy`` of the count).
    NULL and NaN are ignored.
    """
    quart = []
    for i, c in enumerate(cols):
        q = F.percentile_approx(_clean_value(c), [0.25, 0.5, 0.75], accuracy)
        quart.append(q.alias(f"_q__{i}"))
    row = df.agg(*_wide_moments(df, cols), *quart)
    row = row.select("*", *[F.col(f"_q__{i}")[j].alias(f"{name}__{i}")
                           for i in range(len(cols)) for j, name in enumerate(["q25", "median", "q75"])])
    long = _unpivot_row(row, cols, SUMMARY_FIELDS)
    return long.select("column_name", F.col("count").cast("bigint"),
                       *[F.col(f).cast("double") for f in SUMMARY_FIELDS[1:]])


def melt(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for the non-NULL, non-NaN values of ``cols``."""
    structs = [F.struct(F.lit(c).alias("column_name"), _clean_value(c).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def _holds_rank(probs: Sequence[float]) -> Column:
    """Whether ranks ``_offset`` to ``_offset + _n - 1`` of ``_total`` hold one that a quantile in ``probs`` needs."""
    positions = [F.lit(p) * (F.col("_total") - 1) for p in probs]
    needed = F.array(*[F.floor(h) for h in positions], *[F.ceil(h) for h in positions])
    return F.exists(needed, lambda x: (x >= F.col("_offset")) & (x < F.col("_offset") + F.col("_n")))


def _with_offsets(blocks: DataFrame, order: str) -> DataFrame:
    """Add ``_offset``, the rank at which a block of ``_n`` values starts in its column, and the column's ``_total``."""
    by_col = Window.partitionBy("column_name")
    before = by_col.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumns({"_offset": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                               "_total": F.sum("_n").over(by_col)})


def _by_range(value: Column, edges: Sequence[float], results: Sequence) -> Column:
    """The result for the range that ``value`` lies in; range ``i`` ends with ``edges[i]``, the last one has no end."""
    found = F.when(value.isNull(), None)
    for edge, result in zip(edges, results):
        found = found.when(value <= edge, result)
    return found.otherwise(results[-1])


def merge_far_values(df: DataFrame, cols: Sequence[str], probs: Sequence[float], near: float = NEAR_QUANTILE) -> DataFrame:
    """``cols`` of ``df`` with the same quantiles ``probs`` but few distinct values.

    Approximate quantiles cut each column into ranges, narrow ones around the
    wanted quantiles and wide ones between them. The values of each range are
    counted. Where a range holds no wanted rank, all its values become its
    upper end, which leaves every other value its rank. The counts are exact,
    so a poor approximation costs time but never changes a quantile.
    """
    cuts = sorted({min(max(p + side, 0.0), 1.0) for p in probs for side in (-near, near)})
    found = df.agg(*[F.percentile_approx(_clean_value(c), cuts, round(2 / near)) for c in cols]).first()
    edges = {c: sorted(set(values or [])) for c, values in zip(cols, found)}
    ranges = df.select(*[_by_range(_clean_value(c), edges[c], range(len(edges[c]) + 1)).alias(c) for c in cols])
    counts = melt(ranges, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    wanted = {(r.column_name, r.value) for r in _with_offsets(counts, "value").where(_holds_rank(probs)).collect()}
    merged = []
    for c in cols:
        value, ends = _clean_value(c), [*edges[c], math.inf]
        merged.append(_by_range(value, edges[c], [value if (c, i) in wanted else end for i, end in enumerate(ends)]).alias(c))
    return df.select(*merged)


def sorted_weighted_values(long: DataFrame) -> DataFrame:
    """``(column_name, value, _w, _mid, _part)``: distinct values with their counts, sorted.

    Values are counted per (column, value) with partial aggregation, so a
    value repeated a billion times is one weighted row before anything is
    shuffled. The counts are written once to the shared folder before they are
    range-partitioned and sorted, so the sampling pass and the shuffle do not
    compute the input twice, and the sorted rows are checkpointed there too:
    every later step sees the same partitions, and the input is not needed
    again.
    """
    checkpoint_dir(long.sparkSession)
    weighted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w"))
    return (written(weighted, "value-counts").repartitionByRange("column_name", "value")
            .sortWithinPartitions("column_name", "value")
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_mid", 33))
            .checkpoint(eager=True))


def weighted_quantiles(ordered: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles per ``column_name`` from sorted weighted values.

    One small row per (column, partition) holds that block's weight, which
    gives every block its offset in the column's ranking; only the few blocks
    that contain a wanted rank are then walked with a running sum, inside
    their own partition. No task ever holds a whole column.
    """
    blocks = ordered.groupBy("column_name", "_part").agg(F.sum("_w").alias("_n"))
    blocks = _with_offsets(blocks, "_part").where(_holds_rank(probs))
    rows = ordered.join(F.broadcast(blocks.drop("_n")), ["column_name", "_part"])
    in_block = Window.partitionBy("column_name", "_part").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_start", F.col("_offset") + F.coalesce(F.sum("_w").over(in_block), F.lit(0)))

    def covers(rank):
        return (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_w"))

    aggs = [F.first("_total").alias("_total")]
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_total") - 1)
        aggs.append(F.max(F.when(covers(F.floor(h)), F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(F.ceil(h)), F.col("value"))).alias(f"_hi{i}"))
    values = rows.groupBy("column_name").agg(*aggs)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = F.lit(p) * (F.col("_total") - 1)
        frac = h - F.floor(h)
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return values.select("column_name", *out)


def exact_quantiles(long: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per ``column_name``."""
    return weighted_quantiles(sorted_weighted_values(long), probs, names)


def weighted_moments(weighted: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max per column from values with a weight ``_w``.

    The values are read once: those of equal weight are summed up around their
    own mean, and the few rows that gives are combined. That keeps the
    deviation exact to rounding even for large values such as admission numbers.
    """
    alike = weighted.groupBy("column_name", "_w").agg(
        (F.count(F.lit(1)) * F.col("_w")).alias("_n"), F.avg("value").alias("_mean"), F.var_pop("value").alias("_var"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    by_col = Window.partitionBy("column_name")
    mean = F.sum(F.col("_n") * F.col("_mean")).over(by_col) / F.sum("_n").over(by_col)
    apart = F.col("_mean") - F.col("mean")
    squares = F.sum(F.col("_n") * (F.col("_var") + apart * apart))
    return alike.withColumn("mean", mean).groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.first("mean").alias("mean"),
        F.when(F.sum("_n") > 1, F.sqrt(squares / (F.sum("_n") - 1))).alias("stddev"),
        # Adding zero turns a negative zero into a plain one.
        (F.min("min") + F.lit(0.0)).alias("min"), (F.max("max") + F.lit(0.0)).alias("max"))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact describe-style summary of ``cols``; NULL and NaN are ignored.

    The input is computed once: its ``cols`` are written to the shared folder,
    and the moments and the interpolated quartiles are read from there. Tasks
    hold sums, counts and the values near a quartile, not all values of a
    column. A column without values has count 0 and NULL statistics.
    """
    probs = [0.25, 0.5, 0.75]
    numbers = written(df.select(*cols), "numeric-columns")
    moments = weighted_moments(melt(numbers, cols).withColumn("_w", F.lit(1)))
    ordered = sorted_weighted_values(melt(merge_far_values(numbers, cols, probs), cols))
    quart = weighted_quantiles(ordered, probs, ["q25", "median", "q75"])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    joined = F.broadcast(names).join(moments, "column_name", "left").join(quart, "column_name", "left")
    return joined.orderBy("_pos").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(f).cast("double") for f in SUMMARY_FIELDS[1:]])


def infer_text_types(df: DataFrame, table_name: str) -> DataFrame:
    """Judge a type for every text column over its non-NULL values, in one scan.

    'int' if every value is an optional sign and digits within 32 bits, else
    'bigint' within 64 bits, else 'double' for decimal numbers, else 'date'
    for valid ``YYYY-MM-DD`` dates, else 'string'. Blanks around a value
    make it text; an all-NULL column is 'string'.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        v = F.col(f"`{name}`").cast("string")
        is_int = v.rlike(INT_PATTERN)
        aggs += [
            F.count(v).alias(f"nn__{i}"),
            F.count_if(is_int & v.try_cast("int").isNotNull()).alias(f"int__{i}"),
            F.count_if(is_int & v.try_cast("bigint").isNotNull()).alias(f"bigint__{i}"),
            F.count_if(v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull()).alias(f"double__{i}"),
            F.count_if(v.rlike(DATE_PATTERN) & v.try_cast("date").isNotNull()).alias(f"date__{i}"),
        ]
    row = df.agg(*aggs)
    fields = ["nn", "int", "bigint", "double", "date"]
    long = _unpivot_row(row, df.columns, fields).withColumn(
        "position", F.array_position(F.array(*[F.lit(c) for c in df.columns]), F.col("column_name")) - 1)
    nn = F.col("nn")
    kind = (F.when(nn == 0, "string").when(F.col("int") == nn, "int")
            .when(F.col("bigint") == nn, "bigint").when(F.col("double") == nn, "double")
            .when(F.col("date") == nn, "date").otherwise("string"))
    return long.select(F.lit(table_name).alias("table_name"), F.col("position").cast("int"),
                       "column_name", kind.alias("inferred_type"))


def drop_incomplete(df: DataFrame, sparse: Sequence[str]) -> DataFrame:
    """Drop the ``sparse`` columns, then every row with a NULL or a NaN left."""
    return df.drop(*sparse).na.drop(how="any")


def report_counts(df: DataFrame, kept: DataFrame, label: str) -> tuple[int, int]:
    """Log row counts before and after a removal step, from one aggregate each."""
    before = df.count()
    after = kept.count()
    log.info("%s: %d rows before, %d after, %d removed", label, before, after, before - after)
    return before, after


def filled_and_distinct(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, n_rows, n_filled, n_distinct)`` for every column, NULLs not counted as values."""
    figures = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                        F.count(c).alias("n_filled"), F.count_distinct(c).alias("n_distinct")) for c in table.columns]
    return table.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
