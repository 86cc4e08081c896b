"""Profiling jobs: missing values, summaries, schemas, inferred types, previews."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.jobs import inputs
from portolan.jobs.staging import STAGED_CTES
from portolan.plans import profiling
from portolan.plans.profiling import DATE_PATTERN, DECIMAL_PATTERN, INT_PATTERN
from portolan.specs import (
    ARRIVAL_SPARSE_COLUMNS,
    IMMIGRATION,
    RAW_ARRIVAL_COLUMNS,
    RAW_COLUMNS,
    RAW_TABLES,
    RAW_TEXT_COLUMNS,
)

log = logging.getLogger(__name__)

# Staged arrival columns that are numeric.
ARRIVAL_NUMERIC = ["cicid", "year", "month", "cit", "res", "mode", "bir", "visa", "count",
                   "biryear", "admnum"]

# The four text-file sources whose column types are inferred.
TEXT_SOURCES = ["port_codes", "airport_codes", "city_temperatures", "city_demographics"]

_W = f"WITH {STAGED_CTES}"


def _summary_sql(quartiles: str) -> str:
    parts = []
    for c in ARRIVAL_NUMERIC:
        v = f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'
        q = quartiles.format(v=v)
        parts.append(f"""SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean,
                 stddev_samp({v}) AS stddev, min({v}) AS min, {q}, max({v}) AS max FROM immigration""")
    return f"{_W}\n" + "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY_SQL = _summary_sql(
    "quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q75")

PREVIEW_STAGED_ROWS_SQL = f"""{_W}
SELECT * FROM immigration
ORDER BY {", ".join(f'"{c}" ASC NULLS FIRST' for c in IMMIGRATION.names)}
LIMIT 20
"""



def _missing_sql(c: str, kind: str) -> str:
    return f'"{c}" IS NULL OR isnan("{c}")' if kind == "double" else f'"{c}" IS NULL'


SPARSE_COLUMNS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (count(*) FILTER (WHERE {_missing_sql(c, k)})) / count(*) AS missing_share,
       (count(*) FILTER (WHERE {_missing_sql(c, k)})) / count(*) > 0.6 AS dropped FROM arrival_records"""
    for c, k in RAW_ARRIVAL_COLUMNS)

CLEAN_ARRIVALS_FOR_ANALYSIS_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c, _ in RAW_ARRIVAL_COLUMNS if c not in ARRIVAL_SPARSE_COLUMNS)
    + " FROM arrival_records WHERE "
    + " AND ".join(f"NOT ({_missing_sql(c, k)})" for c, k in RAW_ARRIVAL_COLUMNS
                   if c not in ARRIVAL_SPARSE_COLUMNS))

MISSING_VALUES_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {_missing_sql(c, k)}) AS n_missing, count(*) AS n_rows FROM {t}"""
    for t, cols in RAW_COLUMNS.items() for c, k in cols)

_DUCK_TYPES = ("CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' "
               "WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
               "ELSE lower(column_type) END")

RAW_SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name,
       {_DUCK_TYPES} AS data_type FROM (DESCRIBE {t})"""
    for t in RAW_TABLES)


def _type_sql(table: str, position: int, col: str) -> str:
    v = f'"{col}"'
    is_int = f"regexp_full_match({v}, '{INT_PATTERN[1:-2]}')"
    counts = {
        "int": f"{is_int} AND TRY_CAST({v} AS INTEGER) IS NOT NULL",
        "bigint": f"{is_int} AND TRY_CAST({v} AS BIGINT) IS NOT NULL",
        "double": f"regexp_full_match({v}, '{DECIMAL_PATTERN[1:-2]}') AND TRY_CAST({v} AS DOUBLE) IS NOT NULL",
        "date": f"regexp_full_match({v}, '{DATE_PATTERN[1:-2]}') AND TRY_CAST({v} AS DATE) IS NOT NULL",
    }
    nn = f"count({v})"
    cases = " ".join(f"WHEN count(*) FILTER (WHERE {cond}) = {nn} THEN '{k}'" for k, cond in counts.items())
    return (f"SELECT '{table}' AS table_name, {position} AS position, '{col}' AS column_name, "
            f"CASE WHEN {nn} = 0 THEN 'string' {cases} ELSE 'string' END AS inferred_type FROM {table}")


INFER_CSV_TYPES_SQL = "\nUNION ALL\n".join(
    _type_sql(t, i, c) for t in TEXT_SOURCES for i, c in enumerate(RAW_TEXT_COLUMNS[t]))


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return inputs.raw(spark, data_dir, name)


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) in every column of every raw table."""
    parts = [profiling.missing_values(_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact describe-style summary of the staged arrivals' numeric columns."""
    return profiling.numeric_summary(inputs.arrivals(spark, data_dir), ARRIVAL_NUMERIC)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe-style summary with approximate quartiles, for large inputs."""
    return profiling.numeric_summary_approx(inputs.arrivals(spark, data_dir), ARRIVAL_NUMERIC)


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column of every raw table."""
    rows = []
    for t in RAW_TABLES:
        rows += profiling.schema_report(_raw(spark, data_dir, t), t)
    return profiling.schema_frame(spark, rows)


def preview_staged_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable first page of staged arrivals: by cicid, then every other column."""
    arrivals = inputs.arrivals(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in arrivals.columns]
    return arrivals.orderBy(*order).limit(n)


def sparse_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival columns that are mostly missing and would be dropped."""
    return profiling.sparse_columns(_raw(spark, data_dir, "arrival_records"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A judged type for every column of the four text-file sources."""
    parts = [profiling.infer_text_types(_raw(spark, data_dir, t), t) for t in TEXT_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def clean_arrivals_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrivals without the mostly-missing columns and without incomplete records.

    Row counts before and after each removal are logged; they come from one
    aggregate over the raw table, which counts complete rows as well.
    """
    raw = _raw(spark, data_dir, "arrival_records")
    kept_cols = [c for c in raw.columns if c not in ARRIVAL_SPARSE_COLUMNS]
    narrowed = raw.select(*kept_cols)
    complete = ~reduce(lambda a, b: a | b, [profiling.missing(narrowed, c) for c in kept_cols])
    counts = narrowed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete")).first()
    log.info("dropping columns %s: %d rows before and after", ARRIVAL_SPARSE_COLUMNS, counts["rows"])
    log.info("dropping incomplete rows: %d before, %d after", counts["rows"], counts["complete"])
    return profiling.drop_incomplete(raw, ARRIVAL_SPARSE_COLUMNS)
