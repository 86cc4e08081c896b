"""Typed warehouse tables in the Spark catalog: reset, positional load, counts.

The warehouse tables are Parquet catalog tables generated from the
``TableSpec``s, with ``VARCHAR(n)`` where a width is declared; Spark checks
those widths on insert. A reset drops each table and creates it empty at a
fresh location, so a reset followed by a load always gives the same rows.
Loads append by column position, as the staged files carry their own names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from portolan.specs import WAREHOUSE_TABLES, TableSpec


def qualified(database: str, spec: TableSpec) -> str:
    return f"`{database}`.`{spec.name}`"


def definition(spec: TableSpec) -> str:
    """``name type`` of every column, in table order."""
    return ", ".join(f"{c.name} {f'varchar({c.width})' if c.width else c.dtype.simpleString()}" for c in spec.columns)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the warehouse tables if present."""
    for spec in WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, spec)}")


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse tables, empty, at a new location under ``location``."""
    run = uuid.uuid4().hex[:12]
    for spec in WAREHOUSE_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database, spec)} ({spec.ddl_columns()}) "
            f"USING parquet LOCATION '{location}/{run}/{spec.name}'"
        )


def reset_tables(spark: SparkSession, database: str, location: str) -> None:
    """Drop and recreate all warehouse tables, empty."""
    ensure_database(spark, database, location)
    drop_tables(spark, database)
    create_tables(spark, database, location)


def tables_exist(spark: SparkSession, database: str) -> bool:
    return all(spark.catalog.tableExists(f"{database}.{spec.name}") for spec in WAREHOUSE_TABLES)


def load_table(spark: SparkSession, database: str, spec: TableSpec, staged: DataFrame) -> int:
    """Append ``staged`` to the warehouse table by column position; return rows appended.

    A staged table with a different number of columns is rejected before
    anything is written. A value longer than a declared width fails the
    insert, and a failed insert commits no files, so it adds no rows.
    """
    if len(staged.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name}: staged table has {len(staged.columns)} columns, "
            f"warehouse table has {len(spec.columns)}"
        )
    before = spark.table(qualified(database, spec)).count()
    staged.write.insertInto(qualified(database, spec), overwrite=False)
    after = spark.table(qualified(database, spec)).count()
    return after - before


def table_counts(spark: SparkSession, database: str) -> dict[str, int]:
    return {spec.name: spark.table(qualified(database, spec)).count() for spec in WAREHOUSE_TABLES}
