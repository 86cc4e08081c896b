"""Lazy staged inputs shared by the jobs.

Each function reads a raw table and applies its builder without writing,
so a report over staged arrivals is one plan from the raw scan to the
answer and Catalyst can prune and push down through the builder.

With the setting ``portolan.staged.dir``, the functions read the tables that
``jobs.staging.write_staged_tables`` wrote to that folder instead. Reports then
share one deduplication of the arrivals. Staging itself always reads raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans import staging
from portolan.sources.raw import read_raw

STAGED_CONF = "portolan.staged.dir"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def _staged(spark: SparkSession, table: str) -> DataFrame | None:
    folder = spark.conf.get(STAGED_CONF, None)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}") if folder else None


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    staged = _staged(spark, table)
    if staged is not None:
        return staged
    source, builder = staging.BUILDERS[table]
    return builder(read_raw(spark, data_dir, source))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "immigration")


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged arrivals with their repeats, for jobs that pick one row per record id anyway."""
    staged = _staged(spark, "immigration")
    if staged is not None:
        return staged
    return staging.decode_arrivals(staging.arrival_columns(read_raw(spark, data_dir, "arrival_records")))


def arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged arrivals whose partitions each hold records of few months, ready to be written by month."""
    staged = _staged(spark, "immigration")
    if staged is not None:
        return staged.repartitionByRange("year", "month", "cicid")
    kept = staging.arrival_columns(read_raw(spark, data_dir, "arrival_records"))
    # Equal records lie in the same range, so the deal by month serves the deduplication too.
    return staging.decode_arrivals(kept.repartitionByRange("i94yr", "i94mon", "cicid").distinct())


def ports(spark: SparkSession, data_dir: str, with_id: bool = True) -> DataFrame:
    if with_id:
        return _table(spark, data_dir, "port_locations")
    staged = _staged(spark, "port_locations")
    if staged is None:
        return staging.build_ports(read_raw(spark, data_dir, "port_codes"), with_id=False)
    # Ids follow the order of the file within a code, as its row numbers do.
    return staged.select("port_code", "port_city", "port_state", F.col("id").alias("file_row"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "airport_code")


def temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "temperature")


def demographics(spark: SparkSession, data_dir: str, with_id: bool = True) -> DataFrame:
    if with_id:
        return _table(spark, data_dir, "demographics")
    staged = _staged(spark, "demographics")
    if staged is None:
        return staging.build_demographics(read_raw(spark, data_dir, "city_demographics"), with_id=False)
    return staged.drop("id")


def label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "label_files")
