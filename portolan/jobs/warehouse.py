"""Warehouse jobs: load the staged tables into typed catalog tables, end to end."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs.analyses import STATE_ARRIVALS_VS_FOREIGN_BORN_SQL, TOP_PORTS_F1_SQL, TOP_PORTS_SQL
from portolan.jobs.staging import STAGE_ALL_TABLES_SQL, write_staged_tables
from portolan.operators.relational import sql_with_ctes
from portolan.plans import warehouse
from portolan.session import output_root
from portolan.sources.files import is_committed
from portolan.specs import WAREHOUSE_TABLES

LOAD_WAREHOUSE_TABLES_SQL = f"""
SELECT table_name, row_count AS rows_loaded, row_count AS rows_in_table FROM ({STAGE_ALL_TABLES_SQL}) s
"""

BUILD_WAREHOUSE_SQL = f"""
SELECT table_name, row_count, row_count > 0 AS passed FROM ({STAGE_ALL_TABLES_SQL}) s
"""


RESET_WAREHOUSE_TABLES_SQL = f"""
SELECT table_name, row_count AS rows_before, CAST(0 AS BIGINT) AS rows_after,
       CASE table_name {" ".join(f"WHEN '{spec.name}' THEN '{warehouse.definition(spec)}'" for spec in WAREHOUSE_TABLES)} END AS definition
FROM ({STAGE_ALL_TABLES_SQL}) s
"""

_PORT_ORDER = "number_of_tourists DESC, port_of_entry NULLS LAST, city NULLS LAST"

WAREHOUSE_ANALYSES_SQL = f"""
WITH states AS ({STATE_ARRIVALS_VS_FOREIGN_BORN_SQL}), ports AS ({TOP_PORTS_SQL}), students AS ({TOP_PORTS_F1_SQL})
SELECT 'state_arrivals_vs_foreign_born' AS analysis, CAST(row_number() OVER (ORDER BY num_tourists DESC, addr) AS INTEGER) AS position,
       addr AS code, CAST(NULL AS VARCHAR) AS city, num_tourists AS arrivals, avg_foreign_born FROM states
UNION ALL SELECT 'top_ports', row_number() OVER (ORDER BY {_PORT_ORDER}), port_of_entry, city, number_of_tourists, NULL FROM ports
UNION ALL SELECT 'top_ports_f1', row_number() OVER (ORDER BY {_PORT_ORDER}), port_of_entry, city, number_of_tourists, NULL FROM students
"""

# The published analyses in Spark SQL, over the loaded tables. Arrivals are counted once, before any join.
_PUBLISHED_ANALYSES = """
WITH counted AS (
  SELECT port, addr, count(*) AS n, count_if(visatype = 'F1') AS students FROM {immigration} GROUP BY port, addr),
residents AS (
  SELECT state_code, avg(foreign_born) AS mean FROM {demographics}
  GROUP BY state_code HAVING sum(foreign_born) > avg(foreign_born)),
port_groups AS (
  SELECT counted.port, port_city, sum(n) AS n, sum(students) AS students
  FROM counted LEFT JOIN {port_locations} ON port_code = counted.port GROUP BY counted.port, port_city),
answers AS (
  SELECT 'state_arrivals_vs_foreign_born' AS analysis, addr AS code, CAST(NULL AS STRING) AS city, sum(n) AS arrivals, first(mean) AS avg_foreign_born
  FROM counted JOIN residents ON state_code = addr GROUP BY addr
  UNION ALL SELECT 'top_ports', port, port_city, n, NULL FROM port_groups
  UNION ALL SELECT 'top_ports_f1', port, port_city, students, NULL FROM port_groups WHERE students > 0),
placed AS (
  SELECT analysis, row_number() OVER (PARTITION BY analysis ORDER BY arrivals DESC, code NULLS LAST, city NULLS LAST) AS position,
         code, city, arrivals, avg_foreign_born FROM answers)
SELECT * FROM placed WHERE position <= 5 OR analysis = 'state_arrivals_vs_foreign_born'
"""


def database_for(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Catalog database name and storage folder for the inputs in ``data_dir``."""
    root = output_root(spark, data_dir)
    tag = hashlib.sha1(root.encode()).hexdigest()[:10]
    return f"portolan_{tag}", f"{root}/warehouse"


def _staged_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark, data_dir)}/staged"


def _reset(spark: SparkSession, data_dir: str) -> None:
    db, location = database_for(spark, data_dir)
    warehouse.reset_tables(spark, db, location)


def reset_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the five loaded warehouse tables and create them anew, empty; report what was dropped and created.

    The tables are built first, so the report doesn't depend on what ran before.
    """
    build_warehouse(spark, data_dir)
    db, _ = database_for(spark, data_dir)
    before = warehouse.table_counts(spark, db)
    _reset(spark, data_dir)
    after = warehouse.table_counts(spark, db)
    rows = [(spec.name, before[spec.name], after[spec.name], warehouse.definition(spec)) for spec in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, definition string")


def warehouse_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then answer the published analyses from its loaded tables alone."""
    build_warehouse(spark, data_dir)
    db, _ = database_for(spark, data_dir)
    tables = {spec.name: spark.table(warehouse.qualified(db, spec)) for spec in WAREHOUSE_TABLES}
    return sql_with_ctes(spark, _PUBLISHED_ANALYSES, tables)


def _load(spark: SparkSession, data_dir: str) -> dict[str, tuple[int, int]]:
    """Append every staged table to its warehouse table; ``{name: (loaded, in_table)}``.

    The five loads touch different tables, so they run side by side from
    separate threads; the first failure is raised.
    """
    db, _ = database_for(spark, data_dir)
    staged_dir = _staged_dir(spark, data_dir)

    def load(spec):
        staged = spark.read.parquet(f"{staged_dir}/{spec.name}")
        return warehouse.load_table(spark, db, spec, staged)

    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
        futures = {spec.name: pool.submit(load, spec) for spec in WAREHOUSE_TABLES}
        loaded = {name: f.result() for name, f in futures.items()}
    counts = warehouse.table_counts(spark, db)
    return {name: (loaded[name], counts[name]) for name in loaded}


def append_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged tables to the warehouse tables by position; report rows.

    Staged tables are written first if they are missing, and the warehouse
    tables are created if they do not exist yet. Every call appends, so
    calling it twice doubles ``rows_in_table``.
    """
    staged_dir = _staged_dir(spark, data_dir)
    if not all(is_committed(spark, f"{staged_dir}/{s.name}") for s in WAREHOUSE_TABLES):
        write_staged_tables(spark, data_dir, staged_dir)
    db, location = database_for(spark, data_dir)
    if not warehouse.tables_exist(spark, db):
        warehouse.reset_tables(spark, db, location)
    result = _load(spark, data_dir)
    rows = [(name, loaded, total) for name, (loaded, total) in result.items()]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_in_table bigint")


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, reset the warehouse tables, then append the staged tables by position.

    The load runs after the steps it depends on, so its report is the same
    on every run: ``rows_loaded`` equals ``rows_in_table`` for each table.
    """
    write_staged_tables(spark, data_dir, _staged_dir(spark, data_dir))
    _reset(spark, data_dir)
    return append_staged_tables(spark, data_dir)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all tables, recreate and load the warehouse, then check none is empty.

    Steps run in order and an error in any of them stops the job. Since the
    reset comes before the load, a full rerun gives the same tables and rows.
    """
    staged_counts = write_staged_tables(spark, data_dir, _staged_dir(spark, data_dir))
    _reset(spark, data_dir)
    result = _load(spark, data_dir)
    for name, (_, total) in result.items():
        if total != staged_counts[name]:
            raise RuntimeError(f"{name}: loaded {total} rows, staged {staged_counts[name]}")
    rows = [(name, total, total > 0) for name, (_, total) in result.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")
