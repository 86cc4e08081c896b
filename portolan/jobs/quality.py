"""Quality-check jobs over the staged tables, and the combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import cast_date, cast_double, cast_int
from portolan.jobs import inputs
from portolan.jobs.staging import STAGED_CTES
from portolan.plans import quality
from portolan.plans.staging import US_COUNTRY
from portolan.session import output_root
from portolan.sources.files import sink_parquet, written
from portolan.specs import DEMOGRAPHICS, IMMIGRATION, PORT_LOCATIONS

# Documented links: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("immigration", "port", "port_locations", "port_code"),
    ("immigration", "port", "airport_code", "iata_code"),
    ("immigration", "addr", "demographics", "state_code"),
    ("temperature", "city", "port_locations", "port_city"),
    ("airport_code", "municipality", "temperature", "city"),
    ("demographics", "city", "temperature", "city"),
]

# Declared keys: (table, column).
PRIMARY_KEYS = [
    ("immigration", "cicid"),
    ("airport_code", "iata_code"),
    ("demographics", "id"),
    ("port_locations", "id"),
]

_W = f"WITH {STAGED_CTES}"
_TABLES = ["immigration", "port_locations", "airport_code", "temperature", "demographics"]

CHECK_TABLES_NOT_EMPTY_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM {t}"
    for t in _TABLES)

CHECK_PRIMARY_KEYS_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'primary_key:{k}' AS check_name,
       CAST(coalesce(sum(CASE WHEN {k} IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN {k} IS NULL OR n > 1 THEN n ELSE 0 END), 0) = 0 AS passed
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}) g""" for t, k in PRIMARY_KEYS)

CHECK_FOREIGN_KEYS_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS table_name, 'foreign_key:{cc}->{p}.{pc}' AS check_name, count(*) AS observed,
       count(*) = 0 AS passed
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in FOREIGN_KEYS)


def _width_sql(table: str, col: str, width: int) -> str:
    return (f"SELECT '{table}' AS table_name, 'width:{col}' AS check_name, "
            f"count(*) FILTER (WHERE length({col}) > {width}) AS observed, "
            f"count(*) FILTER (WHERE length({col}) > {width}) = 0 AS passed FROM {table}")


def _cast_sql(table: str, target: str, raw_col: str, parsed: str, source: str, where: str) -> str:
    bad = f'"{raw_col}" IS NOT NULL AND ({parsed}) IS NULL'
    return (f"SELECT '{table}' AS table_name, 'cast:{target}' AS check_name, "
            f"count(*) FILTER (WHERE {bad}) AS observed, count(*) FILTER (WHERE {bad}) = 0 AS passed "
            f"FROM {source} WHERE {where}")


def _int_sql(c: str) -> str:
    return f'TRY_CAST(trunc(TRY_CAST("{c}" AS DOUBLE)) AS INTEGER)'


_DEMO_INT = [("male_population", "male_population"), ("female_population", "female_population"),
             ("total_population", "total_population"), ("num_veterans", "number_of_veterans"),
             ("foreign_born", "foreign_born"), ("count", "count")]

CHECK_COLUMN_TYPES_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    [_width_sql("immigration", c, w) for c, w in IMMIGRATION.widths().items()]
    + [_width_sql("port_locations", c, w) for c, w in PORT_LOCATIONS.widths().items()]
    + [_width_sql("demographics", c, w) for c, w in DEMOGRAPHICS.widths().items()]
    + [_cast_sql("airport_code", "elevation_ft", "elevation_ft", 'TRY_CAST("elevation_ft" AS DOUBLE)',
                 "airport_codes", "iata_code IS NOT NULL")]
    + [_cast_sql("temperature", t, r, f'TRY_CAST("{r}" AS {ty})', "city_temperatures",
                 "\"Country\" = 'United States'")
       for t, r, ty in [("timestamp", "dt", "DATE"), ("average_temperature", "AverageTemperature", "DOUBLE"),
                        ("average_temperature_uncertainty", "AverageTemperatureUncertainty", "DOUBLE")]]
    + [_cast_sql("demographics", t, r, _int_sql(r), "city_demographics", "true") for t, r in _DEMO_INT]
    + [_cast_sql("demographics", "average_household_size", "average_household_size",
                 'TRY_CAST("average_household_size" AS DOUBLE)', "city_demographics", "true")])

CHECK_ROW_COUNTS_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {r}) AS rows_in, (SELECT count(*) FROM {t}) AS rows_out,
       (SELECT count(*) FROM {r}) - (SELECT count(*) FROM {t}) AS rows_removed"""
    for t, r in [("immigration", "arrival_records"), ("port_locations", "port_codes"),
                 ("airport_code", "airport_codes"), ("temperature", "city_temperatures"),
                 ("demographics", "city_demographics")])

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q.replace(_W, '')})" for q in [
        CHECK_TABLES_NOT_EMPTY_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_COLUMN_TYPES_SQL])
QUALITY_REPORT_SQL = f"{_W}\n{QUALITY_REPORT_SQL}"


def staged_tables(spark: SparkSession, data_dir: str, with_id: bool = False) -> dict[str, DataFrame]:
    """The five stage job outputs, lazily, under their warehouse names.

    Only key checks look at the row ids of ports and cities; others skip the numbering.
    """
    return {
        "immigration": inputs.arrivals(spark, data_dir),
        "port_locations": inputs.ports(spark, data_dir, with_id),
        "airport_code": inputs.airports(spark, data_dir),
        "temperature": inputs.temperature(spark, data_dir),
        "demographics": inputs.demographics(spark, data_dir, with_id),
    }


def _not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.check_not_empty(tables)


def _primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all([quality.check_primary_key(tables[t], t, k) for t, k in PRIMARY_KEYS])


def _foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.union_all([
        quality.check_foreign_key(tables[c], c, cc, tables[p], p, pc) for c, cc, p, pc in FOREIGN_KEYS])


def _column_types(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    airports_raw = inputs.raw(spark, data_dir, "airport_codes").where(F.col("iata_code").isNotNull())
    temps_raw = inputs.raw(spark, data_dir, "city_temperatures").where(F.col("Country") == US_COUNTRY)
    demo_raw = inputs.raw(spark, data_dir, "city_demographics")
    demo_casts = {t: (r, cast_int(r)) for t, r in _DEMO_INT}
    demo_casts["average_household_size"] = ("average_household_size", cast_double("average_household_size"))
    return quality.union_all([
        quality.check_widths(tables["immigration"], "immigration", IMMIGRATION.widths()),
        quality.check_widths(tables["port_locations"], "port_locations", PORT_LOCATIONS.widths()),
        quality.check_widths(tables["demographics"], "demographics", DEMOGRAPHICS.widths()),
        quality.check_casts(airports_raw, "airport_code",
                            {"elevation_ft": ("elevation_ft", cast_double("elevation_ft"))}),
        quality.check_casts(temps_raw, "temperature", {
            "timestamp": ("dt", cast_date("dt")),
            "average_temperature": ("AverageTemperature", cast_double("AverageTemperature")),
            "average_temperature_uncertainty": ("AverageTemperatureUncertainty",
                                                cast_double("AverageTemperatureUncertainty")),
        }),
        quality.check_casts(demo_raw, "demographics", demo_casts),
    ])


def check_tables_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged table, whether it holds any rows."""
    return _not_empty(staged_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each declared key of the staged tables is present and unique."""
    return _primary_keys(staged_tables(spark, data_dir, with_id=True))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose documented foreign key has no parent."""
    return _foreign_keys(staged_tables(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that would not fit their declared type or width in the warehouse."""
    return _column_types(spark, data_dir, staged_tables(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each raw source and its staged table."""
    tables = staged_tables(spark, data_dir)
    sources = {"immigration": "arrival_records", "port_locations": "port_codes",
               "airport_code": "airport_codes", "temperature": "city_temperatures",
               "demographics": "city_demographics"}
    return quality.row_counts({t: (inputs.raw(spark, data_dir, r), tables[t]) for t, r in sources.items()})


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All checks in one report, written as a table and returned.

    Every check reports; none stops the job. The deduplicated arrival fact,
    which five of the checks read, is written once to the shared folder first.
    """
    tables = staged_tables(spark, data_dir, with_id=True)
    tables["immigration"] = written(tables["immigration"], "arrivals")
    report = quality.union_all([
        _not_empty(tables), _primary_keys(tables), _foreign_keys(tables),
        _column_types(spark, data_dir, tables),
    ])
    path = out_dir or f"{output_root(spark, data_dir)}/quality_report"
    sink_parquet(report, path)
    return spark.read.parquet(path)
