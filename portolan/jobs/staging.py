"""Staging jobs: build the five staged tables and write them as Parquet.

Each ``stage_*`` job builds its table, replaces any earlier output and
returns the written table read back. ``stage_all_tables`` runs all five and
reports the rows written; ``refresh_arrival_month`` loads one month into a
fact table partitioned by year and month.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portolan.plans import staging
from portolan.session import output_root
from portolan.sources.files import sink_parquet
from portolan.sources.raw import read_raw
from portolan.specs import IMMIGRATION, WAREHOUSE_TABLES


def _sas_date_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) OR {col} = 0 THEN NULL "
            f"ELSE DATE '1960-01-01' + TRY_CAST(floor({col}) AS INTEGER) END")


def _initcap_sql(col: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({col}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def _int_text_sql(col: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({col} AS DOUBLE)) AS INTEGER)"


# Staged arrivals: 24 kept columns, whole-row repeats removed, day numbers decoded.
STAGE_ARRIVALS_SQL = f"""
SELECT cicid, i94yr AS year, i94mon AS month, i94cit AS cit, i94res AS res, i94port AS port,
       {_sas_date_sql('arrdate')} AS arrdate, i94mode AS mode, i94addr AS addr,
       {_sas_date_sql('depdate')} AS depdate, i94bir AS bir, i94visa AS visa, "count",
       dtadfile, entdepa, entdepd, matflag, biryear, dtaddto, gender, airline, admnum, fltno, visatype
FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr,
             depdate, i94bir, i94visa, "count", dtadfile, entdepa, entdepd, matflag, biryear,
             dtaddto, gender, airline, admnum, fltno, visatype
      FROM arrival_records) r
"""

# Staged ports: title-cased city, id by code then file row index.
STAGE_PORT_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY port_code ASC NULLS FIRST,
                                        TRY_CAST(_c0 AS BIGINT) ASC NULLS FIRST) - 1 AS BIGINT) AS id,
       port_code, {_initcap_sql('port_city')} AS port_city, port_state
FROM port_codes
"""

# Staged airports: rows with an IATA code, elevation as a double.
STAGE_AIRPORT_CODES_SQL = """
SELECT ident, type, name, TRY_CAST(elevation_ft AS DOUBLE) AS elevation_ft, continent, iso_country,
       iso_region, municipality, gps_code, iata_code, local_code, coordinates
FROM airport_codes
WHERE iata_code IS NOT NULL
"""

# Staged US temperature series.
STAGE_TEMPERATURE_SQL = """
SELECT TRY_CAST(dt AS DATE) AS "timestamp",
       TRY_CAST("AverageTemperature" AS DOUBLE) AS average_temperature,
       TRY_CAST("AverageTemperatureUncertainty" AS DOUBLE) AS average_temperature_uncertainty,
       "City" AS city, "Country" AS country, "Latitude" AS latitude, "Longitude" AS longitude
FROM city_temperatures
WHERE "Country" = 'United States'
"""

# Staged demographics: typed figures, id in order of all eleven columns.
STAGE_DEMOGRAPHICS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST,
            male_population NULLS FIRST, female_population NULLS FIRST,
            total_population NULLS FIRST, average_household_size NULLS FIRST,
            num_veterans NULLS FIRST, foreign_born NULLS FIRST, state_code NULLS FIRST,
            race NULLS FIRST, "count" NULLS FIRST) - 1 AS BIGINT) AS id, *
FROM (SELECT city, state, {_int_text_sql('male_population')} AS male_population,
             {_int_text_sql('female_population')} AS female_population,
             {_int_text_sql('total_population')} AS total_population,
             TRY_CAST(average_household_size AS DOUBLE) AS average_household_size,
             {_int_text_sql('number_of_veterans')} AS num_veterans,
             {_int_text_sql('foreign_born')} AS foreign_born,
             state_code, race, {_int_text_sql('"count"')} AS "count"
      FROM city_demographics) d
"""

# The staged tables as common table expressions, for queries built on them.
STAGED_CTES = f"""
immigration AS ({STAGE_ARRIVALS_SQL}),
port_locations AS ({STAGE_PORT_LOCATIONS_SQL}),
airport_code AS ({STAGE_AIRPORT_CODES_SQL}),
temperature AS ({STAGE_TEMPERATURE_SQL}),
demographics AS ({STAGE_DEMOGRAPHICS_SQL})
"""

STAGE_ALL_TABLES_SQL = f"""
WITH {STAGED_CTES}
SELECT 'immigration' AS table_name, count(*) AS row_count FROM immigration
UNION ALL SELECT 'port_locations', count(*) FROM port_locations
UNION ALL SELECT 'airport_code', count(*) FROM airport_code
UNION ALL SELECT 'temperature', count(*) FROM temperature
UNION ALL SELECT 'demographics', count(*) FROM demographics
"""

# Parameters of the monthly refresh job.
REFRESH_YEAR = 2016
REFRESH_MONTH = 7

REFRESH_ARRIVAL_MONTH_SQL = f"""
SELECT cicid, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, cit, res, port,
       arrdate, mode, addr, depdate, bir, visa, "count", dtadfile, entdepa, entdepd, matflag,
       biryear, dtaddto, gender, airline, admnum, fltno, visatype
FROM ({STAGE_ARRIVALS_SQL}) s
WHERE year = {REFRESH_YEAR} AND month = {REFRESH_MONTH}
"""


def staged_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{output_root(spark, data_dir)}/staged/{table}"


def _stage(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    source, builder = staging.BUILDERS[table]
    path = staged_dir(spark, data_dir, table)
    sink_parquet(builder(read_raw(spark, data_dir, source)), path)
    return spark.read.parquet(path)


def stage_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged arrival fact from raw arrival records and write it."""
    return _stage(spark, data_dir, "immigration")


def stage_port_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged port dimension from the derived port list and write it."""
    return _stage(spark, data_dir, "port_locations")


def stage_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged airport table and write it."""
    return _stage(spark, data_dir, "airport_code")


def stage_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged US temperature table and write it."""
    return _stage(spark, data_dir, "temperature")


def stage_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged demographics table with typed figures and ids and write it."""
    return _stage(spark, data_dir, "demographics")


def _write_one(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> int:
    source, builder = staging.BUILDERS[name]
    df = builder(read_raw(spark, data_dir, source))
    obs = Observation(f"rows_{name}")
    sink_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
    return int(obs.get["rows"])


def write_staged_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Build and write all five staged tables under ``out_dir``.

    The five writes are independent, so they are submitted together from
    separate threads and the scheduler runs their tasks side by side: the
    small dimensions do not wait behind the large fact. Each table's row
    count is observed during its write rather than by a second pass. Every
    table is overwritten, so a rerun or a run after one that stopped part way
    leaves the same five tables; the first failure is raised.
    """
    names = [spec.name for spec in WAREHOUSE_TABLES]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(_write_one, spark, data_dir, out_dir, name) for name in names}
        return {name: futures[name].result() for name in names}


def stage_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all five staged tables; one row per table with its row count."""
    out_dir = f"{output_root(spark, data_dir)}/staged"
    counts = write_staged_tables(spark, data_dir, out_dir)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_arrival_month(spark: SparkSession, data_dir: str, year: int = REFRESH_YEAR,
                          month: int = REFRESH_MONTH, table_dir: str | None = None) -> DataFrame:
    """Load one monthly delivery into the staged fact, partitioned by year and month.

    Only the folder of that year and month is replaced, so other months stay
    as they were, a rerun, or a run after an interrupted one, leaves the same
    partition, and a delivery without rows empties the month. The filter on the raw
    columns reaches the Parquet scan, and repeats are removed within the month,
    which is exact because year and month are among the compared columns.
    """
    raw = read_raw(spark, data_dir, "arrival_records")
    delivery = raw.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    staged = staging.build_arrivals(delivery, int_year_month=True)
    path = table_dir or f"{output_root(spark, data_dir)}/monthly/immigration"
    sink_parquet(staged.drop("year", "month"), f"{path}/year={year}/month={month}")
    loaded = spark.read.parquet(path).where((F.col("year") == year) & (F.col("month") == month))
    return loaded.select(
        *[F.col(c).cast("int").alias(c) if c in ("year", "month") else F.col(c)
          for c in IMMIGRATION.names]
    )
