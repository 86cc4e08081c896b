"""Table builders: raw inputs to the five staged warehouse tables.

Every builder is a pure ``DataFrame -> DataFrame`` function that returns the
final column names and types of its ``TableSpec``. Reading and writing live
in ``jobs.staging``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import cast_date, cast_double, cast_int, sas_days_to_date, title_case
from portolan.operators.relational import identity_id
from portolan.specs import (
    AIRPORT_CODE,
    ARRIVAL_RAW_TO_STAGED,
    DEMOGRAPHICS,
    IMMIGRATION,
    PORT_LOCATIONS,
    TEMPERATURE,
)

# Country value that marks United States sites in the temperature series.
US_COUNTRY = "United States"

# Demographics: staged column -> raw column.
DEMOGRAPHICS_SOURCE = {
    "city": "city",
    "state": "state",
    "male_population": "male_population",
    "female_population": "female_population",
    "total_population": "total_population",
    "average_household_size": "average_household_size",
    "num_veterans": "number_of_veterans",
    "foreign_born": "foreign_born",
    "state_code": "state_code",
    "race": "race",
    "count": "count",
}
DEMOGRAPHICS_INT_COLUMNS = (
    "male_population", "female_population", "total_population", "num_veterans",
    "foreign_born", "count",
)


def arrival_columns(raw: DataFrame) -> DataFrame:
    """The 24 raw arrival columns the fact keeps, under their raw names."""
    return raw.select(*[src for src, _ in ARRIVAL_RAW_TO_STAGED])


def decode_arrivals(kept: DataFrame, int_year_month: bool = False, also: Sequence[Column] = ()) -> DataFrame:
    """Rename the kept raw columns and decode both day numbers to dates; ``also`` adds columns at the end."""
    exprs = []
    for src, dst in ARRIVAL_RAW_TO_STAGED:
        c = F.col(src)
        if dst in ("arrdate", "depdate"):
            c = sas_days_to_date(c)
        elif int_year_month and dst in ("year", "month"):
            c = c.try_cast("int")
        exprs.append(c.alias(dst))
    return kept.select(*exprs, *also)


def distinct_records(kept: DataFrame) -> DataFrame:
    """``kept`` without whole-row repeats (NULL equals NULL, NaN equals NaN).

    Rows are dealt by their values before they are compared. Few records
    repeat, so looking for repeats before the shuffle as well would hold
    nearly every row a task reads in its memory and save no traffic.
    """
    return kept.repartition(*kept.columns).distinct()


def build_arrivals(raw: DataFrame, int_year_month: bool = False) -> DataFrame:
    """Staged arrival fact from raw arrival records.

    Keeps 24 columns, removes whole-row repeats over their raw values (NULL
    equals NULL, NaN equals NaN), and only then turns the two day numbers
    into dates, so rows that differ only in 0 versus NULL both stay.
    """
    return decode_arrivals(distinct_records(arrival_columns(raw)), int_year_month)


def build_ports(raw: DataFrame, with_id: bool = True) -> DataFrame:
    """Staged port dimension from the derived port list.

    No filter and no deduplication. The city is title-cased; code and state
    pass through with their blanks. ``id`` numbers rows from 0 by code
    (binary text order), ties by the file's row index as an integer. Plans
    that never look at ``id`` pass ``with_id=False``: they get the file's row
    index as ``file_row`` instead, which orders the rows of one code the same
    way, and skip the numbering.
    """
    typed = raw.select(
        F.col("port_code"),
        title_case("port_city").alias("port_city"),
        F.col("port_state"),
        F.col("_c0").try_cast("bigint").alias("_row"),
    )
    if not with_id:
        return typed.select(*PORT_LOCATIONS.names[1:], F.col("_row").alias("file_row"))
    numbered = identity_id(
        typed,
        [F.col("port_code").asc_nulls_first(), F.col("_row").asc_nulls_first()],
    )
    return numbered.select(*PORT_LOCATIONS.names)


def build_airports(raw: DataFrame) -> DataFrame:
    """Staged airports: rows with an IATA code, elevation parsed to a double.

    An empty or ``-`` code is a value and stays; ``NA`` continent is a value.
    No deduplication and no country filter.
    """
    kept = raw.where(F.col("iata_code").isNotNull())
    return kept.select(
        *[cast_double(c).alias(c) if c == "elevation_ft" else F.col(c) for c in AIRPORT_CODE.names]
    )


def build_temperature(raw: DataFrame, country: str = US_COUNTRY) -> DataFrame:
    """Staged temperature series of one country, compared as exact text."""
    return raw.where(F.col("Country") == F.lit(country)).select(
        cast_date("dt").alias("timestamp"),
        cast_double("AverageTemperature").alias("average_temperature"),
        cast_double("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def typed_demographics(raw: DataFrame) -> DataFrame:
    """Demographic rows with the staged names and types, before numbering."""
    exprs = []
    for dst, src in DEMOGRAPHICS_SOURCE.items():
        c = F.col(src)
        if dst in DEMOGRAPHICS_INT_COLUMNS:
            c = cast_int(c)
        elif dst == "average_household_size":
            c = cast_double(c)
        exprs.append(c.alias(dst))
    return raw.select(*exprs)


def build_demographics(raw: DataFrame, dedupe: bool = False, with_id: bool = True) -> DataFrame:
    """Staged demographics with typed figures and a row id.

    Exact repeats stay unless ``dedupe`` is set. ``id`` numbers rows from 0
    in ascending order of all eleven columns, NULLs first; plans that never
    look at it pass ``with_id=False`` and skip the numbering.
    """
    typed = typed_demographics(raw)
    if dedupe:
        typed = typed.distinct()
    if not with_id:
        return typed.select(*DEMOGRAPHICS.names[1:])
    numbered = identity_id(typed, [F.col(c).asc_nulls_first() for c in DEMOGRAPHICS_SOURCE])
    return numbered.select(*DEMOGRAPHICS.names)


BUILDERS = {
    IMMIGRATION.name: ("arrival_records", build_arrivals),
    PORT_LOCATIONS.name: ("port_codes", build_ports),
    AIRPORT_CODE.name: ("airport_codes", build_airports),
    TEMPERATURE.name: ("city_temperatures", build_temperature),
    DEMOGRAPHICS.name: ("city_demographics", build_demographics),
}
