"""Table specifications: one place for the columns of every staged table.

Each ``TableSpec`` lists the final columns in order with their Spark type,
an optional ``VARCHAR`` width, and the declared key. Builders use it for
their final projection, the warehouse uses it for DDL and positional loads,
and the quality checks use it for width and key checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width}

    def ddl_columns(self) -> str:
        """Column list for ``CREATE TABLE``, with ``VARCHAR(n)`` where a width is set."""
        parts = []
        for c in self.columns:
            sql_type = f"VARCHAR({c.width})" if c.width else c.dtype.simpleString()
            parts.append(f"`{c.name}` {sql_type}")
        return ", ".join(parts)


def _cols(*items: tuple) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(*item) for item in items)


D, S, I, L, DT = DoubleType(), StringType(), IntegerType(), LongType(), DateType()

# Raw arrival columns kept by staging, in table order, with their final names.
ARRIVAL_RAW_TO_STAGED = [
    ("cicid", "cicid"), ("i94yr", "year"), ("i94mon", "month"), ("i94cit", "cit"),
    ("i94res", "res"), ("i94port", "port"), ("arrdate", "arrdate"), ("i94mode", "mode"),
    ("i94addr", "addr"), ("depdate", "depdate"), ("i94bir", "bir"), ("i94visa", "visa"),
    ("count", "count"), ("dtadfile", "dtadfile"), ("entdepa", "entdepa"),
    ("entdepd", "entdepd"), ("matflag", "matflag"), ("biryear", "biryear"),
    ("dtaddto", "dtaddto"), ("gender", "gender"), ("airline", "airline"),
    ("admnum", "admnum"), ("fltno", "fltno"), ("visatype", "visatype"),
]

# Raw arrival columns in file order with their types ("double" or "string").
RAW_ARRIVAL_COLUMNS = [
    ("cicid", "double"), ("i94yr", "double"), ("i94mon", "double"), ("i94cit", "double"),
    ("i94res", "double"), ("i94port", "string"), ("arrdate", "double"), ("i94mode", "double"),
    ("i94addr", "string"), ("depdate", "double"), ("i94bir", "double"), ("i94visa", "double"),
    ("count", "double"), ("dtadfile", "string"), ("visapost", "string"), ("occup", "string"),
    ("entdepa", "string"), ("entdepd", "string"), ("entdepu", "string"), ("matflag", "string"),
    ("biryear", "double"), ("dtaddto", "string"), ("gender", "string"), ("insnum", "string"),
    ("airline", "string"), ("admnum", "double"), ("fltno", "string"), ("visatype", "string"),
]

# Raw arrival columns that are mostly missing and are left out of the fact.
ARRIVAL_SPARSE_COLUMNS = ["visapost", "occup", "entdepu", "insnum"]

IMMIGRATION = TableSpec(
    "immigration",
    _cols(
        ("cicid", D), ("year", D), ("month", D), ("cit", D), ("res", D), ("port", S, 3),
        ("arrdate", DT), ("mode", D), ("addr", S), ("depdate", DT), ("bir", D), ("visa", D),
        ("count", D), ("dtadfile", S), ("entdepa", S, 1), ("entdepd", S, 1), ("matflag", S, 1),
        ("biryear", D), ("dtaddto", S), ("gender", S, 1), ("airline", S), ("admnum", D),
        ("fltno", S), ("visatype", S),
    ),
    key=("cicid",),
)

PORT_LOCATIONS = TableSpec(
    "port_locations",
    _cols(("id", L), ("port_code", S, 3), ("port_city", S), ("port_state", S)),
    key=("id",),
)

AIRPORT_CODE = TableSpec(
    "airport_code",
    _cols(
        ("ident", S), ("type", S), ("name", S), ("elevation_ft", D), ("continent", S),
        ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
        ("iata_code", S), ("local_code", S), ("coordinates", S),
    ),
    key=("iata_code",),
)

TEMPERATURE = TableSpec(
    "temperature",
    _cols(
        ("timestamp", DT), ("average_temperature", D), ("average_temperature_uncertainty", D),
        ("city", S), ("country", S), ("latitude", S), ("longitude", S),
    ),
)

DEMOGRAPHICS = TableSpec(
    "demographics",
    _cols(
        ("id", L), ("city", S), ("state", S), ("male_population", I), ("female_population", I),
        ("total_population", I), ("average_household_size", D), ("num_veterans", I),
        ("foreign_born", I), ("state_code", S, 2), ("race", S), ("count", I),
    ),
    key=("id",),
)

# The five warehouse tables in build and load order.
WAREHOUSE_TABLES = (IMMIGRATION, PORT_LOCATIONS, AIRPORT_CODE, TEMPERATURE, DEMOGRAPHICS)

# Raw source tables, in the order reports list them.
RAW_TABLES = (
    "arrival_records", "port_codes", "airport_codes", "city_temperatures",
    "city_demographics", "label_files",
)

# Columns of the raw text-file tables, all strings, in file order.
RAW_TEXT_COLUMNS = {
    "port_codes": ["_c0", "port_code", "port_city", "port_state"],
    "airport_codes": ["ident", "type", "name", "elevation_ft", "continent", "iso_country",
                      "iso_region", "municipality", "gps_code", "iata_code", "local_code",
                      "coordinates"],
    "city_temperatures": ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City",
                          "Country", "Latitude", "Longitude"],
    "city_demographics": ["city", "state", "median_age", "male_population", "female_population",
                          "total_population", "number_of_veterans", "foreign_born",
                          "average_household_size", "state_code", "race", "count"],
}

# Columns of every raw table with their types, in file order.
RAW_COLUMNS = {
    "arrival_records": RAW_ARRIVAL_COLUMNS,
    **{t: [(c, "string") for c in cols] for t, cols in RAW_TEXT_COLUMNS.items()},
    "label_files": [("file_id", "bigint"), ("file_name", "string"), ("received_at", "timestamp_ntz"),
                    ("content", "string")],
}

# The raw table each warehouse table is built from.
RAW_SOURCE_OF = {
    "immigration": "arrival_records",
    "port_locations": "port_codes",
    "airport_code": "airport_codes",
    "temperature": "city_temperatures",
    "demographics": "city_demographics",
}
