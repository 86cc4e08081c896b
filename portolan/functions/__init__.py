"""Column expressions used by the builders, analyses and checks."""

from portolan.functions.scalar import (
    cast_date,
    cast_double,
    cast_int,
    integer_text,
    is_missing,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_days_to_date,
    title_case,
)

__all__ = [
    "cast_date",
    "cast_double",
    "cast_int",
    "integer_text",
    "is_missing",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "sas_days_to_date",
    "title_case",
]
