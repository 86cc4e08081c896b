"""Scalar column functions.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call Python per row. Casts are guarded
with ``try_cast``: bad text gives NULL whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Day zero of the day numbers in the arrival records.
SAS_EPOCH = "1960-01-01"

# What counts as a number or a date in text; Spark's own casts also take '7f' and '1849'.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_TEXT = r"^\s*\d{4}-\d{2}-\d{2}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, is_double: bool = False) -> Column:
    """True for NULL, and for NaN when the column is floating point."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def sas_days_to_date(c: Column | str, zero_as_null: bool = True) -> Column:
    """Day number since 1960-01-01 to a date.

    Fractions round down, so 20545.9 is 2016-04-01 and -0.5 is 1959-12-31.
    NULL and NaN give NULL, and so does 0 unless ``zero_as_null`` is False.
    """
    c = _col(c)
    days = F.floor(F.nanvl(c, F.lit(None).cast(DoubleType()))).try_cast("int")
    value = F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    if zero_as_null:
        return F.when(c != 0, value)
    return value


def cast_date(c: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date; any other text gives NULL, also a date with text after it."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def cast_double(c: Column | str) -> Column:
    """Decimal text to a double; empty or bad text gives NULL, also a type suffix as in ``'7f'``."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(DoubleType()))


def cast_int(c: Column | str) -> Column:
    """Numeric text to a 32-bit integer, dropping any fraction.

    ``' 12 '`` and ``'12.7'`` both give 12; ``'x'``, empty text, NaN and
    values outside 32 bits give NULL.
    """
    return cast_double(c).try_cast("int")


def integer_text(c: Column | str) -> Column:
    """A numeric code as the text of its integer value: 582.0 gives '582'.

    Values with a fraction, NaN and NULL give NULL, so they match no code.
    """
    c = _col(c)
    whole = F.when(F.nanvl(c, F.lit(None).cast(DoubleType())) == F.floor(c), c)
    return whole.try_cast("bigint").cast("string")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each blank-separated word, lower the rest.

    ``'AB/CD EF'`` gives ``'Ab/cd Ef'``.
    """
    return F.initcap(_col(c))


def parse_yyyymmdd(c: Column | str) -> Column:
    """``YYYYMMDD`` text to a date; NULL for anything that is not a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_mmddyyyy(c: Column | str) -> Column:
    """``MMDDYYYY`` text to a date; NULL for ``D/S``, junk or impossible dates."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))
