"""Python functions applied to columns in Arrow batches.

Built-in expressions (``portolan.functions.scalar``) are the normal path;
this module is for logic that Spark has no expression for. Functions receive
whole ``pandas.Series`` batches through a pandas UDF, never one row at a
time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType


def apply_scalar_udf(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
                     return_type: DataType, out: str | None = None) -> DataFrame:
    """Add ``out`` (default: replace ``col``) as ``fn`` applied to batches of ``col``."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def sas_days_to_date_batch(days: pd.Series) -> pd.Series:
    """Day numbers since 1960-01-01 to dates for a batch; 0, NULL and NaN give NULL.

    The batch counterpart of ``scalar.sas_days_to_date``, used to cross-check it.
    """
    values = days.astype("float64")
    keep = values.notna() & (values != 0) & np.isfinite(values)
    whole = np.floor(values.where(keep, 0.0)).astype("int64")
    dates = pd.Timestamp("1960-01-01") + pd.to_timedelta(whole, unit="D")
    return pd.Series([d.date() if k else None for d, k in zip(dates, keep)], index=days.index,
                     dtype="object")


def sas_days_to_date_udf(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return apply_scalar_udf(df, col, sas_days_to_date_batch, DateType(), out)
