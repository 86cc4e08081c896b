"""Access to the raw input tables, as Parquet or as the comma files they are published in."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.files import scan_csv_delimited, sink_csv
from portolan.specs import RAW_COLUMNS

#: ``portolan.source.NAME`` names the file or folder of raw table ``NAME``.
SOURCE_CONF = "portolan.source"
#: Raw tables whose text files are not separated by commas.
SEPARATORS = {"city_demographics": ";"}
#: Headers of published files that differ from the columns of the raw table, in order.
HEADERS = {
    "port_codes": ["", "port_code", "port_city", "port_state"],
    "city_demographics": ["City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
                          "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"],
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name``, by default ``NAME.parquet`` under ``data_dir``.

    The path may be a single file or a folder of part files, on any file
    system Spark can reach. The read is lazy, so filters and column pruning
    reach the scan. The setting ``portolan.source.NAME`` puts another path in
    its place; one that ends in ``.csv`` or ``.csv.gz`` is read as text with a header.
    """
    path = spark.conf.get(f"{SOURCE_CONF}.{name}", None) or f"{data_dir.rstrip('/')}/{name}.parquet"
    if not re.search(r"\.csv(\.gz)?/?$", path):
        return spark.read.parquet(path)
    return read_published(spark, path, name)


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Raw table ``name`` from text files in its published form.

    Values may hold line breaks, so each file is read by a single task.
    """
    table = scan_csv_delimited(spark, path, SEPARATORS.get(name, ","), line_breaks=True, keep_empty=True)
    return table.toDF(*[column_name(c) for c in table.columns])


def write_published(table: DataFrame, name: str, path: str) -> None:
    """Write raw table ``name`` as text files in its published form."""
    columns = [c for c, _ in RAW_COLUMNS[name]]
    sink_csv(table.select(*columns).toDF(*HEADERS.get(name, columns)), path, sep=SEPARATORS.get(name, ","))


def column_name(header: str) -> str:
    """``Male Population`` and ``Foreign-born`` as ``male_population`` and ``foreign_born``.

    Spark ignores the case of column names, so headers of one word stay as they are.
    """
    words = re.split(r"[^0-9A-Za-z_]+", header.strip())
    return "_".join(words).lower() if len(words) > 1 else words[0]
