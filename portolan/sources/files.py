"""File sources and sinks: Parquet, CSV and text.

Readers are lazy. Sinks overwrite their target so that a rerun, or a run
after one that stopped part way, leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.session import checkpoint_dir


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file matching ``path`` (a file, folder or glob)."""
    return spark.read.parquet(path)


# Quotes inside a quoted value are doubled, as spreadsheets and most tools write them.
_QUOTES = {"quote": '"', "escape": '"'}
# What a quoted empty field is read as, to tell it from a missing one.
_EMPTY = "\x00empty"


def scan_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read a comma file with a header; every column is a string.

    Values keep surrounding blanks, and an empty first header is named ``_c0``.
    ``line_breaks`` allows line breaks inside quoted values; each file is then
    read by a single task.
    """
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=line_breaks, **_QUOTES)


def scan_csv_delimited(spark: SparkSession, path: str, sep: str, line_breaks: bool = False,
                       keep_empty: bool = False) -> DataFrame:
    """Read a file with a header and separator ``sep``; every column is a string.

    An empty field is NULL. So is a quoted empty field, unless ``keep_empty``
    makes it empty text.
    """
    table = spark.read.csv(path, header=True, sep=sep, inferSchema=False, multiLine=line_breaks,
                           **_QUOTES, **({"emptyValue": _EMPTY} if keep_empty else {}))
    if not keep_empty:
        return table
    names = [f"_c{i}" if c == _EMPTY else c for i, c in enumerate(table.columns)]
    return table.toDF(*names).select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in names])


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Read a file with a header and let Spark infer column types.

    Inference reads the data an extra time; ``plans.profiling.infer_text_types``
    gives the same judgement as a report over text already loaded.
    """
    return spark.read.csv(path, header=True, sep=sep, inferSchema=True, multiLine=line_breaks, **_QUOTES)


def scan_text_lines(spark: SparkSession, path: str, start: int = 0,
                    stop: int | None = None) -> DataFrame:
    """Numbered lines of every text file matching ``path``.

    Each file is read whole, so line numbers are exact and files are spread
    over tasks. Returns ``(file_name, line_no, text)`` for zero-based line
    numbers in ``[start, stop)``.
    """
    from portolan.plans.codebook import number_lines

    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("content")
    )
    return number_lines(files, "content", ["file_name"], start, stop)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back, also when it has no rows."""
    schema = df.schema
    sink_parquet(df, path)
    return df.sparkSession.read.schema(schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage, as a checkpoint does, in a smaller and columnar form:
    a lost executor costs a reread, not a recomputation.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_csv(df: DataFrame, path: str, index_column: str | None = None,
             partition_by: list[str] | None = None, sep: str = ",") -> None:
    """Write ``df`` as text files with a header, keeping blanks in values.

    ``index_column``, when given, is written first under the header ``_c0``,
    the name a reader gives the unnamed row index of such a file.
    ``partition_by`` writes one folder of files per value. NULL becomes an
    empty field, empty text a quoted one.
    """
    out = df
    if index_column:
        rest = [c for c in df.columns if c != index_column]
        out = df.select(F.col(index_column).alias("_c0"), *rest)
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .options(**_QUOTES)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing plain file (not a folder or a glob)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a completed write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def numbered_folders(spark: SparkSession, table_dir: str, prefix: str,
                     committed: bool = True) -> list[int]:
    """Sorted numbers N of the ``prefix=N`` folders directly under ``table_dir``.

    With ``committed``, only folders whose write completed count. This lists
    folder names only; no data is read.
    """
    fs, hpath = _hadoop_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            suffix = name.split("=", 1)[1]
            if suffix.lstrip("-").isdigit() and (
                    not committed or is_committed(spark, f"{table_dir.rstrip('/')}/{name}")):
                found.append(int(suffix))
    return sorted(found)
