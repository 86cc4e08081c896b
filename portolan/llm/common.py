"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType



def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``NAME.parquet`` under ``data_dir``, on any file system Spark can reach."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text in each.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; NULL gives empty bytes."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], Sequence]],
                text: str | None = None) -> DataFrame:
    """Apply a function to the Arrow batches of ``df`` inside its tasks.

    ``make`` runs once per task and returns the function, so that it can set
    up state there. The function gets a batch and returns one sequence or
    Arrow array per column of ``schema``. With ``text``, batches are cut to a
    bounded amount of text in that column.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values if values.type == kind else values.cast(kind)
        return pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in slices(batches, text) if text else batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([column(v, f.type) for v, f in zip(work(batch), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def text_key(docs: DataFrame) -> Column:
    """The id with a hash of the text: tells rows apart that share an id or have none."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def texts_with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` as structs ``row``, each with the columns that ``found`` has for its ``text_key`` (there ``doc_id``), or NULL.

    In a struct, no column of ``docs`` can clash with one of ``found``.
    """
    return docs.select(text_key(docs).alias("doc_id"), F.struct("*").alias("row")).join(found, "doc_id", "left")


def with_text(joined: DataFrame, docs: DataFrame, text: Column, *more: Column) -> DataFrame:
    """The columns of ``docs`` from the structs of ``texts_with``, with another ``text``."""
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns], *more)
