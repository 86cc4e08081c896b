"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.common import read_table
from portolan.llm.decontaminate import remove_leaks
from portolan.llm.jobs import tokenizer_definition
from portolan.llm.lines import remove_repeated_lines
from portolan.llm.packing import pack
from portolan.llm.quality import keep_good
from portolan.llm.simhash import keep_one_each
from portolan.sources.files import written


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``n_chars``, where there is one, follows the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs that an earlier place already holds."""
    return _recounted(remove_repeated_lines(docs), docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_each(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of the benchmark."""
    return _recounted(remove_leaks(docs, read_table(spark, data_dir, "benchmark")), docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece of a document."""
    return pack(docs, tokenizer_definition())


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", line_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
