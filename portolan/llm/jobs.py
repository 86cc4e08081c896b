"""One entry point per corpus operator: ``job(spark, data_dir) -> DataFrame`` over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import alignment, decontaminate, hmm, lines, neighbours, packing, quality, repeats, simhash, vectors, warc, whitening
from portolan.llm.common import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file as text, from ``folder`` or else the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_model(folder: str | None = None, name: str = PIECE_MODEL_FILE) -> bytes:
    """A piece model file, from ``folder`` or else the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    return hmm.text_likelihood(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_report(read_table(spark, data_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicate_report(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontaminate.leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_definition())


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_definition(name=BYTE_TOKENIZER_FILE),
                                      tokenizer_model())


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviations as 64-bit numbers; NULL where one is larger."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", white["deviation"].try_cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every row whose id is divisible by 100."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
