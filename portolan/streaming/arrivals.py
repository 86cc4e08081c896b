"""Structured Streaming: stage arrival records as they arrive, and keep running counts.

Arrival records are read as a file stream. Repeats are dropped across the
whole stream: every batch is compared with the records of earlier batches. The
fact table holds them itself; running counts keep them in a table beside the
checkpoint's own files.
There is no lateness cut-off, a restart resumes where the last committed batch
ended, and no record is held in memory between batches. All that a batch
writes goes to folders with its number, so a replayed batch replaces its own
work and nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.relational import broadcast_if_bounded
from portolan.plans.staging import arrival_columns, decode_arrivals, distinct_records
from portolan.sources.files import is_file, numbered_folders, stored
from portolan.specs import ARRIVAL_RAW_TO_STAGED, IMMIGRATION

# Day numbers as delivered, kept in the fact table's files beside the dates: a date does not tell 0 from NULL.
DAY_NUMBERS = {"arrdate": "arrdate_number", "depdate": "depdate_number"}


def arrival_stream(spark: SparkSession, path: str, bytes_per_batch: str | None = None) -> DataFrame:
    """A file stream of raw arrival records at ``path``.

    A batch takes all files that are there, or about ``bytes_per_batch`` of
    them, such as ``"500g"``, to bound the work that a restart repeats.

    ``path`` is a folder (or glob) that deliveries land in, or a single
    Parquet file, in which case its folder is watched for that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if not is_file(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_folders(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Folders of the finished batches of a table, oldest first, up to but not including batch ``before``."""
    return [f"{table_dir}/batch={n}" for n in numbered_folders(spark, table_dir, "batch") if before is None or n < before]


def new_records(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The records of ``batch`` that are not among the ``earlier`` ones, once each.

    Earlier records are first cut to those whose hash occurs in the batch;
    whole records are then compared, so equal hashes alone drop nothing.
    """
    kept = arrival_columns(batch)
    if earlier is None:
        return distinct_records(kept)
    row_hash = F.xxhash64(*kept.columns).alias("row_hash")
    hashes = broadcast_if_bounded(kept.select(row_hash).distinct())
    known = earlier.select("*", row_hash).join(hashes, "row_hash", "left_semi")
    both = kept.withColumn("known", F.lit(False)).unionByName(known.drop("row_hash").withColumn("known", F.lit(True)))
    return both.groupBy(*kept.columns).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")


def drain(spark: SparkSession, source: str, checkpoint: str, take: Callable[[DataFrame, int], None]) -> None:
    """Give the raw records of every waiting batch to ``take``, with the batch's number, and stop.

    ``availableNow`` processes everything present; run it again later to pick
    up new files.
    """
    query = (arrival_stream(spark, source).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(take)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def kept_apart(batch: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """The staged new records of ``batch``, which are added to the table of records beside the checkpoint."""
    records = f"{checkpoint}/records"
    folders = batch_folders(batch.sparkSession, records, before=batch_id)
    earlier = batch.sparkSession.read.schema(arrival_columns(batch).schema).parquet(*folders) if folders else None
    return decode_arrivals(stored(new_records(batch, earlier), f"{records}/batch={batch_id}"))


def run_staging(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Drain the source into the staged fact table at ``sink``; return the table.

    New records are written once: later batches are compared with the fact
    table. A stream that began with a table of records of its own goes on with it.
    """
    apart = bool(batch_folders(spark, f"{checkpoint}/records"))

    def stage(batch: DataFrame, batch_id: int) -> None:
        if apart:
            staged = kept_apart(batch, batch_id, checkpoint)
        else:
            folders = batch_folders(spark, sink, before=batch_id)
            raw = [F.col(DAY_NUMBERS.get(dst, dst)).alias(src) for src, dst in ARRIVAL_RAW_TO_STAGED]
            earlier = batch.sparkSession.read.parquet(*folders).select(*raw) if folders else None
            staged = decode_arrivals(new_records(batch, earlier), also=[F.col(c).alias(n) for c, n in DAY_NUMBERS.items()])
        staged.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    drain(spark, source, checkpoint, stage)
    return spark.read.parquet(*batch_folders(spark, sink)).select(*IMMIGRATION.names)


def run_running_counts(spark: SparkSession, source: str, keys: list[str], sink: str,
                       checkpoint: str) -> DataFrame:
    """Keep ``(*keys, arrivals)`` over the deduplicated stream in the table at ``sink``.

    After every batch the complete, current counts go to a folder of their
    own, and the table is the latest one that was finished. Readers never miss
    it, a stop during a write leaves the one before, and a replayed batch
    writes its folder again.
    """
    def write_counts(batch: DataFrame, batch_id: int) -> None:
        staged = kept_apart(batch, batch_id, checkpoint)
        counts = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrivals"))
        before = batch_folders(spark, sink, before=batch_id)
        if before:
            so_far = staged.sparkSession.read.schema(counts.schema).parquet(before[-1])
            counts = so_far.unionByName(counts).groupBy(*keys).agg(F.sum("arrivals").alias("arrivals"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    drain(spark, source, checkpoint, write_counts)
    return latest_counts(spark, sink)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The running counts of the last batch that was written in full."""
    return spark.read.parquet(batch_folders(spark, sink)[-1])
