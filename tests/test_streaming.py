import os

from pyspark.sql import functions as F

from portolan.plans.staging import build_arrivals
from portolan.streaming import arrivals as stream
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_restart_picks_up_new_files_without_repeats(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet"))
    source = str(tmp_path / "deliveries")
    first = raw.where(F.col("i94mon") <= 6)
    # The second delivery repeats some rows of the first one.
    second = raw.where((F.col("i94mon") > 6) | (F.col("i94mon") == 1))
    first.coalesce(1).write.parquet(f"{source}/d1")
    sink, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    got = stream.run_staging(spark, f"{source}/*", sink, checkpoint)
    assert _rows(got) == _rows(build_arrivals(first))

    second.coalesce(1).write.parquet(f"{source}/d2")
    got = stream.run_staging(spark, f"{source}/*", sink, checkpoint)
    assert _rows(got) == _rows(build_arrivals(first.unionByName(second)))

    again = stream.run_staging(spark, f"{source}/*", sink, checkpoint)
    assert again.count() == got.count()


def test_running_counts_after_restart(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet"))
    source = str(tmp_path / "deliveries")
    raw.where(F.col("i94mon") <= 6).coalesce(1).write.parquet(f"{source}/d1")
    sink, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    stream.run_running_counts(spark, f"{source}/*", ["addr", "visa"], sink, checkpoint)
    raw.coalesce(1).write.parquet(f"{source}/d2")
    got = stream.run_running_counts(spark, f"{source}/*", ["addr", "visa"], sink, checkpoint)
    expected = build_arrivals(raw).groupBy("addr", "visa").agg(F.count(F.lit(1)).alias("arrivals"))
    assert _rows(got) == _rows(expected)


def test_many_files_drain_in_one_batch_and_an_unfinished_write_is_not_read(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet")).limit(300)
    source, sink = str(tmp_path / "deliveries"), tmp_path / "counts"
    raw.repartition(6).write.parquet(source)
    got = _rows(stream.run_running_counts(spark, source, ["addr"], str(sink), str(tmp_path / "checkpoint")))
    assert [p.name for p in sink.glob("batch=*")] == ["batch=0"]
    # A batch that stopped before it was finished: a folder without its completion marker.
    (sink / "batch=1").mkdir()
    assert _rows(stream.latest_counts(spark, str(sink))) == got


def test_a_replayed_batch_counts_once_and_state_stays_out_of_memory(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet")).limit(400)
    source, sink, checkpoint = str(tmp_path / "deliveries"), str(tmp_path / "counts"), tmp_path / "checkpoint"
    raw.limit(200).coalesce(1).write.parquet(f"{source}/d1")
    stream.run_running_counts(spark, f"{source}/*", ["port"], sink, str(checkpoint))
    raw.coalesce(1).write.parquet(f"{source}/d2")
    got = _rows(stream.run_running_counts(spark, f"{source}/*", ["port"], sink, str(checkpoint)))
    # As after a stop between the write of the second batch and its commit.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert _rows(stream.run_running_counts(spark, f"{source}/*", ["port"], sink, str(checkpoint))) == got
    assert got == _rows(build_arrivals(raw).groupBy("port").agg(F.count(F.lit(1)).alias("arrivals")))
    assert not (checkpoint / "state").exists()


def test_staged_records_are_written_once_and_compared_as_delivered(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet")).limit(50)
    source, sink, checkpoint = str(tmp_path / "deliveries"), str(tmp_path / "table"), tmp_path / "checkpoint"
    # The same records with departure day 0, then without one: both give no date, but they differ.
    zero, missing = (raw.withColumn("depdate", F.lit(day).cast("double")) for day in (0, None))
    zero.coalesce(1).write.parquet(f"{source}/d1")
    stream.run_staging(spark, f"{source}/*", sink, str(checkpoint))
    zero.unionByName(missing).coalesce(1).write.parquet(f"{source}/d2")
    got = stream.run_staging(spark, f"{source}/*", sink, str(checkpoint))
    assert _rows(got) == _rows(build_arrivals(zero.unionByName(missing)))
    assert not (checkpoint / "records").exists()


def test_a_stream_with_records_of_its_own_goes_on_with_them(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrival_records.parquet")).limit(60)
    source, sink, checkpoint = str(tmp_path / "deliveries"), str(tmp_path / "table"), str(tmp_path / "checkpoint")
    raw.limit(30).coalesce(1).write.parquet(f"{source}/d1")
    stream.drain(spark, f"{source}/*", checkpoint, lambda batch, n: stream.kept_apart(batch, n, checkpoint).write.parquet(f"{sink}/batch={n}"))
    raw.coalesce(1).write.parquet(f"{source}/d2")
    assert _rows(stream.run_staging(spark, f"{source}/*", sink, checkpoint)) == _rows(build_arrivals(raw))
