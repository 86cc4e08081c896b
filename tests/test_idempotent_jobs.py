from pyspark.sql import functions as F

from portolan.jobs import inputs, reports, staging
from portolan.plans import reports as report_plans
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_refresh_replaces_only_its_month(spark, small_dir, tmp_path):
    table = str(tmp_path / "fact")
    july = _rows(staging.refresh_arrival_month(spark, small_dir, 2016, 7, table_dir=table))
    august = _rows(staging.refresh_arrival_month(spark, small_dir, 2016, 8, table_dir=table))
    again = _rows(staging.refresh_arrival_month(spark, small_dir, 2016, 7, table_dir=table))
    assert july == again and july and august
    months = {r.month for r in spark.read.parquet(table).select("month").distinct().collect()}
    assert months == {7, 8}
    assert spark.read.parquet(table).count() == len(july) + len(august)


def test_merging_the_same_delivery_again_changes_nothing(spark, small_dir, tmp_path):
    table = str(tmp_path / "current")
    first = _rows(reports.upsert_arrival_corrections(spark, small_dir, table_dir=table))
    second = _rows(reports.upsert_arrival_corrections(spark, small_dir, table_dir=table))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def _months(arrivals, months):
    return arrivals.where(F.col("month").isin(months))


def test_merges_in_either_order_equal_one_merge_of_everything(spark, small_dir, tmp_path):
    arrivals = inputs.arrivals(spark, small_dir)
    spring, autumn = _months(arrivals, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]), _months(arrivals, [7.0, 8.0, 9.0, 10.0, 11.0, 12.0])
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    reports.merge_latest_filings(spark, one, spring, range_width=500)
    forward = _rows(reports.merge_latest_filings(spark, one, autumn, range_width=500))
    reports.merge_latest_filings(spark, two, autumn, range_width=500)
    backward = _rows(reports.merge_latest_filings(spark, two, spring, range_width=500))
    assert forward == backward == _rows(report_plans.latest_filing_per_record(arrivals))


def test_a_merge_writes_only_the_ranges_it_touches(spark, small_dir, tmp_path):
    arrivals = inputs.arrivals(spark, small_dir)
    table = str(tmp_path / "current")
    reports.merge_latest_filings(spark, table, arrivals, range_width=500)
    december = _months(arrivals, [12.0])
    touched = {r[0] for r in december.select(reports.id_range(500)).distinct().collect()}
    all_ranges = set(reports.current_range_folders(spark, table))
    assert touched and touched < all_ranges
    after = _rows(reports.merge_latest_filings(spark, table, december, range_width=500))
    written = {int(p.name.split("=", 1)[1]) for p in (tmp_path / "current" / "merge=1").glob("id_range=*")}
    assert written == touched
    assert after == _rows(report_plans.latest_filing_per_record(arrivals))


def test_an_unfinished_merge_is_ignored(spark, small_dir, tmp_path):
    arrivals = inputs.arrivals(spark, small_dir)
    table = tmp_path / "current"
    first = _rows(reports.merge_latest_filings(spark, str(table), arrivals, range_width=500))
    # A merge that stopped before it committed: a folder without its completion marker.
    (table / "merge=1" / "id_range=0").mkdir(parents=True)
    again = _rows(reports.merge_latest_filings(spark, str(table), arrivals, range_width=500))
    assert first == again
    assert (table / "merge=2" / "_SUCCESS").exists()


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, values):
        self._conf = _Conf(values)

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        # Spark adds a fresh folder per application under the configured one.
        return "/shared/checkpoints/0f3c-per-application"


class _Session:
    """A stand-in session holding only the settings output_root reads."""

    def __init__(self, values):
        self.conf = _Conf({})
        self.sparkContext = _Context(values)


def test_output_root_is_the_same_for_every_application():
    from portolan.session import output_root

    spark = _Session({"spark.checkpoint.dir": "/shared/checkpoints"})
    root = output_root(spark, "s3a://bucket/raw")
    assert root.startswith("/shared/checkpoints/portolan-output/")
    assert root == output_root(_Session({"spark.checkpoint.dir": "/shared/checkpoints"}), "s3a://bucket/raw/")
    assert root != output_root(spark, "s3a://bucket/other")


def test_output_root_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    from portolan.session import output_root

    paths = ["s3a://bucket/raw", "hdfs://name:8020/raw", "/data/raw", "file:///data/raw"]
    found = []
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        monkeypatch.chdir(tmp_path / folder)
        found.append([output_root(spark, p) for p in paths])
    assert found[0] == found[1] and len(set(found[0])) >= 3


def test_a_delivery_without_rows_empties_its_month_only(spark, small_dir, tmp_path):
    table, raw = str(tmp_path / "fact"), spark.read.parquet(f"{small_dir}/arrival_records.parquet")
    staging.refresh_arrival_month(spark, small_dir, 2016, 7, table_dir=table)
    august = staging.refresh_arrival_month(spark, small_dir, 2016, 8, table_dir=table).count()
    raw.where("i94mon = 8").write.parquet(str(tmp_path / "late" / "arrival_records.parquet"))
    assert staging.refresh_arrival_month(spark, str(tmp_path / "late"), 2016, 7, table_dir=table).count() == 0
    assert spark.read.parquet(table).count() == august > 0


def test_a_merged_table_keeps_the_range_width_it_was_begun_with(spark, small_dir, tmp_path):
    arrivals, table = inputs.arrivals(spark, small_dir), str(tmp_path / "current")
    first = _rows(reports.merge_latest_filings(spark, table, arrivals, range_width=500))
    assert _rows(reports.merge_latest_filings(spark, table, arrivals, range_width=1000)) == first
    files = list((tmp_path / "current" / "merge=0").glob("id_range=*/*.parquet"))
    assert len(files) == len(list((tmp_path / "current" / "merge=0").glob("id_range=*")))


def test_merged_filings_hold_no_negative_zero(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/arrival_records.parquet").limit(50)
    raw.withColumn("i94bir", F.lit(-0.0)).write.parquet(str(tmp_path / "arrival_records.parquet"))
    got = reports.upsert_arrival_corrections(spark, str(tmp_path), str(tmp_path / "table"))
    assert {str(r.bir) for r in got.select("bir").collect()} == {"0.0"}
