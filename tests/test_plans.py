"""Plan shapes the jobs rely on at scale, and results that must not depend on partitioning."""

import re

from pyspark.sql import functions as F

from portolan.jobs import analyses, inputs, reports, staging
from portolan.jobs.profiling import ARRIVAL_NUMERIC
from portolan.plans import analyses as analysis_plans
from portolan.plans import profiling
from portolan.plans import reports as report_plans
from tests.compare import normalise


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_busiest_ports_broadcast_the_port_side_and_take_top_k(spark, small_dir):
    plan = _plan(analyses.top_ports(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    assert "SortMergeJoin" not in plan


def test_class_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(analyses.top_ports_f1(spark, small_dir))
    assert "EqualTo(visatype,F1)" in plan


def test_narrow_report_reads_only_its_columns(spark, small_dir):
    plan = _plan(reports.airport_types_by_region(spark, small_dir))
    assert "ReadSchema: struct<type:string,iso_region:string>" in plan


def test_monthly_table_prunes_other_months(spark, small_dir, tmp_path):
    table = str(tmp_path / "fact")
    staging.refresh_arrival_month(spark, small_dir, 2016, 7, table_dir=table).count()
    staging.refresh_arrival_month(spark, small_dir, 2016, 8, table_dir=table).count()
    july = spark.read.parquet(table).where((F.col("year") == 2016) & (F.col("month") == 7))
    pruned = _plan(july).split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(year#" in pruned and "= 2016)" in pruned
    assert "(month#" in pruned and "= 7)" in pruned


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    arrivals = inputs.arrivals(spark, small_dir)
    ports = inputs.ports(spark, small_dir, with_id=False)
    spread = arrivals.repartition(11)
    jobs = [
        lambda a: analysis_plans.busiest_ports(a, ports),
        report_plans.daily_port_arrivals_rolling,
        report_plans.peak_month_by_citizenship,
        report_plans.latest_filing_per_record,
        lambda a: profiling.numeric_summary(a, ARRIVAL_NUMERIC),
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for job in jobs:
            spark.conf.set("spark.sql.shuffle.partitions", "3")
            narrow = _rows(job(arrivals.coalesce(1)))
            spark.conf.set("spark.sql.shuffle.partitions", "13")
            wide = _rows(job(spread))
            assert narrow == wide
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_records_are_dealt_before_repeats_are_looked_for(spark, small_dir):
    # A task that reads records must not gather all of them in an aggregation first.
    plan = _plan(inputs.arrivals(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange", 1)[1]


def test_latest_filings_need_one_deal_and_no_sort_before_it(spark, small_dir):
    plan = _plan(report_plans.latest_filing_per_record(inputs.filings(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange", 1)[1]


def test_latest_filings_move_no_column_of_their_own(spark, small_dir):
    filings = inputs.filings(spark, small_dir)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = report_plans.latest_filing_per_record(filings)._jdf.queryExecution().explainString(mode)
    assert re.findall(r"\) Exchange\s+Input \[(\d+)\]", plan) == [str(len(filings.columns))]


def test_arrivals_by_month_are_dealt_once(spark, small_dir):
    by_month = inputs.arrivals_by_month(spark, small_dir)
    assert _plan(by_month).count("Exchange") == 1
    assert _rows(by_month) == _rows(inputs.arrivals(spark, small_dir))
