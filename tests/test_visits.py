"""Presence, publication, deliveries and estimated departures on made-up arrival records.

Day 20545 of the arrival records is 1 April 2016.
"""

import datetime
import re
from collections import Counter

from portolan.jobs import visits as jobs
from portolan.jobs.reports import upsert_arrival_corrections
from portolan.plans import visits
from tests.rows import RAW_SCHEMA, raw_arrival, staged

APRIL = datetime.date(2016, 4, 1)


def counted(table):
    """Rows with their number; a NaN counts as a missing value, which compares equal to itself."""
    return Counter(tuple(None if v != v else v for v in row) for row in table.collect())


def arrivals(spark, *rows):
    return staged(spark, [raw_arrival(cicid=float(i), **row) for i, row in enumerate(rows, 1)])


def test_every_day_of_a_stay_counts_once(spark):
    rows = arrivals(spark, {"i94addr": "CA", "depdate": 20547.0}, {"i94addr": "CA", "arrdate": 20547.0, "depdate": 20547.0},
                    {"i94addr": "CA", "arrdate": 20550.0, "depdate": 20550.0}, {"i94addr": None, "depdate": 20545.0 + 40000},
                    {"i94addr": "NY"}, {"i94addr": "NY", "depdate": 20500.0}, {"i94addr": "NY", "arrdate": None, "depdate": 20550.0})
    got = {}
    for r in visits.visitors_present_by_day(rows).collect():
        got.setdefault(r.addr, {})[(r.day - APRIL).days] = r.visitors
    assert got == {"CA": {0: 1, 1: 1, 2: 2, 5: 1}, None: dict.fromkeys(range(40001), 1)}


def test_a_stay_is_never_one_row_per_day_before_the_sum(spark):
    """The longest stays cost no more than the shortest: only two events of each reach the shuffle."""
    plan = visits.visitors_present_by_day(arrivals(spark, {"depdate": 90000.0}))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sequence(") < plan.index("Window") < plan.index("inline(")


def test_small_groups_are_only_published_in_coarser_ones(spark):
    big = [{"i94cit": 1.0, "i94addr": "CA"}] * 12
    middle = [{"i94cit": 1.0, "i94addr": a} for a in ("NY", "TX", None) for _ in range(4)]
    rest = [{"i94cit": float(c), "i94addr": "CA"} for c in range(2, 7) for _ in range(2)]
    few = [{"i94mon": 5.0}] * 9
    got = {tuple(r) for r in visits.public_release(arrivals(spark, *big, *middle, *rest, *few)).collect()}
    assert got == {(1, 2016, 4, 1.0, "CA", 2.0, 12), (2, 2016, 4, 1.0, None, 2.0, 12), (3, 2016, 4, None, None, 2.0, 10), (None, 2016, 5, None, None, 2.0, 9)}


def test_withheld_records_are_reported(spark, small_dir, tmp_path):
    released = jobs.public_arrivals_release(spark, small_dir, out_dir=str(tmp_path))
    total = jobs.current_arrivals(spark, small_dir).count()
    coverage = spark.read.parquet(str(tmp_path / "coverage")).first()
    assert coverage.released == sum(r.arrivals for r in released.collect()) and coverage.released + coverage.withheld == total
    assert coverage.withheld > 0


def test_deliveries_in_filing_order(spark):
    row = lambda cicid, filed, **more: raw_arrival(cicid=float(cicid), dtadfile=filed, **more)
    raw = spark.createDataFrame([row(1, "20160401"), row(1, "20160401"), row(2, "20160430"), row(1, "20160501", depdate=20550.0), row(3, None),
                                 row(3, "20160502"), row(3, "20160503"), row(4, "2016")], RAW_SCHEMA)
    assert sorted((tuple(r) for r in visits.delivery_changes(raw).collect()), key=str) == sorted(
        [(None, 1, 1, 1, 0, 1), ("2016", 1, 1, 1, 0, 2), ("201604", 3, 2, 2, 0, 4), ("201605", 3, 3, 0, 2, 4)], key=str)


def test_rows_of_a_delivery_count_as_one_record_only_if_all_their_values_are_equal(spark):
    nan = float("nan")
    filed = [{"entdepa": "D"}, {"entdepd": "D"}, {}, {"depdate": 0.0}, {"depdate": -0.0}, {"depdate": nan}, {"depdate": nan},
             {"i94bir": 0.0}, {"i94bir": 0.0}, {"fltno": ""}, {"airline": ""}, {"airline": "A", "fltno": "1"}, {"airline": "A1", "fltno": ""}]
    raw = spark.createDataFrame([raw_arrival(dtadfile="20160401", **row) for row in filed]
                                + [raw_arrival(cicid=None, dtadfile="20160501")] * 2, RAW_SCHEMA)
    assert sorted(tuple(r) for r in visits.delivery_changes(raw).collect()) == [("201604", 13, 10, 1, 0, 1), ("201605", 2, 1, 1, 0, 2)]


def test_deliveries_are_compared_without_moving_whole_rows(spark):
    plan = visits.delivery_changes(spark.createDataFrame([raw_arrival()], RAW_SCHEMA))._jdf.queryExecution()
    formatted = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [int(n) for n in re.findall(r"\) Exchange\s+Input \[(\d+)\]", formatted)]
    assert moved and max(moved) <= 6


def test_replayed_table_equals_merged_corrections(spark, small_dir, tmp_path):
    first = jobs.replay_monthly_deliveries(spark, small_dir, str(tmp_path / "t")).collect()
    merged = counted(upsert_arrival_corrections(spark, small_dir, str(tmp_path / "u")))
    for _ in range(2):
        assert counted(spark.read.parquet(str(tmp_path / "t"))) == merged
        assert sorted(map(str, jobs.replay_monthly_deliveries(spark, small_dir, str(tmp_path / "t")).collect())) == sorted(map(str, first))
    assert max(r.table_rows for r in first) == sum(merged.values())


def test_estimates_beat_the_median_stay(spark, data_root):
    rows = jobs.estimate_missing_departures(spark, f"{data_root}/sf0.01").toPandas()
    current = jobs.current_arrivals(spark, f"{data_root}/sf0.01").where("arrdate is not null").selectExpr(
        "cicid", "case when depdate >= arrdate then datediff(depdate, arrdate) end as stay").toPandas()
    known = current.dropna()
    held = known[known["cicid"] % 5 == 0]
    assert sorted(rows["cicid"]) == sorted([*held["cicid"], *current[current["stay"].isna()]["cicid"]])
    scored = rows.dropna(subset="stay_days")
    error = (scored["estimated_days"] - scored["stay_days"]).abs().mean()
    assert error <= 0.9 * (held["stay"] - known[known["cicid"] % 5 != 0]["stay"].median()).abs().mean()


def test_medians_fall_back_to_wider_groups(spark):
    known = [{"visatype": "B2", "depdate": 20545.0 + d} for d in (1, 3, 5)] + [{"visatype": "F1", "depdate": 20645.0}]
    rows = arrivals(spark, *known, {"visatype": "B2"}, {"visatype": "F1", "depdate": 20000.0}, {"visatype": "X", "depdate": 0.0}, {"arrdate": None})
    got = {r.cicid: tuple(r)[2:] for r in visits.estimate_missing_departures(rows, least=2).collect()}
    day = lambda n: APRIL + datetime.timedelta(n)
    assert got == {5.0: (None, 3, day(3)), 6.0: (None, 3, day(3)), 7.0: (None, 3, day(3))}
    none = visits.estimate_missing_departures(arrivals(spark, {"visatype": "B2"})).first()
    assert (none.estimated_days, none.estimated_depdate) == (0, APRIL)
