"""Reports over a few made-up rows, with answers worked out by hand.

Day 20545 of the arrival records is 1 April 2016.
"""

from pyspark.sql import functions as F

from portolan.plans import enrichment, profiling, quality, reports
from tests.rows import RAW_SCHEMA, raw_arrival, staged

BOOK = [("i94cntyl", "582", "MEXICO"), ("i94cntyl", "101", "ALBANIA"), ("i94model", "1", "Air"),
        ("i94addrl", "CA", "CALIFORNIA"), ("i94addrl", "99", "All Other Codes")]


def book(spark):
    return spark.createDataFrame([(*row, 1) for row in BOOK], "format string, code string, label string, file_id bigint")


def ports(spark, rows):
    return spark.createDataFrame(rows, "port_code string, port_city string, port_state string, file_row bigint")


def arrivals(spark, *rows):
    return staged(spark, [raw_arrival(cicid=float(i), **row) for i, row in enumerate(rows, 1)])


def test_the_first_failed_rule_is_the_reason(spark):
    good = {"i94port": "AAA", "i94addr": "CA"}
    rows = arrivals(spark, good, {**good, "i94port": None}, {**good, "i94port": "ZZZ", "arrdate": None},
                    {**good, "arrdate": None, "i94addr": "XX"}, {**good, "depdate": 20544.0, "i94addr": "XX"},
                    {**good, "i94addr": "ca"}, {**good, "depdate": 20545.0, "i94addr": None}, {**good, "i94addr": "99"})
    places = ports(spark, [("AAA", "Town", "CA", 0), ("AAA", "Other", "CA", 1)])
    got = {int(r.cicid): r.reason for r in enrichment.quarantine_reasons(rows, places, book(spark)).collect()}
    assert got == {1: None, 2: "unknown_port", 3: "unknown_port", 4: "no_arrival_date", 5: "departure_before_arrival",
                   6: "unknown_state", 7: None, 8: None}


def test_codes_decode_by_integer_value_and_exact_text(spark):
    rows = arrivals(spark, {"i94cit": 582.0, "i94res": 582.5, "i94mode": 1.0, "i94addr": "CA", "i94visa": 3.0},
                    {"i94cit": None, "i94res": 101.0, "i94mode": 2.0, "i94addr": "CA ", "i94visa": 4.0})
    out = enrichment.decode_arrival_codes(rows, book(spark)).orderBy("cicid")
    labels = out.select("cit_label", "res_label", "mode_label", "addr_label", "visa_label").collect()
    assert [tuple(r) for r in labels] == [("MEXICO", None, "Air", "CALIFORNIA", "Student"), (None, "ALBANIA", None, None, None)]


def test_overstays_count_departures_after_a_real_limit(spark):
    limit = {"dtaddto": "04102016"}
    rows = arrivals(spark, {**limit, "depdate": 20555.0}, {**limit, "depdate": 20554.0}, limit, {"dtaddto": "D/S", "depdate": 20999.0},
                    {"dtaddto": "13012016", "depdate": 20999.0}, {"dtaddto": "D/S", "visatype": "F1"})
    assert [tuple(r) for r in reports.overstay_report(rows).collect()] == [("B2", 3, 1, 1 / 3)]


def test_late_means_more_than_thirty_days(spark):
    rows = arrivals(spark, {"dtadfile": "20160501"}, {"dtadfile": "20160502"}, {"dtadfile": None}, {"dtadfile": "20160231"},
                    {"dtadfile": "20170101", "arrdate": None})
    assert [tuple(r) for r in reports.late_filing_report(rows).collect()] == [(2016, 4, 4, 1, 2, 0.25)]


def test_repeats_and_conflicting_ids(spark):
    nan = float("nan")
    raw = spark.createDataFrame([raw_arrival(cicid=1.0, i94bir=nan), raw_arrival(cicid=1.0, i94bir=nan), raw_arrival(cicid=2.0),
                                 raw_arrival(cicid=2.0, occup="STU"), raw_arrival(cicid=3.0)], RAW_SCHEMA)
    assert [tuple(r) for r in reports.duplicate_arrival_report(raw).collect()] == [(5, 4, 1, 1, 2)]


def test_seven_day_total_counts_calendar_days(spark):
    days = [("AAA", 20545.0), ("AAA", 20545.0), ("AAA", 20551.0), ("AAA", 20552.0), (None, 20545.0), ("AAA", None)]
    rows = arrivals(spark, *[{"i94port": p, "arrdate": d} for p, d in days])
    got = {(r.port, r.arrdate.day): (r.arrivals, r.arrivals_7d) for r in reports.daily_port_arrivals_rolling(rows).collect()}
    assert got == {("AAA", 1): (2, 2), ("AAA", 7): (1, 3), ("AAA", 8): (1, 2), (None, 1): (1, 1)}


def test_types_of_text_columns(spark):
    columns = {"a": ("1", "+5", None), "b": ("1", "3000000000", "-2"), "c": ("1e3", ".5", "7"), "d": ("2016-02-29", None, "2015-01-01"),
               "e": ("2016-02-30", "2016-01-01", None), "f": (" 1", "2", "3"), "g": (None, None, None), "h": ("1", "NA", "2"),
               "i": ("1", "", "2")}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = [(r.position, r.column_name, r.inferred_type) for r in profiling.infer_text_types(df, "t").orderBy("position").collect()]
    assert got == list(zip(range(9), columns, ["int", "bigint", "double", "date", "string", "string", "string", "string", "string"]))


def test_orphans_compare_exact_text_and_skip_null(spark):
    child = spark.createDataFrame([("A",), ("A",), ("a",), ("a",), (None,), ("B",)], "k string")
    parent = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "p string")
    assert tuple(quality.check_foreign_key(child, "c", "k", parent, "t", "p").first()) == ("c", "foreign_key:k->t.p", 2, False)


def test_widths_and_casts(spark):
    df = spark.createDataFrame([("ab", "12"), ("abc", "x"), (None, None), ("éé", "")], "s string, n string")
    assert tuple(quality.check_widths(df, "t", {"s": 2}).first()) == ("t", "width:s", 1, False)
    assert tuple(quality.check_casts(df, "t", {"n": ("n", F.col("n").try_cast("int"))}).first()) == ("t", "cast:n", 2, False)


def test_purposes_of_a_state(spark):
    rows = arrivals(spark, *[{"i94addr": "CA", "i94visa": v} for v in (1.0, 2.0, 2.0, None)], {"i94addr": None})
    assert [tuple(r) for r in reports.state_purpose_mix(rows).collect()] == [("CA", 4, 1, 2, 0, 0.25, 0.5, 0.0)]


def test_flows_name_the_first_city_of_a_port(spark):
    rows = arrivals(spark, {"i94cit": 582.0, "i94port": "AAA"}, {"i94cit": 582.0, "i94port": "AAA"}, {"i94cit": None, "i94port": "BBB"})
    places = ports(spark, [("AAA", "Second", "CA", 7), ("AAA", "First", "CA", 2)])
    got = enrichment.arrivals_by_citizenship_and_port(rows, places, book(spark)).collect()
    assert {tuple(r) for r in got} == {(582.0, "MEXICO", "AAA", "First", 2), (None, None, "BBB", None, 1)}


def test_codes_without_a_partner(spark):
    airports = spark.createDataFrame([("K1", "AAA", "Town"), ("K2", "CCC", "Field")], "ident string, iata_code string, municipality string")
    places = ports(spark, [("AAA", "Town", "CA", 0), ("aaa", "Lower", "CA", 1)])
    assert {tuple(r) for r in enrichment.port_airport_orphans(places, airports).collect()} == {
        ("port_without_airport", "aaa", None, "Lower"), ("airport_without_port", "CCC", "K2", "Field")}


def test_residents_count_each_city_once(spark):
    rows = arrivals(spark, {"i94addr": "CA"}, {"i94addr": "CA"}, {"i94addr": "ZZ"})
    cities = spark.createDataFrame([("X", "CA", 100), ("X", "CA", 300), ("Y", "CA", 100), ("Z", "NY", 5)],
                                   "city string, state_code string, total_population int")
    assert [tuple(r) for r in reports.arrivals_per_capita_by_state(rows, cities).collect()] == [("CA", 2, 400, 500.0)]
