"""Edge cases on small hand-built rows: builders, analyses, lookups and checks."""

import datetime

import pytest
from pyspark.sql import functions as F

from portolan.plans import analyses, enrichment, profiling, quality, staging
from portolan.specs import IMMIGRATION
from tests.rows import raw_arrival, staged


def test_repeats_differing_only_in_a_dropped_column_collapse(spark):
    out = staged(spark, [raw_arrival(occup="STU"), raw_arrival(occup=None)])
    assert out.count() == 1


def test_zero_and_null_departure_both_stay(spark):
    out = staged(spark, [raw_arrival(depdate=0.0), raw_arrival(depdate=None)])
    assert out.count() == 2
    assert out.where(F.col("depdate").isNull()).count() == 2


def test_same_record_id_with_new_content_stays_and_fails_key_check(spark):
    out = staged(spark, [raw_arrival(fltno="100", depdate=20550.0), raw_arrival(fltno="200")])
    assert out.count() == 2
    check = quality.check_primary_key(out, "immigration", "cicid").first()
    assert check.observed == 2 and check.passed is False


def test_nan_rows_compare_equal_when_deduplicating(spark):
    out = staged(spark, [raw_arrival(i94bir=float("nan")), raw_arrival(i94bir=float("nan"))])
    assert out.count() == 1


def test_airports_keep_empty_codes_and_na_continent(spark):
    cols = ["ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
            "municipality", "gps_code", "iata_code", "local_code", "coordinates"]
    rows = [("A1", "t", "n", "12", "NA", "US", "US-XX", "m", None, "", None, "1, 2"),
            ("A2", "t", "n", "unknown", "EU", "FR", "FR-X", "m", None, None, None, "1, 2"),
            ("A3", "t", "n", " 7 ", "NA", "US", "US-XX", "m", None, "-", None, "1, 2")]
    schema = ", ".join(f"{c} string" for c in cols)
    out = {r.ident: r for r in staging.build_airports(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"A1", "A3"}
    assert out["A1"].continent == "NA" and out["A1"].elevation_ft == 12.0
    assert out["A3"].elevation_ft == 7.0


def test_temperature_country_dates_and_empty_readings(spark):
    cols = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country",
            "Latitude", "Longitude"]
    rows = [("1750-01-01", "", "1.0", "X", "United States", "1N", "1W"),
            ("1750-02-01", "3.5", "bad", "X", "united states", "1N", "1W"),
            ("2000-13-01", "3.5", "0.1", "X", "United States ", "1N", "1W"),
            ("2000-01-01", "-3.5", "0.1", "X", "United States", "1N", "1W")]
    schema = ", ".join(f"{c} string" for c in cols)
    out = staging.build_temperature(spark.createDataFrame(rows, schema)).orderBy("timestamp").collect()
    assert [(r.timestamp, r.average_temperature) for r in out] == [
        (datetime.date(1750, 1, 1), None), (datetime.date(2000, 1, 1), -3.5)]


def _demo_rows(spark, rows):
    cols = ["city", "state", "median_age", "male_population", "female_population", "total_population",
            "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_demographics_ids_for_identical_rows(spark):
    row = ("Town", "State", "30", "1", "2", "3", "4", "1234.0", "2.6", "AX", "R", "12.7")
    raw = _demo_rows(spark, [row, row])
    out = staging.build_demographics(raw).orderBy("id").collect()
    assert [r.id for r in out] == [0, 1]
    assert out[0].foreign_born == 1234 and out[0]["count"] == 12 and out[0].average_household_size == 2.6
    assert staging.build_demographics(raw, dedupe=True).count() == 1


def test_numeric_summary_interpolates_and_skips_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    exact = profiling.numeric_summary(df, ["x"]).first()
    assert exact["count"] == 4 and (exact.q25, exact.median, exact.q75) == (1.75, 2.5, 3.25)
    assert exact.mean == 2.5 and exact["min"] == 1.0 and exact["max"] == 4.0
    one = profiling.numeric_summary(spark.createDataFrame([(5.0,)], "x double"), ["x"]).first()
    assert one.stddev is None and one.median == 5.0


def _quantile(values, p):
    ranked, h = sorted(values), p * (len(values) - 1)
    low = int(h)
    return ranked[low] + (h - low) * (ranked[min(low + 1, len(ranked) - 1)] - ranked[low])


@pytest.mark.parametrize("near", [0.005, 0.05, 0.45])  # the last one finds very poor ranges
def test_only_values_near_a_quantile_are_kept_apart(spark, near):
    values = {"unique": [float(7 * i % 4001) ** 2 for i in range(4001)],
              "hot": [5.0 if i % 5 else float(i) for i in range(4001)],
              "odd": [float("-inf"), -0.0, 0.0, 1e300, float("inf"), *[None, float("nan")] * 1998],
              "none": [None] * 4001}
    cols, probs, names = [*values], [0.25, 0.5, 0.75], ["q25", "median", "q75"]
    df = spark.createDataFrame([*zip(*values.values())], ", ".join(f"{c} double" for c in cols))
    weighted = profiling.sorted_weighted_values(profiling.melt(profiling.merge_far_values(df, cols, probs, near), cols))
    found = {r.column_name: (r.q25, r.median, r.q75) for r in profiling.weighted_quantiles(weighted, probs, names).collect()}
    assert found == {"odd": (0.0, 0.0, 1e300), **{c: tuple(_quantile(values[c], p) for p in probs) for c in ("unique", "hot")}}
    if near == 0.005:
        assert weighted.where("column_name = 'unique'").count() < 200


def test_numeric_summary_of_repeated_and_odd_values(spark):
    df = spark.createDataFrame([(-0.0, 3.0, None), (-0.0, 3.0, None), (2.0, 3.0, None), (None, 3.0, float("nan"))],
                               "x double, same double, none double")
    x, same, none = profiling.numeric_summary(df, ["x", "same", "none"]).collect()
    assert (x["count"], str(x["min"]), x["max"], x.q25, x.median, x.q75) == (3, "0.0", 2.0, 0.0, 0.0, 1.0)
    assert x.mean == pytest.approx(2 / 3) and x.stddev == pytest.approx((4 / 3) ** 0.5)
    assert (same["count"], same.mean, same.stddev, same.median) == (4, 3.0, 0.0, 3.0)
    assert tuple(none) == ("none", 0, *[None] * 7)


def test_weighted_moments_count_every_value_as_often_as_its_weight(spark):
    far = 90_000_000_000.0
    weighted = spark.createDataFrame([("x", far + 1, 3), ("x", far + 2, 1), ("x", far + 6, 1)], "column_name string, value double, _w int")
    got = profiling.weighted_moments(weighted).first()
    assert (got["count"], got.mean, got["min"], got["max"]) == (5, far + 2.2, far + 1, far + 6)
    assert got.stddev == pytest.approx(4.7 ** 0.5)


def test_sparse_columns_threshold(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None), (3, None, None), (4, 1, None), (5, 1, 1)],
                               "a int, three_missing int, four_missing int")
    dropped = {r.column_name: r.dropped for r in profiling.sparse_columns(df).collect()}
    assert dropped == {"a": False, "three_missing": False, "four_missing": True}
    assert profiling.drop_sparse_columns(df).columns == ["a", "three_missing"]


def _staged_rows(spark, rows):
    base = {c: None for c in IMMIGRATION.names}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[c] for c in IMMIGRATION.names))
    return spark.createDataFrame(full, IMMIGRATION.schema)


def _ports(spark, rows):
    return spark.createDataFrame(rows, "id bigint, port_code string, port_city string, port_state string")


def test_state_sum_over_mean_filter(spark):
    arrivals = _staged_rows(spark, [{"addr": s, "cicid": float(i)} for i, s in
                                    enumerate(["AA", "AA", "BB", "CC", "DD", None])])
    demo = spark.createDataFrame([("AA", 10), ("AA", 15), ("BB", 10), ("CC", 0), ("CC", 0), ("BB", None)],
                                 "state_code string, foreign_born int")
    out = analyses.state_arrivals_vs_foreign_born(arrivals, demo).collect()
    assert [tuple(r) for r in out] == [("AA", 2, 12.5)]


def test_top_ports_unknown_port_ties_and_shared_city(spark):
    counts = {"P1": 5, "P2": 4, "P3": 3, "P4": 2, "P6": 2, "P5": 2, "ZZ": 6}
    arrivals = _staged_rows(spark, [{"port": p, "cicid": float(i)} for p, n in counts.items() for i in range(n)])
    ports = _ports(spark, [(0, "P1", "Alpha", " AX"), (1, "P2", "Alpha", " AX"), (2, "P3", "Beta", " AX"),
                           (3, "P4", "Gamma", " AX"), (4, "P5", "Delta", " AX"), (5, "P6", "Eps", " AX")])
    top = [tuple(r) for r in analyses.busiest_ports(arrivals, ports).collect()]
    assert top == [("ZZ", None, 6), ("P1", "Alpha", 5), ("P2", "Alpha", 4), ("P3", "Beta", 3),
                   ("P4", "Gamma", 2)]
    cities = [tuple(r) for r in analyses.busiest_cities(arrivals, ports).collect()]
    assert cities[0] == ("Alpha", " AX", 9)
    assert all(c[0] is not None for c in cities)


def test_purpose_versus_admission_class(spark):
    arrivals = _staged_rows(spark, [{"port": "P1", "visatype": "F1", "visa": 3.0, "cicid": 1.0},
                                    {"port": "P2", "visatype": "B1", "visa": 1.0, "cicid": 2.0}])
    ports = _ports(spark, [(0, "P1", "Alpha", " AX"), (1, "P2", "Beta", " BX")])
    assert [r.port_of_entry for r in analyses.busiest_ports_for_class(arrivals, ports, "F1").collect()] == ["P1"]
    assert [r.port_of_entry for r in analyses.busiest_ports_for_purpose(arrivals, ports, 1.0).collect()] == ["P2"]


def test_lookups_never_change_row_count(spark):
    arrivals = _staged_rows(spark, [{"port": "P1", "cicid": 1.0}, {"port": "P1", "cicid": 2.0},
                                    {"port": None, "cicid": 3.0}])
    airports = spark.createDataFrame([("B2", "P1", "Second", "Town"), ("A1", "P1", "First", None),
                                      ("C3", "P1", "Third", "Other"), ("D4", "P9", "Fourth", "Town")],
                                     "ident string, iata_code string, name string, municipality string")
    out = enrichment.attach_airport(arrivals, "port", airports)
    assert out.count() == 3
    assert {(r.airport_ident, r.airport_name, r.airport_municipality) for r in out.collect()} == {
        ("A1", "First", None), (None, None, None)}
    temps = spark.createDataFrame([("Town", 1.0), ("Town", 3.0), ("Town", None)],
                                  "city string, average_temperature double")
    demo = spark.createDataFrame([(0, "Town"), (1, "Town"), (2, "Nowhere")], "id bigint, city string")
    with_t = {r.id: r.mean_temperature for r in enrichment.attach_mean_temperature(demo, "city", temps).collect()}
    assert with_t == {0: 2.0, 1: 2.0, 2: None}
    counts = {r.id: r.airport_count for r in enrichment.attach_airport_count(demo, airports).collect()}
    assert counts == {0: 2, 1: 2, 2: 0}


def test_not_empty_check_reports_empty_table(spark):
    empty = spark.createDataFrame([], "x int")
    row = quality.check_not_empty({"t": empty}).first()
    assert (row.observed, row.passed) == (0, False)


@pytest.mark.parametrize("addr,bucket", [("AX", "AX"), ("ax", "99"), (" AX", "99"), (None, None), ("99", "99")])
def test_state_buckets(spark, addr, bucket):
    arrivals = _staged_rows(spark, [{"addr": addr, "cicid": 1.0}])
    book = spark.createDataFrame([("i94addrl", "AX", "STATE A"), ("i94addrl", "99", "Other")],
                                 "format string, code string, label string")
    row = enrichment.bucket_unknown_states(arrivals, book).first()
    assert row.state_bucket == bucket and row.arrivals == 1


def test_visa_purpose_tie_picks_lowest_category(spark):
    from portolan.plans import reports

    rows = [raw_arrival(cicid=1.0, i94visa=2.0, visatype="XX"), raw_arrival(cicid=2.0, i94visa=1.0, visatype="XX"),
            raw_arrival(cicid=3.0, i94visa=3.0, visatype="YY")]
    out = {r.visatype: r for r in reports.visa_purpose_conflicts(staged(spark, rows)).collect()}
    assert (out["XX"].arrivals, out["XX"].main_visa, out["XX"].conflicting) == (2, 1.0, 1)
    assert out["XX"].conflict_share == 0.5
    assert (out["YY"].main_visa, out["YY"].conflicting, out["YY"].conflict_share) == (3.0, 0, 0.0)


def test_peak_month_tie_picks_earliest_month(spark):
    from portolan.plans import reports

    rows = [raw_arrival(cicid=1.0, i94mon=9.0), raw_arrival(cicid=2.0, i94mon=3.0),
            raw_arrival(cicid=3.0, i94mon=3.0, i94cit=None), raw_arrival(cicid=4.0, i94mon=5.0, i94cit=300.0)]
    out = {r.cit: r for r in reports.peak_month_by_citizenship(staged(spark, rows)).collect()}
    assert set(out) == {101.0, 300.0}
    assert (out[101.0].arrivals, out[101.0].peak_month, out[101.0].peak_arrivals) == (2, 3, 1)
    assert out[101.0].peak_share == 0.5


def test_stay_quantiles_interpolate_and_skip_bad_stays(spark):
    from portolan.plans import reports

    base = 20545.0
    rows = [raw_arrival(cicid=float(i), depdate=base + d) for i, d in enumerate([0, 10, 20, 30])]
    rows += [raw_arrival(cicid=9.0, depdate=base - 1), raw_arrival(cicid=10.0, depdate=None)]
    out = reports.stay_quantiles_by_citizenship(staged(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.stays, r.median_days, r.max_days) == (4, 15.0, 30)
    assert abs(r.p90_days - 27.0) < 1e-9


def test_weekday_is_iso_and_share_is_per_mode(spark):
    from portolan.plans import reports

    # 20545 days after 1960-01-01 is 2016-04-01, a Friday.
    rows = [raw_arrival(cicid=1.0, i94mode=1.0), raw_arrival(cicid=2.0, i94mode=1.0, arrdate=20547.0),
            raw_arrival(cicid=3.0, i94mode=None, arrdate=20547.0), raw_arrival(cicid=4.0, arrdate=None)]
    out = {(r.weekday, r.mode): (r.arrivals, r.share) for r in reports.arrivals_by_weekday(staged(spark, rows)).collect()}
    assert out == {(5, 1.0): (1, 0.5), (7, 1.0): (1, 0.5), (7, None): (1, 1.0)}


def test_stay_bands_at_their_edges(spark):
    from portolan.plans import reports

    base = 20545.0
    stays = {1.0: 3, 2.0: 4, 3.0: 7, 4.0: 8, 5.0: 30, 6.0: 31, 7.0: 180, 8.0: 181}
    rows = [raw_arrival(cicid=i, depdate=base + d) for i, d in stays.items()]
    rows += [raw_arrival(cicid=9.0, depdate=base - 1), raw_arrival(cicid=10.0, depdate=None),
             raw_arrival(cicid=11.0, depdate=0.0)]
    out = {r.band: r.arrivals for r in reports.stay_length_bands(staged(spark, rows)).collect()}
    assert out == {"0-3": 1, "4-7": 2, "8-14": 1, "15-30": 1, "31-90": 1, "91-180": 1, "181+": 1,
                   "unknown": 3}


def test_text_that_only_begins_like_a_number_or_a_date_gives_null(spark):
    from portolan.functions import cast_date, cast_double, cast_int

    texts = ["7f", "12d", "0x1", "", " 12 ", "1e3", "-.5", "2016-01-01 junk", "1849", "2016-01-01", "2016-02-30", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", cast_double("t").alias("d"), cast_int("t").alias("i"), cast_date("t").cast("string").alias("date")).collect()
    got = {r.t: (r.d, r.i, r.date) for r in rows}
    assert got == {"7f": (None,) * 3, "12d": (None,) * 3, "0x1": (None,) * 3, "": (None,) * 3, " 12 ": (12.0, 12, None),
                   "1e3": (1000.0, 1000, None), "-.5": (-0.5, 0, None), "2016-01-01 junk": (None,) * 3,
                   "1849": (1849.0, 1849, None), "2016-01-01": (None, None, "2016-01-01"), "2016-02-30": (None,) * 3,
                   None: (None,) * 3}


def test_sparse_columns_of_an_empty_table(spark):
    from portolan.plans.profiling import drop_sparse_columns, sparse_columns

    empty = spark.createDataFrame([], "a int, b string")
    assert [tuple(r) for r in sparse_columns(empty).collect()] == [("a", None, False), ("b", None, False)]
    assert drop_sparse_columns(empty).columns == ["a", "b"]


def test_first_month_counts_arrivals_without_a_port(spark):
    from portolan.plans.reports import port_month_over_month

    rows = [(None, 2016.0, 1.0), ("NYC", 2016.0, 2.0), ("NYC", 2016.0, 3.0), ("NYC", 2016.0, 3.0)]
    got = port_month_over_month(spark.createDataFrame(rows, "port string, year double, month double")).collect()
    assert sorted((r.month, r.arrivals, r.prev_arrivals, r.change_share) for r in got) == [(2, 1, 0, None), (3, 2, 1, 1.0)]


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    from portolan.sources.files import scan_csv, sink_csv

    rows = [("1", 'say ""twice"", "once"'), ("2", "a, b"), ("3", "two\nlines"), ("4", " blanks ")]
    sink_csv(spark.createDataFrame(rows, "id string, text string").coalesce(1), str(tmp_path / "out"))
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path / "out"), line_breaks=True).collect())) == rows
    import csv
    with open(next((tmp_path / "out").glob("*.csv")), newline="") as file:
        assert sorted(map(tuple, csv.reader(file)))[:4] == rows
