"""Repaired codes, the port-airport crosswalk, population correlations and published files on made-up rows."""

import datetime

import pytest

from portolan.plans import analyses, enrichment
from portolan.sources.files import scan_csv_inferred
from portolan.sources.raw import read_published, write_published
from tests.rows import raw_arrival, staged

BOOK = [("$i94prtl", "NYC", "NEW YORK, NY"), ("$i94prtl", "XXX", "No PORT Code (XXX)"), ("$i94prtl", "CLG", "Collapsed (CLG)"),
        ("i94addrl", "CA", "CALIFORNIA"), ("i94addrl", "99", "All Other Codes"), ("i94cntyl", "582", "MEXICO"), ("i94cntyl", "403", "INVALID: MARIANA")]


def test_codes_are_repaired_or_dropped(spark):
    book = spark.createDataFrame([(*row, 1) for row in BOOK], "format string, code string, label string, file_id bigint")
    nan = float("nan")
    rows = [dict(i94port=" nyc ", i94addr="ca ", i94cit=582.0, i94res=403.0, depdate=20550.0, i94bir=30.0, dtadfile="20160402", dtaddto="05012016"),
            dict(i94port="XXX", i94addr="QQ", i94cit=582.5, i94res=None, depdate=20540.0, i94bir=-1.0, dtadfile="20160231", dtaddto="D/S"),
            dict(i94port="CLG", i94addr=None, i94cit=999.0, i94res=582.0, arrdate=None, depdate=20550.0, i94bir=nan, dtadfile="201604021"),
            dict(i94port=None, i94addr="99", i94bir=0.0)]
    current = staged(spark, [raw_arrival(cicid=float(i), **row) for i, row in enumerate(rows)])
    got = {r.cicid: tuple(r)[1:11] for r in enrichment.conform_arrivals(current, book).collect()}
    day = datetime.date
    assert got == {
        0: ("NYC", "CA", 582.0, None, day(2016, 4, 1), day(2016, 4, 6), 5, 30.0, day(2016, 4, 2), day(2016, 5, 1)),
        1: (None, "99", None, None, day(2016, 4, 1), None, None, None, None, None),
        2: (None, None, None, 582.0, None, day(2016, 4, 6), None, None, None, None),
        3: (None, "99", None, None, day(2016, 4, 1), None, None, 0.0, None, None)}


def test_the_largest_open_airport_of_a_place_wins(spark):
    airports = [("K2", "small_airport", "Coeur d'Alene", "US-ID", "AAA"), ("K1", "small_airport", "COEUR D'ALENE ", "US-ID", None), ("K3", "closed", "Coeur d'Alene", "US-ID", "BBB"),
                ("K4", "heliport", "Town", "US-TX", None), ("K5", "balloonport", "Town", "US-TX", "CCC"), ("K6", "large_airport", "Town", "CA-TX", "DDD"),
                ("K7", "medium_airport", None, "US-TX", "EEE")]
    ports = [(0, "COE", "Coeur D''alene", " ID (BPS)"), (1, "TWN", "Town", "TX"), (2, "AAA", "Elsewhere", "ID"), (3, "NUL", None, None)]
    got = enrichment.port_airport_crosswalk(
        spark.createDataFrame(ports, "id bigint, port_code string, port_city string, port_state string"),
        spark.createDataFrame(airports, "ident string, type string, municipality string, iso_region string, iata_code string"))
    assert sorted(map(tuple, got.collect())) == [(0, "COE", 2, "K1", None), (1, "TWN", 2, "K4", None), (2, "AAA", 0, None, None), (3, "NUL", 0, None, None)]


def test_correlations_over_states(spark):
    """Ranks of the foreign-born figures are 1, 2.5, 2.5 and 4; of all arrivals 1, 2, 3 and 4."""
    states = spark.createDataFrame([("A", 100, 1), ("B", 100, 5), ("C", 100, 5), ("D", 100, 9), ("E", 0, 5), ("F", 100, None)],
                                   "state_code string, total_population bigint, foreign_born bigint")
    rows = [raw_arrival(cicid=float(10 * i + n), i94addr=a, i94visa=3.0 if a == "A" else 2.0) for i, a in enumerate("ABCDEF") for n in range(i + 1)]
    got = {r.purpose: tuple(r)[1:] for r in analyses.foreign_born_relationship(staged(spark, rows), states).collect()}
    assert got["all"] == (4, 10, pytest.approx(12 / (5 * 32) ** 0.5), pytest.approx(4.5 / (5 * 4.5) ** 0.5), pytest.approx(12 / (5 * 32) ** 0.5))
    assert got["business"] == (4, 0, None, None, None)
    assert got["student"][:2] == (4, 1) and got["student"][2] < 0
    alone = analyses.foreign_born_relationship(staged(spark, rows), states.where("state_code = 'A'")).collect()
    assert {tuple(r)[1:] for r in alone if r.purpose == "all"} == {(1, 1, None, None, None)}


def test_published_files_give_back_every_value(spark, tmp_path):
    odd = ["plain", " blanks ", "", None, 'a "quoted" word', "a,b;c", "line\nbreak", "back\\slash", "\\", '"', "''", "é", "-"]
    ports = spark.createDataFrame([(str(i), v, v, "x") for i, v in enumerate(odd)], "_c0 string, port_code string, port_city string, port_state string")
    write_published(ports, "port_codes", str(tmp_path / "ports.csv"))
    back = read_published(spark, str(tmp_path / "ports.csv"), "port_codes")
    assert back.columns == ports.columns and sorted(map(str, back.collect())) == sorted(map(str, ports.collect()))
    first = next((tmp_path / "ports.csv").glob("part-*.csv")).read_text().splitlines()[0]
    assert first.split(",")[0] in ("", '""') and first.endswith("port_code,port_city,port_state")


def test_types_inferred_from_a_text_file(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id;when;share;name\n1;2016-04-01;0.5;"a;b"\n2;2016-04-02;;c\n')
    got = scan_csv_inferred(spark, str(tmp_path / "t.csv"), sep=";")
    assert got.dtypes == [("id", "int"), ("when", "date"), ("share", "double"), ("name", "string")]
    assert [tuple(r) for r in got.collect()] == [(1, datetime.date(2016, 4, 1), 0.5, "a;b"), (2, datetime.date(2016, 4, 2), None, "c")]
