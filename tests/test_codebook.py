import datetime

import pytest

from portolan.plans import codebook

# A made-up code book in the shape of the real files: comments, mixed tabs,
# a block that ends on its own line, escaped quotes and notes in labels.
SAMPLE = """/* COUNTRY - a comment
   on two lines; with a semicolon and a quote ' */
  value i94cntyl
   901 =  'NORTHLAND, UPPER'
   902 =\t'INVALID: NOWHERE' ;
  value $i94prtl
   'QAA' = 'FIRST TOWN, AX      '
   'QAB' = 'O''HILL, BX (BPS)'
   'QAC' = 'NO COMMA CX'
   'QAD' = 'LONG FIELD, EAST SIDE, DX'
   'QE ' = 'TIGHT,EX'
   '007' = 'No PORT Code (7)'
   'QAF' = 'Collapsed (QAA) 01/20'
   'QAG' = '''QUOTED'' TOWN, GX'
;
value i94addrl
   'AX'='STATE A'
   '99'='Other' ;
/* PURPOSE - not a value block
   1 = Work
*/
"""


def _files(spark, text, file_id=1, received="2016-01-01 00:00:00"):
    return spark.createDataFrame(
        [(file_id, "f.sas", datetime.datetime.fromisoformat(received), text)],
        "file_id bigint, file_name string, received_at timestamp, content string")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_extract_code_lists(spark, line_end):
    rows = codebook.extract_code_lists(_files(spark, SAMPLE.replace("\n", line_end))).orderBy(
        "format", "pos").collect()
    assert len(rows) == 12
    by = {(r.format, r.code): r for r in rows}
    assert by[("i94cntyl", "901")].label == "NORTHLAND, UPPER"
    assert by[("$i94prtl", "QAB")].label == "O'HILL, BX (BPS)"
    assert by[("$i94prtl", "QE")].pos == 4
    assert by[("$i94prtl", "007")].label == "No PORT Code (7)"
    assert by[("i94addrl", "99")].label == "Other"
    assert by[("$i94prtl", "QAG")].label == "'QUOTED' TOWN, GX"
    assert not any(r.format.lower().startswith("purpose") for r in rows)


def test_port_labels_clean(spark):
    rows = {r.port_code: r for r in codebook.port_labels(
        codebook.extract_code_lists(_files(spark, SAMPLE.replace("\n", "\r\n")))).collect()}
    assert len(rows) == 8
    assert rows["QAA"].port_city == "FIRST TOWN" and rows["QAA"].port_state == "AX"
    assert rows["QAG"].port_city == "'QUOTED' TOWN" and rows["QAG"].port_state == "GX"
    assert rows["QAB"].port_city == "O'HILL" and rows["QAB"].port_state == "BX"
    assert rows["QAC"].port_state is None and rows["QAC"].port_city == "NO COMMA CX"
    assert rows["QAD"].port_state == "DX"
    assert rows["QE"].port_state == "EX"


def test_shipped_port_rows_keep_quirks(spark):
    rows = {r._c0: r for r in codebook.shipped_port_rows(_files(spark, SAMPLE)).collect()}
    assert rows[0].port_state == " AX" and rows[0].port_code == "QAA"
    assert rows[1].port_city == "O''HILL"
    assert rows[2].port_state == rows[2].port_city == "NO COMMA CX"
    assert rows[4].port_code == "QE "
    assert rows[5].port_code == "007"
    assert rows[7].port_city == "QUOTED'' TOWN" and rows[7].port_state == " GX"


def test_classify(spark):
    rows = {r.code: r.status for r in codebook.classify_entries(
        codebook.extract_code_lists(_files(spark, SAMPLE))).collect()}
    assert rows["902"] == "invalid" and rows["QAF"] == "collapsed"
    assert rows["007"] == "unassigned" and rows["QAA"] == "valid"


def test_number_lines(spark):
    text = "a\r\nb\tc \r\n\r\nlast\r\n"
    files = _files(spark, text)
    rows = codebook.number_lines(files, "content", ["file_id"], 1, 10).collect()
    assert [(r.line_no, r.text) for r in rows] == [(1, "b\tc "), (2, ""), (3, "last")]
    no_final = codebook.number_lines(_files(spark, "x\ny"), "content", ["file_id"]).collect()
    assert [r.text for r in no_final] == ["x", "y"]


def test_history_and_diff(spark):
    first = SAMPLE
    second = SAMPLE.replace("'QAC' = 'NO COMMA CX'\n", "").replace("TIGHT,EX", "TIGHT, EX2")
    third = SAMPLE
    files = (_files(spark, first, 1, "2016-01-01 00:00:00")
             .union(_files(spark, second, 2, "2016-02-01 00:00:00"))
             .union(_files(spark, third, 3, "2016-03-01 00:00:00")))
    entries = codebook.extract_code_lists(files)
    diff = {(r.file_id, r.code): r.change for r in codebook.code_book_diff(entries, files).collect()}
    assert diff == {(2, "QAC"): "removed", (2, "QE"): "relabelled", (3, "QAC"): "added",
                    (3, "QE"): "relabelled"}
    hist = codebook.port_label_history(entries, files).where("port_code = 'QAC'").orderBy("valid_from").collect()
    assert [(h.first_file_id, h.valid_to is None) for h in hist] == [(1, False), (3, True)]
    current = {r.code: r for r in codebook.current_code_book(entries, files).collect()}
    assert current["QE"].label == "TIGHT,EX" and current["QE"].file_id == 3


def test_port_file_round_trip(spark, tmp_path):
    from portolan.jobs import codebook as jobs

    files = _files(spark, SAMPLE.replace("\n", "\r\n"), 7)
    data_dir = tmp_path / "in"
    files.write.parquet(str(data_dir / "label_files.parquet"))
    out = str(tmp_path / "out")
    rows = {tuple(r) for r in jobs.export_port_locations_csv(spark, str(data_dir), out_dir=out).collect()}
    back = spark.read.csv(f"{out}/file_id=7", header=True, ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)
    assert back.columns == ["_c0", "port_code", "port_city", "port_state"]
    read = {(7, int(r._c0), r.port_code, r.port_city, r.port_state) for r in back.collect()}
    assert read == rows and len(rows) == 8
    assert (7, 0, "QAA", "FIRST TOWN", " AX") in read and (7, 4, "QE ", "TIGHT", "EX") in read
