import datetime

from portolan.functions import cast_int, integer_text, parse_mmddyyyy, parse_yyyymmdd, sas_days_to_date, title_case


def test_sas_days_to_date(spark):
    df = spark.createDataFrame([(20545.0,), (20545.9,), (-0.5,), (0.0,), (None,), (float("nan"),)], "d double")
    got = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    day = datetime.date(2016, 4, 1)
    assert got == [day, day, datetime.date(1959, 12, 31), None, None, None]


def test_sas_days_zero_kept_when_asked(spark):
    df = spark.createDataFrame([(0.0,)], "d double")
    assert df.select(sas_days_to_date("d", zero_as_null=False)).first()[0] == datetime.date(1960, 1, 1)


def test_cast_int_drops_fraction_and_bad_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.7",), ("x",), ("",), ("1234.0",), ("99999999999",)], "s string")
    assert [r[0] for r in df.select(cast_int("s")).collect()] == [12, 12, None, None, 1234, None]


def test_title_case(spark):
    df = spark.createDataFrame([("AB/CD EF",), ("AB-CD",), ("o'hill  x",)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == ["Ab/cd Ef", "Ab-cd", "O'hill  X"]


def test_integer_text(spark):
    df = spark.createDataFrame([(582.0,), (582.5,), (None,), (float("nan"),), (60.0,)], "c double")
    assert [r[0] for r in df.select(integer_text("c")).collect()] == ["582", None, None, None, "60"]


def test_text_dates(spark):
    df = spark.createDataFrame([("20160230", "D/S"), ("20160131", "02292016"), (None, "1231201"),
                                ("2016013", "13012016")], "a string, b string")
    got = df.select(parse_yyyymmdd("a"), parse_mmddyyyy("b")).collect()
    assert [tuple(r) for r in got] == [
        (None, None), (datetime.date(2016, 1, 31), datetime.date(2016, 2, 29)), (None, None), (None, None)]


def test_no_python_evaluation_in_staging(spark, small_dir):
    from portolan.jobs import inputs

    plan = inputs.arrivals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
