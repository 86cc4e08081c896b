"""Raw tables read from comma files, and reports over tables staged before."""

import pytest

from portolan.jobs import analyses, inputs, staging
from portolan.sources.raw import SEPARATORS, SOURCE_CONF
from tests.compare import normalise

# Headers as cities' figures are published with them.
PUBLISHED = {"city_demographics": [
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"]}


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name, job, odd_text", [
    ("port_codes", staging.stage_port_locations, "port_city"),
    ("airport_codes", staging.stage_airport_codes, "name"),
    ("city_temperatures", staging.stage_temperature, "City"),
    ("city_demographics", staging.stage_demographics, "city")])
def test_comma_files_stage_like_parquet(spark, small_dir, tmp_path, name, job, odd_text):
    raw = inputs.raw(spark, small_dir, name)
    # Made-up row with quotes and both separators inside a value.
    odd = raw.limit(1).selectExpr(
        *[f"'A \"b\", c; d' AS `{c}`" if c == odd_text else f"`{c}`" for c in raw.columns])
    both = raw.unionByName(odd)
    both.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    headers = PUBLISHED.get(name, raw.columns)
    order = [h.replace(" ", "_").replace("-", "_") for h in headers]
    both.select(*order).toDF(*headers).write.csv(
        str(tmp_path / f"{name}.csv"), header=True, sep=SEPARATORS.get(name, ","), quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    expected = _rows(job(spark, str(tmp_path / "in")))
    spark.conf.set(f"{SOURCE_CONF}.{name}", str(tmp_path / f"{name}.csv"))
    try:
        assert _rows(job(spark, str(tmp_path / "elsewhere"))) == expected
    finally:
        spark.conf.unset(f"{SOURCE_CONF}.{name}")
    assert len(expected) > 0


def test_reports_read_staged_tables_when_told_to(spark, small_dir, tmp_path):
    reports = [analyses.top_ports, analyses.state_arrivals_vs_foreign_born, analyses.city_arrivals_vs_foreign_born]
    from_raw = [_rows(report(spark, small_dir)) for report in reports]
    staging.write_staged_tables(spark, small_dir, str(tmp_path))
    spark.conf.set(inputs.STAGED_CONF, str(tmp_path))
    try:
        assert [_rows(report(spark, "/no/raw/tables")) for report in reports] == from_raw
        plan = analyses.top_ports(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(inputs.STAGED_CONF)
    assert "admnum" not in plan and "cicid" not in plan
