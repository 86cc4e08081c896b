import pytest
from pyspark.sql import functions as F

from portolan.jobs import warehouse as jobs
from portolan.plans import warehouse
from portolan.specs import PORT_LOCATIONS


def test_second_append_doubles_rows(spark, small_dir):
    first = {r.table_name: r for r in jobs.load_warehouse_tables(spark, small_dir).collect()}
    assert all(r.rows_loaded == r.rows_in_table > 0 for r in first.values())
    again = {r.table_name: r for r in jobs.append_staged_tables(spark, small_dir).collect()}
    for name, row in again.items():
        assert row.rows_in_table == 2 * first[name].rows_in_table


def test_build_is_repeatable(spark, small_dir):
    one = sorted(tuple(r) for r in jobs.build_warehouse(spark, small_dir).collect())
    two = sorted(tuple(r) for r in jobs.build_warehouse(spark, small_dir).collect())
    assert one == two and all(r[2] for r in one)


def test_load_rejects_wrong_column_count(spark, small_dir, tmp_path):
    db = "portolan_test_widths"
    warehouse.reset_tables(spark, db, str(tmp_path))
    short = spark.createDataFrame([(1, "ABC", "City")], "id bigint, port_code string, port_city string")
    with pytest.raises(ValueError):
        warehouse.load_table(spark, db, PORT_LOCATIONS, short)


def test_load_rejects_over_wide_values_and_adds_nothing(spark, tmp_path):
    db = "portolan_test_widths2"
    warehouse.reset_tables(spark, db, str(tmp_path))
    wide = spark.createDataFrame([(1, "ABCD", "City", " ST"), (2, "ABC", "Town", " ST")],
                                 "id bigint, port_code string, port_city string, port_state string")
    with pytest.raises(Exception):
        warehouse.load_table(spark, db, PORT_LOCATIONS, wide)
    assert spark.table(f"{db}.port_locations").count() == 0
    ok = wide.where(F.length("port_code") <= 3)
    assert warehouse.load_table(spark, db, PORT_LOCATIONS, ok) == 1
