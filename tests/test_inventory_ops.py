from pyspark.sql import functions as F

from portolan.functions import sas_days_to_date
from portolan.functions.udf import sas_days_to_date_udf
from portolan.jobs import inputs
from portolan.operators.relational import sql_with_ctes, surrogate_id
from portolan.plans import analyses


def test_batch_udf_agrees_with_native_dates(spark, small_dir):
    raw = inputs.raw(spark, small_dir, "arrival_records").select("arrdate", "depdate")
    odd = spark.createDataFrame([(0.0, float("nan")), (None, -0.5), (20545.9, 1.0)], raw.schema)
    rows = raw.unionByName(odd)
    both = sas_days_to_date_udf(rows, "depdate", "via_udf").withColumn("native", sas_days_to_date("depdate"))
    assert both.where(~F.col("via_udf").eqNullSafe(F.col("native"))).count() == 0
    assert both.where(F.col("native").isNotNull()).count() > 0


def test_sql_over_named_frames_matches_plan(spark, small_dir):
    arrivals = inputs.arrivals(spark, small_dir)
    ports = inputs.ports(spark, small_dir, with_id=False)
    sql = """
        WITH per_port AS (SELECT port, count(*) AS n FROM {immigration} GROUP BY port)
        SELECT p.port AS port_of_entry, l.port_city AS city, sum(p.n) AS number_of_tourists
        FROM per_port p LEFT JOIN {port_locations} l ON l.port_code = p.port
        GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 5
    """
    spark.range(3).createOrReplaceTempView("immigration")
    via_sql = sql_with_ctes(spark, sql, {"immigration": arrivals, "port_locations": ports})
    assert spark.table("immigration").count() == 3
    spark.catalog.dropTempView("immigration")
    expected = analyses.busiest_ports(arrivals, ports)
    assert [tuple(r) for r in via_sql.collect()] == [tuple(r) for r in expected.collect()]


def test_row_ids_are_unique(spark):
    ids = [r.id for r in surrogate_id(spark.range(100, numPartitions=7).withColumnRenamed("id", "v")).collect()]
    assert len(set(ids)) == 100
