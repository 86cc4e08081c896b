"""Jobs over current arrival records: presence, publication, deliveries and missing departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.jobs import inputs
from portolan.jobs.reports import UPSERT_ARRIVAL_CORRECTIONS_SQL
from portolan.plans import reports, visits
from portolan.session import output_root
from portolan.sources.files import sink_parquet, stored
from portolan.specs import ARRIVAL_RAW_TO_STAGED

VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH stays AS (SELECT addr, arrdate, depdate FROM ({UPSERT_ARRIVAL_CORRECTIONS_SQL}) u WHERE depdate >= arrdate),
days AS (SELECT addr, unnest(generate_series(arrdate, depdate, INTERVAL 1 DAY)) AS day FROM stays)
SELECT addr, CAST(day AS DATE) AS day, count(*) AS visitors FROM days GROUP BY 1, 2
"""

PUBLIC_ARRIVALS_RELEASE_SQL = f"""
WITH c AS (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, cit, addr, visa
           FROM ({UPSERT_ARRIVAL_CORRECTIONS_SQL}) u),
one AS (SELECT *, count(*) OVER (PARTITION BY year, month, cit, addr, visa) AS n FROM c),
two AS (SELECT *, count(*) OVER (PARTITION BY year, month, cit, visa) AS m FROM one WHERE n < {visits.MIN_GROUP}),
three AS (SELECT *, count(*) OVER (PARTITION BY year, month, visa) AS k FROM two WHERE m < {visits.MIN_GROUP})
SELECT DISTINCT 1 AS level, year, month, cit, addr, visa, n AS arrivals FROM one WHERE n >= {visits.MIN_GROUP}
UNION ALL SELECT DISTINCT 2, year, month, cit, NULL, visa, m FROM two WHERE m >= {visits.MIN_GROUP}
UNION ALL SELECT DISTINCT 3, year, month, NULL, NULL, visa, k FROM three WHERE k >= {visits.MIN_GROUP}
"""

_KEPT = ", ".join(f'"{raw}"' for raw, _ in ARRIVAL_RAW_TO_STAGED)

REPLAY_MONTHLY_DELIVERIES_SQL = f"""
WITH first AS (SELECT cicid, min(coalesce(substr(dtadfile, 1, 6), '')) AS delivery FROM arrival_records GROUP BY 1),
raw_rows AS (SELECT substr(dtadfile, 1, 6) AS delivery, count(*) AS delivered FROM arrival_records GROUP BY 1),
kept AS (SELECT substr(d.dtadfile, 1, 6) AS delivery, count(*) AS records, count(DISTINCT d.cicid) AS ids,
                count(DISTINCT d.cicid) FILTER (f.delivery = coalesce(substr(d.dtadfile, 1, 6), '')) AS new_ids
         FROM (SELECT DISTINCT {_KEPT} FROM arrival_records) d JOIN first f ON f.cicid = d.cicid GROUP BY 1)
SELECT k.delivery, r.delivered, k.records, k.new_ids, k.ids - k.new_ids AS replaced_ids,
       CAST(sum(k.new_ids) OVER (ORDER BY k.delivery NULLS FIRST) AS BIGINT) AS table_rows
FROM kept k JOIN raw_rows r ON r.delivery IS NOT DISTINCT FROM k.delivery
"""


def current_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per arrival record: the latest filing."""
    return reports.latest_filing_per_record(inputs.filings(spark, data_dir))


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors are in each destination state on each day."""
    return visits.visitors_present_by_day(current_arrivals(spark, data_dir))


def public_arrivals_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrival counts that show no group of fewer than ten travellers.

    The released groups are written to ``released``. How many records they
    hold and how many had to be withheld goes to ``coverage`` beside it.
    """
    base = out_dir or f"{output_root(spark, data_dir)}/public_release"
    groups = stored(visits.public_release(current_arrivals(spark, data_dir)), f"{base}/groups")
    held = lambda c: F.coalesce(F.sum(F.when(c, F.col("arrivals"))), F.lit(0))
    sink_parquet(groups.agg(held(F.col("level").isNotNull()).alias("released"), held(F.col("level").isNull()).alias("withheld")), f"{base}/coverage")
    return stored(groups.where("level is not null"), f"{base}/released")


def replay_monthly_deliveries(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replay all deliveries into a table of current records and report what each one changed.

    The table at ``table_dir`` is written anew, so a second replay gives the
    same table and report. To merge one more delivery into a kept table, use
    ``reports.merge_latest_filings``, which picks the same rows.
    """
    sink_parquet(current_arrivals(spark, data_dir), table_dir or f"{output_root(spark, data_dir)}/replayed_arrivals")
    return visits.delivery_changes(inputs.raw(spark, data_dir, "arrival_records"))


def estimate_missing_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated departures for travellers who have none recorded."""
    return visits.estimate_missing_departures(current_arrivals(spark, data_dir))
