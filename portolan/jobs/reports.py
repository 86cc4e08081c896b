"""Report jobs over staged arrivals, demographics, airports and temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.jobs import inputs
from portolan.jobs.staging import STAGED_CTES
from portolan.plans import reports
from portolan.session import output_root
from portolan.sources.files import is_committed, numbered_folders, sink_parquet
from portolan.specs import IMMIGRATION

_W = f"WITH {STAGED_CTES}"
_STAYS = """(SELECT visatype, CAST(depdate - arrdate AS INTEGER) AS stay FROM immigration
             WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate)"""

ADMISSION_NUMBER_REUSE_SQL = f"""{_W}
SELECT admnum, count(DISTINCT cicid) AS records FROM immigration
WHERE admnum IS NOT NULL AND admnum <> 0 GROUP BY admnum HAVING count(DISTINCT cicid) >= 2
"""

AGE_BIRTH_YEAR_MISMATCH_SQL = f"""{_W}
SELECT cicid, year, bir, biryear, year - biryear - bir AS difference FROM immigration
WHERE year IS NOT NULL AND bir IS NOT NULL AND biryear IS NOT NULL AND year - biryear <> bir
"""

AIRLINE_SHARE_BY_PORT_SQL = f"""{_W},
c AS (SELECT port, airline, count(*) AS arrivals FROM immigration WHERE airline IS NOT NULL GROUP BY 1, 2)
SELECT port, airline, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY port) AS share FROM c
"""

AIRPORT_TYPES_BY_REGION_SQL = """
SELECT iso_region, type, count(*) AS airports FROM airport_codes GROUP BY 1, 2
"""

ARRIVAL_AGE_BANDS_SQL = f"""{_W}
SELECT CASE WHEN bir IS NULL OR isnan(bir) OR bir < 0 THEN 'unknown'
            WHEN floor(bir) <= 17 THEN '0-17' WHEN floor(bir) <= 29 THEN '18-29'
            WHEN floor(bir) <= 44 THEN '30-44' WHEN floor(bir) <= 64 THEN '45-64' ELSE '65+' END AS band,
       visa, count(*) AS arrivals
FROM immigration GROUP BY 1, 2
"""

ARRIVALS_BY_MODE_MONTH_SQL = f"""{_W}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, mode, count(*) AS arrivals
FROM immigration GROUP BY 1, 2, 3
"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = f"""{_W},
pop AS (SELECT state_code, CAST(sum(tp) AS BIGINT) AS population
        FROM (SELECT city, state_code, max(total_population) AS tp FROM demographics GROUP BY 1, 2) c
        GROUP BY 1),
a AS (SELECT addr, count(*) AS arrivals FROM immigration GROUP BY 1)
SELECT a.addr, a.arrivals, pop.population, a.arrivals * 100000 / pop.population AS per_100k
FROM a JOIN pop ON pop.state_code = a.addr WHERE pop.population > 0
"""

ARRIVALS_BY_WEEKDAY_SQL = f"""{_W},
c AS (SELECT CAST(isodow(arrdate) AS INTEGER) AS weekday, mode, count(*) AS arrivals
      FROM immigration WHERE arrdate IS NOT NULL GROUP BY 1, 2)
SELECT weekday, mode, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY mode) AS share FROM c
"""

DAILY_PORT_ARRIVALS_ROLLING_SQL = f"""{_W},
d AS (SELECT port, arrdate, count(*) AS arrivals FROM immigration WHERE arrdate IS NOT NULL GROUP BY 1, 2)
SELECT port, arrdate, arrivals,
       sum(arrivals) OVER (PARTITION BY port ORDER BY arrdate
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS arrivals_7d
FROM d
"""

DEPARTURE_BEFORE_ARRIVAL_SQL = f"""{_W}
SELECT cicid, port, arrdate, depdate, CAST(arrdate - depdate AS INTEGER) AS days_early
FROM immigration WHERE depdate < arrdate
"""

DISTINCT_TEMPERATURE_COUNTRIES_SQL = """
SELECT DISTINCT "Country" AS country FROM city_temperatures
"""

DUPLICATE_ARRIVAL_REPORT_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL),
i AS (SELECT cicid, sum(copies) AS rows, count(*) AS versions FROM c GROUP BY cicid)
SELECT CAST(sum(rows) AS BIGINT) AS total_rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_ids,
       CAST(coalesce(sum(versions) FILTER (WHERE versions >= 2), 0) AS BIGINT) AS conflicting_rows
FROM i
"""

FLIGHTS_PER_AIRLINE_MONTH_SQL = f"""{_W}
SELECT airline, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       count(DISTINCT CASE WHEN fltno IS NOT NULL AND fltno <> 'LAND'
                           THEN fltno || '|' || coalesce(CAST(arrdate AS VARCHAR), '~') END) AS flights,
       count(*) AS arrivals
FROM immigration WHERE airline IS NOT NULL GROUP BY 1, 2, 3
"""

GENDER_MIX_BY_VISA_SQL = f"""{_W}
SELECT visatype, count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender <> 'M' AND gender <> 'F') AS other,
       count(*) FILTER (WHERE gender IS NULL) AS unknown
FROM immigration GROUP BY visatype
"""

LATE_FILING_REPORT_SQL = f"""{_W},
f AS (SELECT arrdate, CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
                           THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed
      FROM immigration WHERE arrdate IS NOT NULL)
SELECT CAST(year(arrdate) AS INTEGER) AS year, CAST(month(arrdate) AS INTEGER) AS month,
       count(*) AS arrivals, count(*) FILTER (WHERE filed - arrdate > 30) AS late,
       count(*) FILTER (WHERE filed IS NULL) AS unknown,
       (count(*) FILTER (WHERE filed - arrdate > 30)) / count(*) AS late_share
FROM f GROUP BY 1, 2
"""

OVERSTAY_REPORT_SQL = f"""{_W},
f AS (SELECT visatype, depdate, CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                                     THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS lim
      FROM immigration)
SELECT visatype, count(*) AS with_limit, count(*) FILTER (WHERE depdate > lim) AS overstays,
       (count(*) FILTER (WHERE depdate > lim)) / count(*) AS overstay_share
FROM f WHERE lim IS NOT NULL GROUP BY visatype
"""

PEAK_MONTH_BY_CITIZENSHIP_SQL = f"""{_W},
m AS (SELECT cit, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS n
      FROM immigration WHERE cit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY cit ORDER BY n DESC, year, month) AS rk,
             sum(n) OVER (PARTITION BY cit) AS total FROM m)
SELECT cit, CAST(total AS BIGINT) AS arrivals, year AS peak_year, month AS peak_month, n AS peak_arrivals,
       n / total AS peak_share
FROM r WHERE rk = 1
"""

PORT_MONTH_OVER_MONTH_SQL = f"""{_W},
m AS (SELECT port, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS arrivals
      FROM immigration WHERE port IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, year * 12 + month - 1 AS mi FROM m),
s AS (SELECT min(mi) AS first_mi FROM k),
j AS (SELECT k.port, k.year, k.month, k.arrivals,
             CASE WHEN k.mi = s.first_mi THEN NULL ELSE coalesce(p.arrivals, 0) END AS prev_arrivals
      FROM k CROSS JOIN s LEFT JOIN k p ON p.port = k.port AND p.mi = k.mi - 1)
SELECT port, year, month, arrivals, CAST(prev_arrivals AS BIGINT) AS prev_arrivals,
       CASE WHEN prev_arrivals > 0 THEN (arrivals - prev_arrivals) / prev_arrivals END AS change_share
FROM j
"""

RESIDENCE_DIFFERS_FROM_CITIZENSHIP_SQL = f"""{_W}
SELECT cit, count(*) AS arrivals,
       count(*) FILTER (WHERE res IS NOT NULL AND res <> cit) AS differing,
       (count(*) FILTER (WHERE res IS NOT NULL AND res <> cit)) / count(*) AS differing_share
FROM immigration WHERE cit IS NOT NULL GROUP BY cit
"""

STATE_PURPOSE_MIX_SQL = f"""{_W},
c AS (SELECT addr, count(*) AS arrivals, count(*) FILTER (WHERE visa = 1) AS business,
             count(*) FILTER (WHERE visa = 2) AS pleasure, count(*) FILTER (WHERE visa = 3) AS student
      FROM immigration WHERE addr IS NOT NULL GROUP BY addr)
SELECT addr, arrivals, business, pleasure, student, business / arrivals AS business_share,
       pleasure / arrivals AS pleasure_share, student / arrivals AS student_share
FROM c
"""

STAY_LENGTH_BY_VISA_SQL = f"""{_W}
SELECT visatype, count(*) AS stays, avg(stay) AS mean_days,
       quantile_cont(stay, 0.5) AS median_days, max(stay) AS max_days
FROM {_STAYS} s GROUP BY visatype
"""

STAY_LENGTH_BANDS_SQL = f"""{_W}
SELECT CASE WHEN arrdate IS NULL OR depdate IS NULL OR depdate < arrdate THEN 'unknown'
            WHEN depdate - arrdate <= 3 THEN '0-3' WHEN depdate - arrdate <= 7 THEN '4-7'
            WHEN depdate - arrdate <= 14 THEN '8-14' WHEN depdate - arrdate <= 30 THEN '15-30'
            WHEN depdate - arrdate <= 90 THEN '31-90' WHEN depdate - arrdate <= 180 THEN '91-180'
            ELSE '181+' END AS band,
       visa, count(*) AS arrivals
FROM immigration GROUP BY 1, 2
"""

STAY_QUANTILES_BY_CITIZENSHIP_SQL = f"""{_W}
SELECT cit, count(*) AS stays, quantile_cont(stay, 0.5) AS median_days, quantile_cont(stay, 0.9) AS p90_days,
       max(stay) AS max_days
FROM (SELECT cit, CAST(depdate - arrdate AS INTEGER) AS stay FROM immigration
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate AND cit IS NOT NULL) s
GROUP BY cit
"""

TOP_PORTS_PER_MONTH_SQL = f"""{_W},
c AS (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, port, count(*) AS arrivals
      FROM immigration WHERE port IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, port) AS INTEGER) AS rank
      FROM c)
SELECT year, month, rank, port, arrivals FROM r WHERE rank <= 3
"""

VISA_PURPOSE_CONFLICTS_SQL = f"""{_W},
c AS (SELECT visatype, visa, count(*) AS n FROM immigration
      WHERE visatype IS NOT NULL AND visa IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY visatype ORDER BY n DESC, visa) AS rk,
             sum(n) OVER (PARTITION BY visatype) AS total FROM c)
SELECT visatype, CAST(total AS BIGINT) AS arrivals, visa AS main_visa, CAST(total - n AS BIGINT) AS conflicting,
       (total - n) / total AS conflict_share
FROM r WHERE rk = 1
"""

STATE_POPULATION_SUMMARY_SQL = f"""{_W},
c AS (SELECT city, state_code, max(total_population) AS tp, max(foreign_born) AS fb,
             max(num_veterans) AS nv FROM demographics GROUP BY 1, 2)
SELECT state_code, count(*) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
       CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(nv) AS BIGINT) AS num_veterans
FROM c GROUP BY state_code
"""

CITY_RACE_SHARES_SQL = f"""{_W},
r AS (SELECT DISTINCT city, state, male_population, female_population, total_population,
             average_household_size, num_veterans, foreign_born, state_code, race, "count"
      FROM demographics),
pr AS (SELECT city, state_code, race, max("count") AS "count" FROM r GROUP BY 1, 2, 3),
pc AS (SELECT city, state_code, max(total_population) AS total_population FROM r GROUP BY 1, 2)
SELECT pr.city, pr.state_code, pr.race, pr."count", pc.total_population,
       CASE WHEN pc.total_population <> 0 THEN pr."count" / pc.total_population END AS share
FROM pr LEFT JOIN pc ON pc.city IS NOT DISTINCT FROM pr.city
                    AND pc.state_code IS NOT DISTINCT FROM pr.state_code
"""

TEMPERATURE_MONTHLY_CLIMATOLOGY_SQL = f"""{_W}
SELECT city, CAST(month("timestamp") AS INTEGER) AS month, avg(average_temperature) AS mean_temperature,
       count(*) AS observations
FROM temperature WHERE "timestamp" IS NOT NULL AND average_temperature IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_YEARLY_TREND_SQL = f"""{_W}
SELECT city, CAST(year("timestamp") AS INTEGER) AS year, avg(average_temperature) AS mean_temperature,
       count(*) AS observations
FROM temperature WHERE "timestamp" IS NOT NULL AND average_temperature IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT month("timestamp")) = 12
"""

_ORDER_ALL = ", ".join(f'"{c}" ASC NULLS FIRST' for c in IMMIGRATION.names)

UPSERT_ARRIVAL_CORRECTIONS_SQL = f"""{_W}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid
                               ORDER BY dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, {_ORDER_ALL}) AS rn
  FROM immigration) t
WHERE rn = 1
"""


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.arrivals(spark, data_dir)


def admission_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers carried by more than one arrival record id."""
    return reports.admission_number_reuse(_arrivals(spark, data_dir))


def age_birth_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals whose stated age disagrees with arrival year minus birth year."""
    return reports.age_birth_year_mismatch(_arrivals(spark, data_dir))


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the arrivals with a known carrier at every port."""
    return reports.airline_share_by_port(_arrivals(spark, data_dir))


def airport_types_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of airports of each type per region."""
    return reports.airport_types_by_region(inputs.raw(spark, data_dir, "airport_codes"))


def approx_distinct_admissions_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct admission numbers per port."""
    return reports.approx_distinct_admissions_by_port(_arrivals(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay per admission class."""
    return reports.approx_stay_quantiles(_arrivals(spark, data_dir))


def approx_top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers bringing at least 1% of the arrivals with a known carrier."""
    return reports.approx_top_airlines(_arrivals(spark, data_dir))


def arrival_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per age band and purpose category."""
    return reports.arrival_age_bands(_arrivals(spark, data_dir))


def arrivals_by_mode_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per month and travel mode."""
    return reports.arrivals_by_mode_month(_arrivals(spark, data_dir))


def arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per 100,000 residents of each destination state."""
    return reports.arrivals_per_capita_by_state(_arrivals(spark, data_dir),
                                                inputs.demographics(spark, data_dir, with_id=False))


def arrivals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per weekday and travel mode, with the weekday's share of the mode."""
    return reports.arrivals_by_weekday(_arrivals(spark, data_dir))


def daily_port_arrivals_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per port with a trailing seven-day total."""
    return reports.daily_port_arrivals_rolling(_arrivals(spark, data_dir))


def departure_before_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged arrivals whose departure date lies before their arrival date."""
    return reports.departure_before_arrival(_arrivals(spark, data_dir))


def distinct_temperature_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct country values of the temperature series, as exact text."""
    return reports.distinct_temperature_countries(inputs.raw(spark, data_dir, "city_temperatures"))


def duplicate_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and record ids delivered with different content."""
    return reports.duplicate_arrival_report(inputs.raw(spark, data_dir, "arrival_records"))


def flights_per_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights and arrivals per carrier and month."""
    return reports.flights_per_airline_month(_arrivals(spark, data_dir))


def gender_mix_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex of arrivals per admission class."""
    return reports.gender_mix_by_visa(_arrivals(spark, data_dir))


def late_filing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month, records filed more than 30 days after arrival."""
    return reports.late_filing_report(_arrivals(spark, data_dir))


def overstay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission class, travellers who left after their admitted-until date."""
    return reports.overstay_report(_arrivals(spark, data_dir))


def peak_month_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citizenship country, the month with the most arrivals and its share."""
    return reports.peak_month_by_citizenship(_arrivals(spark, data_dir))


def port_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per port with the change from the previous month."""
    return reports.port_month_over_month(_arrivals(spark, data_dir))


def residence_differs_from_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citizenship country, arrivals residing in another country."""
    return reports.residence_differs_from_citizenship(_arrivals(spark, data_dir))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay statistics per admission class."""
    return reports.stay_length_by_visa(_arrivals(spark, data_dir))


def stay_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per length-of-stay band and purpose category."""
    return reports.stay_length_bands(_arrivals(spark, data_dir))


def state_purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination state, arrivals of each purpose category and their shares."""
    return reports.state_purpose_mix(_arrivals(spark, data_dir))


def stay_quantiles_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile length of stay per citizenship country."""
    return reports.stay_quantiles_by_citizenship(_arrivals(spark, data_dir))


def top_ports_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest ports of each month."""
    return reports.top_ports_per_month(_arrivals(spark, data_dir))


def visa_purpose_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission class, its main purpose category and the arrivals that carry another."""
    return reports.visa_purpose_conflicts(_arrivals(spark, data_dir))


def state_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population figures per state, counting each city once."""
    return reports.state_population_summary(inputs.demographics(spark, data_dir, with_id=False))


def city_race_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each race in each city's population."""
    return reports.city_race_shares(inputs.demographics(spark, data_dir, with_id=False))


def temperature_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run mean temperature per US city and calendar month."""
    return reports.temperature_monthly_climatology(inputs.temperature(spark, data_dir))


def temperature_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean temperature per US city for complete years."""
    return reports.temperature_yearly_trend(inputs.temperature(spark, data_dir))


# Record ids per range of the merged arrival table. Ids are handed out in
# arrival order, so a monthly delivery falls into a few neighbouring ranges.
ID_RANGE_WIDTH = 1_000_000


def id_range(width: int = ID_RANGE_WIDTH):
    """The range a record id falls in; -1 for a missing or NaN id."""
    cicid = F.nanvl(F.col("cicid"), F.lit(None).cast("double"))
    return F.coalesce(F.floor(cicid / F.lit(width)).cast("bigint"), F.lit(-1).cast("bigint"))


def current_range_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of the current copy of every range: the latest committed merge that wrote it."""
    latest = {}
    for m in numbered_folders(spark, table_dir, "merge"):
        merge_dir = f"{table_dir.rstrip('/')}/merge={m}"
        for r in numbered_folders(spark, merge_dir, "id_range", committed=False):
            latest[r] = f"{merge_dir}/id_range={r}"
    return latest


def read_current_ranges(spark: SparkSession, table_dir: str,
                        ranges: set[int] | None = None) -> DataFrame | None:
    """The current rows of ``ranges`` (all ranges if None), or None if there are none."""
    folders = current_range_folders(spark, table_dir)
    chosen = [f for r, f in sorted(folders.items()) if ranges is None or r in ranges]
    return spark.read.parquet(*chosen) if chosen else None


def table_range_width(spark: SparkSession, table_dir: str, wanted: int) -> int:
    """The range width a merged table was begun with; a new table is begun with ``wanted``."""
    path = f"{table_dir.rstrip('/')}/range_width"
    if not is_committed(spark, path):
        sink_parquet(spark.createDataFrame([(wanted,)], "width int"), path)
    return spark.read.parquet(path).first()["width"]


def merge_latest_filings(spark: SparkSession, table_dir: str, delivery: DataFrame,
                         range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Merge ``delivery`` into the table at ``table_dir``: one current row per record id.

    The table is split into record-id ranges and kept copy-on-write: a merge
    reads only the current copies of the ranges the delivery touches,
    combines them with the delivery under the latest-filing rule and writes
    those ranges, and only those, into a new numbered merge folder. Ranges
    the delivery does not touch are neither read nor shuffled nor written.
    The current table is the latest committed copy of every range; a merge
    that did not commit is ignored, and the next one takes a fresh number.
    The rule picks the same row whatever the order of deliveries, so merging
    a delivery again, or after an interrupted run, gives the same rows. A
    table keeps the ``range_width`` it was begun with. ``delivery`` is read
    more than once and may hold repeats.
    """
    range_width = table_range_width(spark, table_dir, range_width)
    touched = {r[0] for r in delivery.select(id_range(range_width).alias("r")).distinct().collect()}
    current = read_current_ranges(spark, table_dir, touched)
    combined = delivery if current is None else current.unionByName(delivery)
    # One deal, in id order, both brings the filings of an id together and keeps the files of a range few.
    dealt = combined.withColumns({"id_range": id_range(range_width), "whole_id": F.floor("cicid")}).repartitionByRange("id_range", "whole_id")
    merged = reports.first_in_filing_order(dealt, "id_range", "whole_id", "cicid").drop("whole_id")
    nxt = max(numbered_folders(spark, table_dir, "merge", committed=False), default=-1) + 1
    sink_parquet(merged, f"{table_dir.rstrip('/')}/merge={nxt}", partition_by=["id_range"])
    current = read_current_ranges(spark, table_dir)
    return current if current is not None else spark.createDataFrame([], delivery.schema)


def upsert_arrival_corrections(spark: SparkSession, data_dir: str,
                               table_dir: str | None = None) -> DataFrame:
    """Merge the staged arrivals into a table with one current row per record id."""
    path = table_dir or f"{output_root(spark, data_dir)}/current_arrivals"
    filings = inputs.filings(spark, data_dir)
    # Adding 0 turns -0.0 into 0.0, as the deduplication of staged arrivals does.
    plain = {c: F.col(c) + F.lit(0.0) for c, kind in filings.dtypes if kind == "double"}
    return merge_latest_filings(spark, path, filings.withColumns(plain))
