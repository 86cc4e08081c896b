"""Enrichment jobs: decoded codes, places, airports, temperatures and populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.jobs import inputs
from portolan.jobs.codebook import CURRENT_CODE_BOOK_SQL
from portolan.jobs.reports import UPSERT_ARRIVAL_CORRECTIONS_SQL
from portolan.jobs.staging import STAGED_CTES
from portolan.plans import codebook, enrichment
from portolan.plans.reports import latest_filing_per_record, settle
from portolan.session import output_root
from portolan.sources.files import sink_parquet, stored, written
from portolan.specs import IMMIGRATION

_ARRIVAL_COLS = ", ".join(f'i."{c}"' for c in IMMIGRATION.names)


def _int_text(col: str) -> str:
    return f"CASE WHEN {col} = floor({col}) THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) END"


_WITH_BOOK = f"WITH {STAGED_CTES}, book AS ({CURRENT_CODE_BOOK_SQL})"

DECODE_ARRIVAL_CODES_SQL = f"""
{_WITH_BOOK}
SELECT {_ARRIVAL_COLS},
       c.label AS cit_label, r.label AS res_label, m.label AS mode_label, a.label AS addr_label,
       CASE i.visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_label
FROM immigration i
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94cntyl') c ON c.code = {_int_text('i.cit')}
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94cntyl') r ON r.code = {_int_text('i.res')}
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94model') m ON m.code = {_int_text('i.mode')}
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94addrl') a ON a.code = i.addr
"""

BUCKET_UNKNOWN_STATES_SQL = f"""
{_WITH_BOOK},
valid AS (SELECT DISTINCT code FROM book WHERE format = 'i94addrl' AND code <> '99')
SELECT addr, CASE WHEN addr IS NULL THEN NULL
                  WHEN addr IN (SELECT code FROM valid) THEN addr ELSE '99' END AS state_bucket,
       count(*) AS arrivals
FROM immigration GROUP BY addr
"""

TOP_CITIZENSHIP_COUNTRIES_SQL = f"""
{_WITH_BOOK},
t AS (SELECT cit, count(*) AS arrivals FROM immigration WHERE cit IS NOT NULL GROUP BY cit
      ORDER BY arrivals DESC, cit ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, cit ASC) AS INTEGER) AS rank, t.cit,
       b.label AS country, t.arrivals
FROM t LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94cntyl') b
  ON b.code = {_int_text('t.cit')}
"""

QUARANTINE_BAD_ARRIVALS_SQL = f"""
{_WITH_BOOK},
r AS (SELECT {_ARRIVAL_COLS},
        CASE WHEN i.port IS NULL OR i.port NOT IN (SELECT port_code FROM port_locations
                                                   WHERE port_code IS NOT NULL) THEN 'unknown_port'
             WHEN i.arrdate IS NULL THEN 'no_arrival_date'
             WHEN i.depdate < i.arrdate THEN 'departure_before_arrival'
             WHEN i.addr IS NOT NULL AND i.addr NOT IN (SELECT code FROM book WHERE format = 'i94addrl')
               THEN 'unknown_state'
        END AS reason
      FROM immigration i)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_PLACES_SQL = """
SELECT port_code, arg_min_null(port_city, id) AS port_city, arg_min_null(port_state, id) AS port_state
FROM port_locations GROUP BY port_code
"""

ARRIVALS_ENRICHED_SQL = f"""
{_WITH_BOOK},
places AS ({_PLACES_SQL}),
pop AS (SELECT state_code, CAST(sum(tp) AS BIGINT) AS state_population
        FROM (SELECT city, state_code, max(total_population) AS tp FROM demographics GROUP BY 1, 2) c
        GROUP BY state_code)
SELECT {_ARRIVAL_COLS}, p.port_city, p.port_state, b.label AS citizenship, pop.state_population
FROM immigration i
LEFT JOIN places p ON p.port_code = i.port
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94cntyl') b ON b.code = {_int_text('i.cit')}
LEFT JOIN pop ON pop.state_code = i.addr
"""

_AIRPORT_PER_CODE_SQL = """
SELECT iata_code, arg_min_null(ident, ident) AS airport_ident, arg_min_null(name, ident) AS airport_name,
       arg_min_null(municipality, ident) AS airport_municipality
FROM airport_code GROUP BY iata_code
"""

ARRIVALS_WITH_AIRPORT_SQL = f"""
WITH {STAGED_CTES}, a AS ({_AIRPORT_PER_CODE_SQL})
SELECT {_ARRIVAL_COLS}, a.airport_ident, a.airport_name, a.airport_municipality
FROM immigration i LEFT JOIN a ON a.iata_code = i.port
"""

PORTS_WITH_AIRPORT_SQL = f"""
WITH {STAGED_CTES}, a AS ({_AIRPORT_PER_CODE_SQL})
SELECT p.id, p.port_code, p.port_city, p.port_state, a.airport_ident, a.airport_name,
       a.airport_municipality
FROM port_locations p LEFT JOIN a ON a.iata_code = p.port_code
"""

_MEAN_TEMP_SQL = "SELECT city, avg(average_temperature) AS mean_temperature FROM temperature GROUP BY city"

PORTS_WITH_MEAN_TEMPERATURE_SQL = f"""
WITH {STAGED_CTES}, t AS ({_MEAN_TEMP_SQL})
SELECT p.id, p.port_code, p.port_city, p.port_state, t.mean_temperature
FROM port_locations p LEFT JOIN t ON t.city = p.port_city
"""

AIRPORTS_WITH_MEAN_TEMPERATURE_SQL = f"""
WITH {STAGED_CTES}, t AS ({_MEAN_TEMP_SQL})
SELECT a.ident, a.iata_code, a.municipality, t.mean_temperature
FROM airport_code a LEFT JOIN t ON t.city = a.municipality
"""

DEMOGRAPHICS_WITH_MEAN_TEMPERATURE_SQL = f"""
WITH {STAGED_CTES}, t AS ({_MEAN_TEMP_SQL})
SELECT d.id, d.city, d.state_code, d.race, t.mean_temperature
FROM demographics d LEFT JOIN t ON t.city = d.city
"""

DEMOGRAPHICS_WITH_AIRPORT_COUNT_SQL = f"""
WITH {STAGED_CTES},
c AS (SELECT municipality AS city, count(*) AS n FROM airport_code GROUP BY 1)
SELECT d.id, d.city, d.state_code, d.race, coalesce(c.n, 0) AS airport_count
FROM demographics d LEFT JOIN c ON c.city = d.city
"""

ARRIVALS_VS_DESTINATION_TEMPERATURE_SQL = f"""
WITH {STAGED_CTES}, places AS ({_PLACES_SQL}),
m AS (SELECT port, CAST(month AS INTEGER) AS month, count(*) AS arrivals FROM immigration GROUP BY 1, 2),
c AS (SELECT city, month("timestamp") AS cal_month, avg(average_temperature) AS mean_temperature
      FROM temperature GROUP BY 1, 2)
SELECT m.port, m.month, m.arrivals, p.port_city, c.mean_temperature
FROM m LEFT JOIN places p ON p.port_code = m.port
LEFT JOIN c ON c.city = p.port_city AND c.cal_month = m.month
"""

ARRIVALS_BY_CITIZENSHIP_AND_PORT_SQL = f"""
{_WITH_BOOK},
places AS ({_PLACES_SQL}),
f AS (SELECT cit, port, count(*) AS arrivals FROM immigration GROUP BY 1, 2)
SELECT f.cit, b.label AS country, f.port, p.port_city, f.arrivals
FROM f
LEFT JOIN (SELECT code, label FROM book WHERE format = 'i94cntyl') b ON b.code = {_int_text('f.cit')}
LEFT JOIN places p ON p.port_code = f.port
"""

PORT_AIRPORT_ORPHANS_SQL = f"""
WITH {STAGED_CTES}
SELECT 'port_without_airport' AS kind, port_code AS code, CAST(NULL AS VARCHAR) AS ident, port_city AS place
FROM port_locations p
WHERE NOT EXISTS (SELECT 1 FROM airport_code a WHERE a.iata_code = p.port_code)
UNION ALL
SELECT 'airport_without_port', iata_code, ident, municipality
FROM airport_code a
WHERE NOT EXISTS (SELECT 1 FROM port_locations p WHERE p.port_code = a.iata_code)
"""


_DATE = lambda c, fmt: f"CAST(try_strptime(CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN {c} END, '{fmt}') AS DATE)"
_LISTED = lambda code, fmt: f"{code} IN (SELECT code FROM ok WHERE format = '{fmt}')"

CONFORM_ARRIVALS_SQL = f"""
WITH ok AS (SELECT b.format, b.code FROM ({CURRENT_CODE_BOOK_SQL}) b
            WHERE NOT (starts_with(label, 'INVALID') OR starts_with(label, 'Collapsed')
                       OR (starts_with(label, 'No ') AND contains(label, 'Code (')))),
u AS (SELECT *, upper(trim(port, ' ')) AS p, upper(trim(addr, ' ')) AS a,
             CASE WHEN depdate < arrdate THEN NULL ELSE depdate END AS left_on FROM ({UPSERT_ARRIVAL_CORRECTIONS_SQL}) c)
SELECT cicid, CASE WHEN {_LISTED('p', '$i94prtl')} THEN p END AS port,
       CASE WHEN a IS NULL THEN NULL WHEN {_LISTED('a', 'i94addrl')} THEN a ELSE '99' END AS addr,
       CASE WHEN {_LISTED(_int_text('cit'), 'i94cntyl')} THEN cit END AS cit,
       CASE WHEN {_LISTED(_int_text('res'), 'i94cntyl')} THEN res END AS res,
       arrdate, left_on AS depdate, CAST(left_on - arrdate AS INTEGER) AS stay_days,
       CASE WHEN NOT isnan(bir) AND bir >= 0 THEN bir END AS age,
       {_DATE('dtadfile', '%Y%m%d')} AS filed_on, {_DATE('dtaddto', '%m%d%Y')} AS admitted_until, visa, visatype
FROM u
"""

_NAME = lambda c: f"lower(trim(replace({c}, '''''', ''''), ' '))"
_LARGEST = " ".join(f"WHEN '{kind}' THEN {i}" for i, kind in enumerate(enrichment.AIRPORT_SIZES))
_BARE_STATE = "regexp_replace(port_state, '[ ]*[(][^()]*[)][ ]*$', '')"

PORT_AIRPORT_CROSSWALK_SQL = f"""
WITH {STAGED_CTES},
c AS (SELECT id, ident, a.iata_code, row_number() OVER (PARTITION BY id ORDER BY CASE type {_LARGEST} ELSE 9 END, ident) AS place,
             count(*) OVER (PARTITION BY id) AS airports
      FROM port_locations p JOIN airport_codes a
        ON {_NAME('municipality')} = {_NAME('port_city')} AND starts_with(iso_region, 'US-')
       AND {_NAME('substr(iso_region, 4)')} = {_NAME(_BARE_STATE)}
      WHERE type <> 'closed')
SELECT p.id, port_code, coalesce(airports, 0) AS airports, ident AS airport_ident, iata_code AS airport_iata_code
FROM port_locations p LEFT JOIN c ON c.id = p.id AND place = 1
"""


def _code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    files = inputs.label_files(spark, data_dir)
    return settle(codebook.current_code_book(codebook.extract_code_lists(files), files))


def decode_arrival_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged arrivals with readable country, mode, state and purpose labels."""
    return enrichment.decode_arrival_codes(inputs.arrivals(spark, data_dir),
                                           _code_book(spark, data_dir))


def bucket_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival state codes mapped to themselves or the catch-all '99', with counts."""
    return enrichment.bucket_unknown_states(inputs.arrivals(spark, data_dir),
                                            _code_book(spark, data_dir))


def top_citizenship_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten citizenship countries with the most arrivals, with their labels."""
    return enrichment.top_citizenship_countries(inputs.arrivals(spark, data_dir),
                                                _code_book(spark, data_dir))


def quarantine_bad_arrivals(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Split staged arrivals into accepted and quarantined rows; return the quarantined.

    Accepted rows go to ``arrivals`` and quarantined rows, with their
    reason, to ``quarantine`` under the output folder. The classified rows
    are written once to the shared folder for the two writes, so the input is
    read and deduplicated once, and a lost executor takes nothing with it.
    """
    classified = enrichment.quarantine_reasons(
        inputs.arrivals(spark, data_dir), inputs.ports(spark, data_dir, with_id=False),
        _code_book(spark, data_dir))
    base = out_dir or f"{output_root(spark, data_dir)}/quarantine_split"
    classified = written(classified, "classified")
    sink_parquet(classified.where(F.col("reason").isNull()).drop("reason"), f"{base}/arrivals")
    sink_parquet(classified.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def arrivals_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Denormalised arrivals, written partitioned by year and month, read back."""
    enriched = enrichment.enrich_arrivals(
        inputs.arrivals_by_month(spark, data_dir), inputs.ports(spark, data_dir, with_id=False),
        _code_book(spark, data_dir), inputs.demographics(spark, data_dir, with_id=False))
    path = out_dir or f"{output_root(spark, data_dir)}/arrivals_enriched"
    sink_parquet(enriched, path, partition_by=["year", "month"])
    return spark.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def arrivals_with_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged arrivals with the airport whose IATA code equals the port code."""
    return enrichment.attach_airport(inputs.arrivals(spark, data_dir), "port",
                                     inputs.airports(spark, data_dir))


def ports_with_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ports with the airport whose IATA code equals the port code."""
    return enrichment.attach_airport(inputs.ports(spark, data_dir), "port_code",
                                     inputs.airports(spark, data_dir))


def ports_with_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ports with the long-run mean temperature of their city."""
    return enrichment.attach_mean_temperature(inputs.ports(spark, data_dir), "port_city",
                                              inputs.temperature(spark, data_dir))


def airports_with_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged airports with the long-run mean temperature of their municipality."""
    airports = inputs.airports(spark, data_dir).select("ident", "iata_code", "municipality")
    return enrichment.attach_mean_temperature(airports, "municipality",
                                              inputs.temperature(spark, data_dir))


def demographics_with_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged demographics rows with the long-run mean temperature of their city."""
    demo = inputs.demographics(spark, data_dir).select("id", "city", "state_code", "race")
    return enrichment.attach_mean_temperature(demo, "city", inputs.temperature(spark, data_dir))


def demographics_with_airport_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged demographics rows with the number of coded airports in their city."""
    demo = inputs.demographics(spark, data_dir).select("id", "city", "state_code", "race")
    return enrichment.attach_airport_count(demo, inputs.airports(spark, data_dir))


def arrivals_vs_destination_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per port beside the port city's mean for that calendar month."""
    return enrichment.arrivals_vs_destination_temperature(
        inputs.arrivals(spark, data_dir), inputs.ports(spark, data_dir, with_id=False),
        inputs.temperature(spark, data_dir))


def arrivals_by_citizenship_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per citizenship country and port of entry, with country label and port city."""
    return enrichment.arrivals_by_citizenship_and_port(
        inputs.arrivals(spark, data_dir), inputs.ports(spark, data_dir, with_id=False),
        _code_book(spark, data_dir))


def port_airport_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports without a same-code airport and coded airports without a same-code port."""
    return enrichment.port_airport_orphans(inputs.ports(spark, data_dir, with_id=False),
                                           inputs.airports(spark, data_dir))


def conform_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis-ready arrival table: one current row per record, with repaired codes and parsed dates."""
    current = latest_filing_per_record(inputs.filings(spark, data_dir))
    return stored(enrichment.conform_arrivals(current, _code_book(spark, data_dir)),
                  out_dir or f"{output_root(spark, data_dir)}/conformed_arrivals")


def port_airport_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's airport by city and state."""
    return enrichment.port_airport_crosswalk(inputs.ports(spark, data_dir), inputs.raw(spark, data_dir, "airport_codes"))
