"""Analysis jobs: destinations, seasonality and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs import inputs
from portolan.jobs.reports import STATE_POPULATION_SUMMARY_SQL
from portolan.jobs.staging import STAGE_ARRIVALS_SQL, STAGED_CTES
from portolan.plans import analyses, reports


def _top_ports_sql(kept: str = "true") -> str:
    return f"""
WITH {STAGED_CTES},
counted AS (SELECT port, count(*) AS n FROM immigration WHERE {kept} GROUP BY port)
SELECT counted.port AS port_of_entry, port_city AS city, CAST(sum(n) AS BIGINT) AS number_of_tourists
FROM counted LEFT JOIN port_locations ON port_code = counted.port
GROUP BY ALL
ORDER BY number_of_tourists DESC, port_of_entry NULLS LAST, city NULLS LAST
LIMIT 5
"""


TOP_PORTS_SQL = _top_ports_sql()
TOP_PORTS_F1_SQL = _top_ports_sql("visatype = 'F1'")
TOP_BUSINESS_PORTS_SQL = _top_ports_sql("visa = 1")

STATE_ARRIVALS_VS_FOREIGN_BORN_SQL = f"""
WITH {STAGED_CTES},
born AS (SELECT state_code, avg(foreign_born) AS mean FROM demographics
         GROUP BY state_code HAVING sum(foreign_born) > avg(foreign_born))
SELECT addr, count(*) AS num_tourists, any_value(mean) AS avg_foreign_born
FROM immigration JOIN born ON state_code = addr
GROUP BY addr ORDER BY num_tourists DESC, addr
"""

_PURPOSE_COUNTS = ", ".join(
    f"count(*) {f'FILTER (visa = {visa})' if visa else ''} AS {name}_n" for name, visa in analyses.PURPOSES.items())
_PURPOSE_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS purpose, coalesce({name}_n, 0) AS n, foreign_born AS f, total_population AS t FROM joined" for name in analyses.PURPOSES)
_CORRELATED = lambda a, b: f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"

FOREIGN_BORN_RELATIONSHIP_SQL = f"""
WITH counted AS (SELECT addr, {_PURPOSE_COUNTS} FROM ({STAGE_ARRIVALS_SQL}) s GROUP BY addr),
joined AS (SELECT * FROM ({STATE_POPULATION_SUMMARY_SQL}) p LEFT JOIN counted ON addr = state_code
           WHERE total_population > 0 AND foreign_born IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY purpose ORDER BY n) + (count(*) OVER (PARTITION BY purpose, n) - 1) / 2 AS rn,
                  rank() OVER (PARTITION BY purpose ORDER BY f) + (count(*) OVER (PARTITION BY purpose, f) - 1) / 2 AS rf
           FROM ({_PURPOSE_ROWS}) r)
SELECT purpose, count(*) AS states, CAST(sum(n) AS BIGINT) AS arrivals, {_CORRELATED('n', 'f')} AS count_correlation,
       {_CORRELATED('rn', 'rf')} AS rank_correlation, {_CORRELATED('n / t', 'f / t')} AS share_correlation
FROM ranked GROUP BY purpose
"""

ARRIVAL_SEASONALITY_SQL = f"""
WITH {STAGED_CTES},
m AS (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS arrivals
      FROM immigration GROUP BY 1, 2)
SELECT year, month, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY year) AS share FROM m
"""

TOP_CITIES_SQL = f"""
WITH {STAGED_CTES},
p AS (SELECT port_code, arg_min_null(port_city, id) AS port_city, arg_min_null(port_state, id) AS port_state
      FROM port_locations GROUP BY 1)
SELECT p.port_city AS city, p.port_state AS state, count(*) AS arrivals
FROM immigration i JOIN p ON p.port_code = i.port
GROUP BY 1, 2
ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST
LIMIT 5
"""

CITY_ARRIVALS_VS_FOREIGN_BORN_SQL = f"""
WITH {STAGED_CTES},
p AS (SELECT port_code, arg_min_null(port_city, id) AS port_city, arg_min_null(port_state, id) AS port_state
      FROM port_locations GROUP BY 1),
a AS (SELECT trim(p.port_city) AS city, trim(p.port_state) AS state_code, count(*) AS arrivals
      FROM immigration i JOIN p ON p.port_code = i.port GROUP BY 1, 2),
d AS (SELECT city, state_code, max(foreign_born) AS foreign_born FROM demographics GROUP BY 1, 2)
SELECT a.city, a.state_code, a.arrivals, d.foreign_born
FROM a JOIN d ON d.city = a.city AND d.state_code = a.state_code
"""


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ports of entry with the most arrivals, with their city."""
    return analyses.busiest_ports(inputs.arrivals(spark, data_dir),
                                  inputs.ports(spark, data_dir, with_id=False))


def top_ports_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ports with the most arrivals of admission class F1, with their city."""
    return analyses.busiest_ports_for_class(inputs.arrivals(spark, data_dir),
                                            inputs.ports(spark, data_dir, with_id=False), "F1")


def top_business_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ports with the most business arrivals (purpose 1), with their city."""
    return analyses.busiest_ports_for_purpose(inputs.arrivals(spark, data_dir),
                                              inputs.ports(spark, data_dir, with_id=False), 1.0)


def state_arrivals_vs_foreign_born(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per state beside the mean foreign-born figure, where sum exceeds mean."""
    return analyses.state_arrivals_vs_foreign_born(inputs.arrivals(spark, data_dir),
                                                   inputs.demographics(spark, data_dir, with_id=False))


def arrival_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per year and month with each month's share of its year."""
    return analyses.arrival_seasonality(inputs.arrivals(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five destination cities with the most arrivals, merging a city's ports."""
    return analyses.busiest_cities(inputs.arrivals(spark, data_dir),
                                   inputs.ports(spark, data_dir, with_id=False))


def city_arrivals_vs_foreign_born(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per destination city beside the city's foreign-born population."""
    return analyses.city_arrivals_vs_foreign_born(inputs.arrivals(spark, data_dir),
                                                  inputs.ports(spark, data_dir, with_id=False),
                                                  inputs.demographics(spark, data_dir, with_id=False))


def foreign_born_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether states with more foreign-born residents draw more visitors, per purpose."""
    states = reports.state_population_summary(inputs.demographics(spark, data_dir, with_id=False))
    return analyses.foreign_born_relationship(inputs.arrivals(spark, data_dir), states)
