"""portolan: Spark jobs for a traveller-arrival analytics warehouse.

The package turns raw arrival records, a derived port list, an airport
directory, city temperature series, city demographics and code-book text
files into a typed star schema, checks its quality and answers questions
about destinations, seasonality and population.

Layout:

* ``functions``  - column expressions (date decoding, guarded casts, text cleanup)
* ``sources``    - readers and writers for the raw tables, CSV, text and Parquet
* ``operators``  - reusable DataFrame operators (lookups, ids, profiling, checks)
* ``plans``      - the table builders, analyses and reports as DataFrame plans
* ``streaming``  - Structured Streaming versions of staging and running counts
* ``jobs``       - one entry point per job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
