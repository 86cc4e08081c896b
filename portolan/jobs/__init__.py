"""Job entry points.

Every public job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
tables as ``NAME.parquet``, and returns a DataFrame. Jobs that write tables
write under ``session.output_root`` and return what they wrote, read back.

Modules that can state a job's result in plain SQL carry it as a constant
named after the job (``TOP_PORTS_SQL``); it runs on DuckDB over the raw
tables and serves as an independent check of the Spark plan.
"""
