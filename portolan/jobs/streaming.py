"""Streaming jobs over the arrival record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs.staging import STAGED_CTES
from portolan.session import output_root
from portolan.streaming import arrivals as stream

STREAM_DEDUP_ARRIVALS_SQL = f"WITH {STAGED_CTES} SELECT * FROM immigration"
STREAM_PORT_DAILY_COUNTS_SQL = (f"WITH {STAGED_CTES} SELECT port, arrdate, count(*) AS arrivals "
                                "FROM immigration GROUP BY 1, 2")
STREAM_STATE_VISA_COUNTS_SQL = (f"WITH {STAGED_CTES} SELECT addr, visa, count(*) AS arrivals "
                                "FROM immigration GROUP BY 1, 2")


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/arrival_records.parquet"


def _folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = f"{output_root(spark, data_dir)}/arrival_streams/{name}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_dedup_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage arrival records from the stream, repeats dropped, into the fact table."""
    sink, checkpoint = _folders(spark, data_dir, "immigration")
    return stream.run_staging(spark, _source(data_dir), sink, checkpoint)


def stream_port_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrival counts per port and arrival date from the record stream."""
    sink, checkpoint = _folders(spark, data_dir, "port_daily_counts")
    return stream.run_running_counts(spark, _source(data_dir), ["port", "arrdate"], sink, checkpoint)


def stream_state_visa_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arrival counts per destination state and purpose from the record stream."""
    sink, checkpoint = _folders(spark, data_dir, "state_visa_counts")
    return stream.run_running_counts(spark, _source(data_dir), ["addr", "visa"], sink, checkpoint)
