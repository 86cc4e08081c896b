"""Staging the text sources from files in the form they are published in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs import inputs
from portolan.jobs.staging import STAGED_CTES
from portolan.plans import staging
from portolan.plans.profiling import filled_and_distinct
from portolan.session import output_root
from portolan.sources.files import stored
from portolan.sources.raw import read_published, write_published
from portolan.specs import WAREHOUSE_TABLES

#: Staged tables whose source is published as a text file.
TEXT_TABLES = tuple(spec for spec in WAREHOUSE_TABLES if spec.name != "immigration")

STAGE_PUBLISHED_FILES_SQL = f"WITH {STAGED_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(\"{c}\") AS n_filled, "
    f"count(DISTINCT \"{c}\") AS n_distinct FROM {spec.name}" for spec in TEXT_TABLES for c in spec.names)


def stage_published_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four text sources as they are published, stage them from those files and profile the result.

    The files go to ``files`` and the staged tables to ``staged``. Both keep
    NULL apart from empty text, and values with separators, quotes or line breaks.
    """
    base, profiles = out_dir or f"{output_root(spark, data_dir)}/published", []
    for spec in TEXT_TABLES:
        source, build = staging.BUILDERS[spec.name]
        path = f"{base}/files/{source}.csv"
        write_published(inputs.raw(spark, data_dir, source), source, path)
        profiles.append(filled_and_distinct(stored(build(read_published(spark, path, source)), f"{base}/staged/{spec.name}"), spec.name))
    found = profiles[0]
    for more in profiles[1:]:
        found = found.unionByName(more)
    return found
