"""Trained models as plain tables: what tasks need, and nothing else."""

from __future__ import annotations

from pyspark.ml.util import JavaMLWritable
from pyspark.sql import SparkSession

from portolan.sources.files import scratch_folder


def detached(spark: SparkSession, model: JavaMLWritable) -> JavaMLWritable:
    """``model`` written to the shared folder and read back.

    A freshly trained model keeps its training summary, and with it the whole
    session. Both would be sent to every task, which fails whenever the session
    holds something that can't be sent.
    """
    path = scratch_folder(spark, "model")
    model.save(path)
    return type(model).load(path)
