"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables or cut lineage need a folder that every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it
is read from the session and never replaced. Only a local session without one
gets a fresh folder of its own, so tests and single-machine runs work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "portolan.output.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "portolan", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings these jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed
    join partitions split and small join sides turn into broadcasts at run time.
    Streaming state, where a query keeps any, lives in RocksDB, off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local session without one gets a new private folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="portolan-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, as the file system that holds it names it.

    Paths that name a file system already are the same from any working directory.
    """
    if "://" in path:
        return path.rstrip("/")
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder that holds the tables written from the inputs in ``data_dir``.

    ``portolan.output.dir`` wins when set; otherwise a folder under the
    configured ``spark.checkpoint.dir``. That is the folder as configured,
    not the context's checkpoint folder, which Spark names anew for every
    application: tables, merge versions and stream checkpoints must be found
    again when an application restarts. The folder name is derived from the
    input folder so that runs over different inputs never share tables.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        base = os.path.join(configured or checkpoint_dir(spark), "portolan-output")
    tag = hashlib.sha1(qualified_path(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(base, tag)
