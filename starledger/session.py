"""Session helpers: a configured local session and the shared output folder.

Jobs that write tables (the star schema, CSV exports, quarantines, streaming
state) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so it
is read from the session. Only a local session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = "starledger"


def build_session(
    master: str = "local[8]",
    app_name: str = "starledger",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed partitions (one location holds a tenth of all
    sales). On a cluster, raise ``shuffle_partitions`` to roughly the input
    size divided by 128 MB.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). A local session without one gets a fresh temporary folder;
    a cluster session without one is an error, since a machine-local folder
    is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="starledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder, for tables a rerun replaces."""
    return "/".join([shared_dir(spark), _PACKAGE_DIR, *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to one run."""
    return output_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that
    several uses neither repeat its work nor see different partitions, and
    lost executors cost a read only."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
