"""Session settings and the shared working folder.

Jobs that cut lineage or keep intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for an ad-hoc session; a cluster's own defaults take precedence.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "steeped", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name it in ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own, so that tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="steeped-checkpoint-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/steeped-{label}-{uuid.uuid4().hex}"


def materialize(df, label: str = "stage", **options: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but stores columnar files
    with size statistics, so later joins can see that a small result is small.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
