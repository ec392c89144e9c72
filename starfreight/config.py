"""Session settings and the shared working folder.

The engine writes staging tables, star-schema snapshots, stream checkpoints
and fitted models below one shared folder.  On a cluster that folder must be
visible to every executor, so it is taken from the session's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings the plans are written for: adaptive execution so that
# small join sides are broadcast only after their real size is measured, and
# skewed join partitions (one customer may hold a large share of all lines)
# are split at runtime.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the engine's plans rely on."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for the engine's own tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    SparkContext).  A local session without either gets a new temporary folder,
    which is also registered as its checkpoint folder.  A cluster session
    without the setting is an error, since a machine-local folder would not be
    shared by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or an object store)"
        )
    folder = tempfile.mkdtemp(prefix="starfreight-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
