"""Session settings the reports are designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every report relies on: zone-less timestamps read back unchanged,
# adaptive execution to coalesce small shuffles, convert joins to broadcast
# once a side is measured small, and split skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ecopulse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` applied.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MB for the largest
    shuffle (adaptive execution coalesces the rest).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder of its own.  On a
    cluster a missing setting is an error: tables written to a folder that only
    one machine can see would break when an executor is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = tempfile.mkdtemp(prefix="ecopulse-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def use_shared_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints (iterative algorithms, ALS) at ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
