"""Session helpers: the shared folder for lineage cuts and job scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making sure Spark uses it.

    On a cluster, ``spark.checkpoint.dir`` must name a folder every executor can reach; it is read
    from the session and never replaced. Only a local session without the setting gets a private
    temporary folder, since there the driver and the executors share one machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF_KEY} is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="domus-checkpoints-"))
    return sc.getCheckpointDir()


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, and free the disk that its shuffles took as soon as it is written.

    Otherwise shuffle files stay until the driver collects its garbage.
    """
    spark = frame.sparkSession
    before = spark.conf.get(_CLEANUP_KEY)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        # Spark reads the setting when a frame is made, so this needs one of its own.
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP_KEY, before)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for the tables of one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/domus-runs/{purpose}-{uuid.uuid4().hex[:12]}"
