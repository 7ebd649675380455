"""Where jobs keep checkpoints and written tables.

Everything goes under the shared folder that the cluster names in
`spark.checkpoint.dir`, so a lost executor or a restarted driver finds it
again. Only a local-mode session without that setting gets a fresh local
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no context to ask or set
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sensorflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`: its checkpoint, outputs and state."""
    return f"{checkpoint_root(spark)}/sensorflow/{job}/{uuid.uuid4().hex}"


def pin_utc(spark: SparkSession) -> None:
    """Show timestamps in UTC so windows keep the payload's wall-clock labels."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
