"""Where jobs keep their own output when the caller names no location.

Jobs that need scratch or state space use a folder under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``). Only a local-mode session with no such setting gets a
fresh temporary folder, so that tests and notebooks work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session, set up in local mode if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state"
        )
    root = tempfile.mkdtemp(prefix="termlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run has used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/termlake/{label}/{uuid.uuid4().hex}"
