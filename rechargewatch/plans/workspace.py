"""Where jobs keep their own tables and checkpoints when not told otherwise.

The base is the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session).  Only a local session without one gets a temporary
folder, registered as its checkpoint directory; on a cluster, where machines
do not share such folders, a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="rechargewatch-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` (created by the writers)."""
    return os.path.join(checkpoint_base(spark), "rechargewatch", f"{name}-{uuid.uuid4().hex[:12]}")
