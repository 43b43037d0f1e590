"""The shared folder that jobs write their outputs and checkpoints under.

A cluster names one shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Every job run takes a fresh sub-folder of it, so no run ever has to delete
another run's files. On a local master with no folder configured, a
temporary folder is created and registered as the checkpoint folder; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when unset."""
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError, RuntimeError):
        # Sessions without a local SparkContext (remote clients) only see the conf.
        sc = None
    configured = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc is not None and sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="cinelake-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs and checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/cinelake/{job}/{uuid.uuid4().hex}"
