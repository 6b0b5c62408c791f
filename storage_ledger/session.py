"""Where jobs keep their intermediate and output files.

Cluster jobs name a shared, reliable folder in ``spark.checkpoint.dir``; it is
read from the session and never replaced. Only a local session without one
gets a fresh temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up for local sessions."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            context.setCheckpointDir(configured)
        elif context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="storage-ledger-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running storage jobs"
            )
        folder = context.getCheckpointDir()
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, inside the checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
