"""Working folders for jobs that store tables or streaming checkpoints."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises ``ValueError`` when the session names none: jobs never fall back to a machine-local
    folder, because executors on other machines could not see it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder (never reused)."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder inside the shared folder where every run of ``job`` over ``source`` keeps its state."""
    return f"{shared_folder(spark)}/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
