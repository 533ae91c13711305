"""Where jobs keep the files they make: the cluster's shared checkpoint folder.

Jobs that stage, export or copy data need a folder every executor can reach.
They take it from ``spark.checkpoint.dir`` (the shared folder the cluster
names for lineage cuts) and never from a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write files need a folder shared by all executors"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A unique catalog-safe name, for tables a job creates for itself."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
