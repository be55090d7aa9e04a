"""Session-level helpers: the shared work folder and the run timestamp."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's checkpoint dir.

    On a cluster this is the shared location named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``); it is never a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/kpiloom/{job}/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_timestamp(at: datetime | None = None) -> Column:
    """One processing timestamp per run, as a TIMESTAMP_NTZ literal."""
    at = at or datetime.now()
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
