"""Where jobs put intermediate and output files when the caller gives no folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/measureqc/{purpose}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a written dataset (Parquet) can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
