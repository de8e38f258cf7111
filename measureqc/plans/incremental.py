"""Incremental short-duration audit driven by a stored modification-time watermark."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.functions.relational import current_records
from measureqc.model import QcConfig, Tables
from measureqc.operators.audits import short_durations_by_group
from measureqc.sinks.paths import exists


def read_watermark(spark: SparkSession, state: str) -> dt.datetime | None:
    """The watermark stored by the last successful run, or None before the first run."""
    path = f"{state.rstrip('/')}/watermarks"
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("watermark")).first()[0]


def incremental_short_duration_audit(spark: SparkSession, t: Tables, state: str, cfg: QcConfig = QcConfig(),
                                     since: dt.datetime | None = None) -> DataFrame:
    """The grouped short-duration audit restricted to records modified at or after ``since``
    (default: the stored watermark; everything on the first run). Late rows are found by
    their modification time, not by file position. The findings are written under
    ``<state>/runs/`` and the new watermark (the greatest modification time seen) is stored
    only after that write succeeds; returns the findings read back."""
    since = read_watermark(spark, state) if since is None else since
    changed = None if since is None else F.col("last_modified_date") >= F.lit(since)
    records = current_records(t, where=changed)
    findings = short_durations_by_group(t, cfg, records)
    run = uuid.uuid4().hex
    out = f"{state.rstrip('/')}/runs/{run}"
    findings.write.mode("error").parquet(out)
    newest = records.agg(F.max("last_modified_date").alias("watermark"))
    if since is not None:
        newest = newest.select(F.greatest(F.col("watermark"), F.lit(since)).alias("watermark"))
    newest.where(F.col("watermark").isNotNull()).withColumn("run", F.lit(run)).write.mode("append").parquet(
        f"{state.rstrip('/')}/watermarks"
    )
    return spark.read.parquet(out)
