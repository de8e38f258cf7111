"""Snapshots: a set of tables written together and marked complete last.

Each attempt writes under its own folder; a one-row marker naming the attempt is written only
after every table of the attempt is written. Readers follow the marker, so files of a stopped
attempt are never visible, and a rerun for a date that is already complete changes nothing.
Input tables are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.model import TABLE_DDL, Tables, schema_of
from measureqc.sinks.paths import exists


def snapshot_dir(target: str, run_date: dt.date) -> str:
    return f"{target.rstrip('/')}/run_date={run_date.isoformat()}"


def _marker(target: str, run_date: dt.date) -> str:
    return f"{snapshot_dir(target, run_date)}/_complete"


def completed_attempt(spark: SparkSession, target: str, run_date: dt.date) -> str | None:
    """The attempt id of the completed snapshot for ``run_date``, if there is one."""
    marker = _marker(target, run_date)
    if not exists(spark, marker):
        return None
    first = spark.read.parquet(marker).orderBy("completed_at", "attempt").first()
    return first["attempt"] if first else None


def attempt_dir(target: str, run_date: dt.date, attempt: str) -> str:
    return f"{snapshot_dir(target, run_date)}/attempts/{attempt}"


def write_attempt(frames: Mapping[str, DataFrame], target: str, run_date: dt.date,
                  partition_by: Mapping[str, list[str]] | None = None) -> str:
    """Write every frame of a new attempt (not yet visible); returns the attempt id.
    ``partition_by`` names partition columns per frame."""
    attempt = uuid.uuid4().hex
    parts = partition_by or {}
    for name, df in frames.items():
        writer = df.write.mode("error")
        if parts.get(name):
            writer = writer.partitionBy(*parts[name])
        writer.parquet(f"{attempt_dir(target, run_date, attempt)}/{name}")
    return attempt


def mark_complete(spark: SparkSession, target: str, run_date: dt.date, attempt: str) -> None:
    """Publish an attempt. The marker is appended beside whatever a stopped write left there, and
    of several published attempts the earliest counts."""
    row = [(attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, "attempt string, completed_at timestamp").write.mode("append").parquet(
        _marker(target, run_date)
    )


def write_snapshot(spark: SparkSession, frames: Mapping[str, DataFrame], target: str, run_date: dt.date,
                   partition_by: Mapping[str, list[str]] | None = None) -> str:
    """Write ``frames`` as the snapshot of ``run_date`` unless it is complete already; returns
    the attempt id that holds the snapshot."""
    done = completed_attempt(spark, target, run_date)
    if done is not None:
        return done
    attempt = write_attempt(frames, target, run_date, partition_by)
    mark_complete(spark, target, run_date, attempt)
    return completed_attempt(spark, target, run_date)


def read_snapshot(spark: SparkSession, target: str, run_date: dt.date, name: str) -> DataFrame:
    """A table of the completed snapshot; curation tables come back in declared column order
    (a partition column is read last otherwise)."""
    attempt = completed_attempt(spark, target, run_date)
    if attempt is None:
        raise FileNotFoundError(f"no completed snapshot for {run_date} under {target}")
    df = spark.read.parquet(f"{attempt_dir(target, run_date, attempt)}/{name}")
    if name in TABLE_DDL:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
    return df


def load_snapshot_tables(spark: SparkSession, target: str, run_date: dt.date) -> Tables:
    """The bundle of a completed cleaned snapshot. Its records are current, so the checks
    read them without a deduplication shuffle, and status filters prune the status folders."""
    return Tables(lambda name: read_snapshot(spark, target, run_date, name), records_current=True)


def append_to_database(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows (inserts or change sets) to a database table over JDBC. A database target
    receives changes to apply rather than rewritten tables, since JDBC writes cannot update."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def change_rows(changes: DataFrame, key: str) -> DataFrame:
    """Change-set rows (key, column, old_value, new_value) as text, one per changed cell."""
    return changes.select(F.col(key).cast("string").alias("key"), "column",
                          F.col("old_value").cast("string").alias("old_value"),
                          F.col("new_value").cast("string").alias("new_value"))
