"""The corrected-records snapshot job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from measureqc.model import QcConfig, Tables
from measureqc.operators.corrections import derive_sem_and_sd
from measureqc.sinks.snapshots import change_rows, read_snapshot, write_snapshot


def write_corrected_snapshot(spark: SparkSession, t: Tables, target: str, run_date: dt.date,
                             cfg: QcConfig = QcConfig()) -> DataFrame:
    """Derive missing SEM and SD, write the corrected records and the change set (key,
    column, old, new) as the snapshot of ``run_date`` under ``target``, and return the records
    read back from it. Rerunning after an interruption redoes the attempt from scratch; once
    a date is complete, a rerun changes nothing and returns the same rows."""
    corrected = derive_sem_and_sd(t, cfg)
    write_snapshot(
        spark,
        {"experiment_record": corrected.table, "changes": change_rows(corrected.changes, "experiment_record_id")},
        target,
        run_date,
    )
    return read_snapshot(spark, target, run_date, "experiment_record")
