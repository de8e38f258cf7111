"""Persist a whole scheduled run: corrected tables, change sets and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.model import RECORD_COLUMNS
from measureqc.plans.jobs import RunResult
from measureqc.sinks.reports import write_dated_reports
from measureqc.sinks.snapshots import write_snapshot
from measureqc.sources.snapshot import SNAPSHOT_PARTITIONS


def write_run(spark: SparkSession, result: RunResult, target: str, run_date: dt.date) -> DataFrame:
    """Write the corrected records, samples and unit catalog together with every change set
    as the snapshot of ``run_date`` under ``<target>/tables`` (published by a marker, so a
    stopped run leaves nothing visible), and the reports as dated tab-separated files under
    ``<target>/reports``. Returns (output, kind, rows) for what was written: row counts of
    the reports are observed during their writes."""
    frames = {
        "experiment_record": result.records.select(*RECORD_COLUMNS),
        "animal_sample": result.tables.animal_sample,
        "standard_units": result.tables.standard_units,
        "term_unit_scales": result.tables.term_unit_scales,
    }
    frames.update({f"changes_{name}": df for name, df in result.changes.items()})
    write_snapshot(spark, frames, f"{target.rstrip('/')}/tables", run_date, SNAPSHOT_PARTITIONS)
    reports = write_dated_reports(spark, result.reports, f"{target.rstrip('/')}/reports", run_date)
    tables = spark.createDataFrame([(name, "table") for name in frames], "output string, kind string")
    return tables.withColumn("rows", F.lit(None).cast("long")).unionByName(
        reports.select(F.col("report").alias("output"), F.lit("report").alias("kind"), F.col("data_rows").alias("rows"))
    )
