"""Materialize an intermediate result as a Parquet table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from measureqc.sinks.paths import fresh_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the cluster's shared checkpoint folder and
    return it read back. This cuts the lineage like ``checkpoint()``, but the result stays
    columnar: later steps read only the columns they use and push filters into the scan,
    and a lost executor costs a re-read, not a recomputation. Spark frees the shuffle files
    of the write as soon as it ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode("error").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path)
