"""Questions about the version history of records, as successive exports carried them.

A record's versions are ordered by ``export_batch``, however they lie in the table; exact repeated
rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.columns import blank_to_null
from measureqc.functions.relational import is_active
from measureqc.model import QcConfig, Tables
from measureqc.operators.audits import with_standard_values

CHANGE_COLUMNS = ["experiment_record_id", "from_batch", "to_batch", "changed_at", "old_status", "new_status"]


def versions(exports: DataFrame, *columns: str) -> DataFrame:
    """Each record version once, with '' read as NULL. The rows are dealt by record first, so removing
    repeats and any window per record that follows share one shuffle."""
    rows = blank_to_null(exports.select("experiment_record_id", "export_batch", *columns))
    return rows.repartition("experiment_record_id").dropDuplicates(["experiment_record_id", "export_batch"])


def record_status_changes(exports: DataFrame) -> DataFrame:
    """One row per version whose curation status differs from that of the record's previous version.
    NULL is a status, equal to NULL; a record's first version gives no row."""
    order = Window.partitionBy("experiment_record_id").orderBy("export_batch")
    before = F.lag(F.struct("export_batch", "curation_status")).over(order)
    return (
        versions(exports, "exported_at", "curation_status").withColumn("_before", before)
        .where(F.col("_before").isNotNull() & ~F.col("_before.curation_status").eqNullSafe(F.col("curation_status")))
        .select("experiment_record_id", F.col("_before.export_batch").alias("from_batch"), F.col("export_batch").alias("to_batch"),
                F.col("exported_at").alias("changed_at"), F.col("_before.curation_status").alias("old_status"),
                F.col("curation_status").alias("new_status"))
    )


def returned_record_outcomes(exports: DataFrame, cfg: QcConfig = QcConfig()) -> DataFrame:
    """One row per return of a record to curation: a version in progress whose previous version was active.

    The return is resolved by the record's first later active version. ``value_corrected`` and
    ``unit_corrected`` say whether that version's value or unit differs from the version just before the
    return (two NULLs are equal, units compare exactly). The columns on the resolution are NULL while
    there is none. A record returned twice gives two rows.

    The history is read from its newest version backwards, so the first later active version is the last one
    seen: a running value, which costs one pass however long a history is.
    """
    backwards = Window.partitionBy("experiment_record_id").orderBy(F.desc("export_batch"))
    seen = backwards.rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.col("curation_status").isin(list(cfg.active_statuses)), F.lit(False))
    version = F.struct("export_batch", "exported_at", "measurement_value", "measurement_units", active.alias("active"))
    returns = (
        versions(exports, "exported_at", "curation_status", "measurement_value", "measurement_units")
        .withColumn("_before", F.lead(version).over(backwards))
        .withColumn("_resolved", F.last(F.when(active, version), ignorenulls=True).over(seen))
        .where((F.col("curation_status") == F.lit(cfg.in_progress_status)) & F.col("_before.active"))
    )

    def corrected(column: str) -> Column:
        differs = ~F.col(f"_resolved.{column}").eqNullSafe(F.col(f"_before.{column}"))
        return F.when(F.col("_resolved").isNotNull(), differs)

    return returns.select(
        "experiment_record_id", F.col("export_batch").alias("returned_batch"), F.col("exported_at").alias("returned_at"),
        F.col("_resolved.export_batch").alias("resolved_batch"), F.col("_resolved.exported_at").alias("resolved_at"),
        corrected("measurement_value").alias("value_corrected"), corrected("measurement_units").alias("unit_corrected"))


def replay_quality_history(t: Tables, cfg: QcConfig = QcConfig()) -> DataFrame:
    """One row per export with the state of all records as of it: records, active and in-progress ones, and of
    the active ones those without a unit, in or convertible to the standard unit, and not convertible.

    A version counts from its own export until the record's next version, whenever it arrived. So each version adds what
    it changes to its export's totals, and running sums over the exports give every state in one pass over the versions."""
    records = blank_to_null(t.experiment_record.select("experiment_record_id", "clinical_measurement_id")).dropDuplicates(["experiment_record_id"])
    rows = versions(t.record_export, "exported_at", "curation_status", "measurement_value", "measurement_units")
    judged = with_standard_values(t, rows.join(records, "experiment_record_id", "left"), how="left")
    active = F.coalesce(is_active(cfg), F.lit(False))
    traits = {
        "records": F.lit(True),
        "active_records": active,
        "in_progress_records": F.coalesce(F.col("curation_status") == F.lit(cfg.in_progress_status), F.lit(False)),
        "missing_unit": active & F.col("measurement_units").isNull(),
        "standardized": active & F.col("conversion").isin("same_unit", "converted"),
        "not_convertible": active & F.col("conversion").isin("no_conversion", "ambiguous"),
    }
    order = Window.partitionBy("experiment_record_id").orderBy("export_batch")
    counts = judged.select("experiment_record_id", "export_batch", "exported_at", *[c.cast("int").alias(n) for n, c in traits.items()])
    steps = counts.select("export_batch", "exported_at", *[(F.col(n) - F.coalesce(F.lag(n).over(order), F.lit(0))).alias(n) for n in traits])
    per_export = steps.groupBy("export_batch").agg(F.max("exported_at").alias("exported_at"), *[F.sum(n).alias(n) for n in traits])
    # One row per export is left, so this window is small however many records there are.
    until = Window.orderBy("export_batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_export.select("export_batch", "exported_at", *[F.sum(n).over(until).alias(n) for n in traits])
