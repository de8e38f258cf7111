"""Record corrections: derived statistics and status demotions.

Every correction returns the whole corrected table plus a change set; nothing is updated in
place, so a report and the change it caused always come from the same DataFrame.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.relational import current_records, is_curated, set_status
from measureqc.functions.staging import stage
from measureqc.model import RECORD_COLUMNS, SAMPLE_COLUMNS, QcConfig, Tables
from measureqc.operators.audits import short_durations_by_group
from measureqc.operators.duplicates import duplicate_record_members


class Correction(NamedTuple):
    table: DataFrame
    changes: DataFrame


class AnimalCountCorrection(NamedTuple):
    table: DataFrame
    changes: DataFrame
    rejects: DataFrame


def _with_animals(t: Tables, cfg: QcConfig, records: DataFrame) -> DataFrame:
    """Records with ``_animals``, the animal count of their sample, where a derivation needs it: on curated records
    with one of SD and SEM. It is looked up for these by sample and brought to the records by their id, so the
    whole records, with their long notes, are not moved by sample."""
    one_missing = F.col("measurement_sd").isNull() != F.col("measurement_sem").isNull()
    key = ["experiment_record_id", "sample_id"]
    samples = t.animal_sample.select("sample_id", F.col("number_of_animals").alias("_animals"))
    animals = records.where(is_curated(cfg) & one_missing).select(*key).distinct().join(samples, "sample_id")
    found = animals.select(F.col(key[0]).alias("_id"), F.col(key[1]).alias("_sample"), "_animals")
    # As a range the sample is no join key: records dealt by their id stay where they are.
    same = (F.col(key[0]) == F.col("_id")) & F.col(key[1]).between(F.col("_sample"), F.col("_sample"))
    return records.join(found, same, "left").drop("_id", "_sample")


def _sem_rule(cfg: QcConfig) -> tuple[F.Column, F.Column]:
    cond = (is_curated(cfg) & F.col("measurement_sd").isNotNull() & F.col("measurement_sem").isNull()
            & (F.col("_animals") > 0))
    return cond, F.col("measurement_sd") / F.sqrt(F.col("_animals"))


def _sd_rule(cfg: QcConfig) -> tuple[F.Column, F.Column]:
    cond = (is_curated(cfg) & F.col("measurement_sem").isNotNull() & F.col("measurement_sd").isNull()
            & (F.col("_animals") > 0))
    return cond, F.col("measurement_sem") * F.sqrt(F.col("_animals"))


def derive_sem(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> Correction:
    """Fill a missing SEM of curated records: SD / sqrt(N) when SD is set and the sample's
    animal count is above 0. An existing SEM is never overwritten. Change set:
    (experiment_record_id, old_sem, new_sem)."""
    records = current_records(t) if records is None else records
    joined = _with_animals(t, cfg, records)
    cond, value = _sem_rule(cfg)
    changed = joined.withColumn("_changed", cond).withColumn(
        "measurement_sem", F.when(F.col("_changed"), value).otherwise(F.col("measurement_sem"))
    )
    changes = changed.where("_changed").select("experiment_record_id", F.lit(None).cast("double").alias("old_sem"),
                                               F.col("measurement_sem").alias("new_sem"))
    return Correction(changed.select(*RECORD_COLUMNS), changes)


def derive_sd(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> Correction:
    """Fill a missing SD of curated records: SEM × sqrt(N) when SEM is set and the sample's
    animal count is above 0. Change set: (experiment_record_id, old_sd, new_sd)."""
    records = current_records(t) if records is None else records
    joined = _with_animals(t, cfg, records)
    cond, value = _sd_rule(cfg)
    changed = joined.withColumn("_changed", cond).withColumn(
        "measurement_sd", F.when(F.col("_changed"), value).otherwise(F.col("measurement_sd"))
    )
    changes = changed.where("_changed").select("experiment_record_id", F.lit(None).cast("double").alias("old_sd"),
                                               F.col("measurement_sd").alias("new_sd"))
    return Correction(changed.select(*RECORD_COLUMNS), changes)


def derive_sem_and_sd(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> Correction:
    """Both derivations in one pass over the records (their conditions never hold for the
    same record). Change set: (experiment_record_id, column, old_value, new_value)."""
    records = current_records(t) if records is None else records
    joined = _with_animals(t, cfg, records)
    sem_cond, sem_value = _sem_rule(cfg)
    sd_cond, sd_value = _sd_rule(cfg)
    flagged = joined.withColumn("_sem", sem_cond).withColumn("_sd", sd_cond)
    fixed = flagged.withColumn(
        "measurement_sem", F.when(F.col("_sem"), sem_value).otherwise(F.col("measurement_sem"))
    ).withColumn("measurement_sd", F.when(F.col("_sd"), sd_value).otherwise(F.col("measurement_sd")))
    changes = fixed.where(F.col("_sem") | F.col("_sd")).select(
        "experiment_record_id",
        F.when(F.col("_sem"), F.lit("measurement_sem")).otherwise(F.lit("measurement_sd")).alias("column"),
        F.lit(None).cast("double").alias("old_value"),
        F.when(F.col("_sem"), F.col("measurement_sem")).otherwise(F.col("measurement_sd")).alias("new_value"),
    )
    return Correction(fixed.select(*RECORD_COLUMNS), changes)


def derive_animal_count(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> AnimalCountCorrection:
    """Fill an unknown animal count (stored as 0; NULL is never filled) from curated records
    of the sample: n = round((SD / SEM)²), half up. A sample is updated only when all its
    candidate records agree. Records with SEM = 0 and records of disagreeing samples come
    back as rejects (sample_id, experiment_record_id, reason, derived_count)."""
    records = current_records(t) if records is None else records
    unknown = t.animal_sample.where(F.col("number_of_animals") == 0).select("sample_id")
    eligible = records.where(
        is_curated(cfg) & F.col("measurement_sd").isNotNull() & F.col("measurement_sem").isNotNull()
    ).select("experiment_record_id", "sample_id", "measurement_sd", "measurement_sem").join(unknown, "sample_id")
    ratio = F.try_divide(F.col("measurement_sd"), F.col("measurement_sem"))
    candidates = eligible.where(F.col("measurement_sem") != 0).withColumn(
        "derived_count", F.round(F.pow(ratio, 2), 0).try_cast("long")
    )
    per_sample = candidates.groupBy("sample_id").agg(
        F.min("derived_count").alias("_low"), F.max("derived_count").alias("_high")
    )
    agreed = per_sample.where(F.col("_low") == F.col("_high")).select("sample_id", F.col("_low").alias("_derived"))
    conflicted = per_sample.where(F.col("_low") != F.col("_high")).select("sample_id")
    samples = t.animal_sample.join(agreed, "sample_id", "left")
    table = samples.withColumn(
        "number_of_animals", F.coalesce(F.col("_derived"), F.col("number_of_animals"))
    ).select(*SAMPLE_COLUMNS)
    changes = agreed.where(F.col("_derived") != 0).select(
        "sample_id", F.lit(0).cast("long").alias("old_count"), F.col("_derived").alias("new_count")
    )
    rejects = eligible.where(F.col("measurement_sem") == 0).select(
        "sample_id", "experiment_record_id", F.lit("sem_zero").alias("reason"),
        F.lit(None).cast("long").alias("derived_count"),
    ).unionByName(
        candidates.join(conflicted, "sample_id", "left_semi").select(
            "sample_id", "experiment_record_id", F.lit("conflict").alias("reason"), "derived_count"
        )
    )
    return AnimalCountCorrection(table, changes, rejects)


def demote_short_durations(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                           flagged: DataFrame | None = None) -> Correction:
    """Set ``cfg.in_progress_status`` on every record flagged by the grouped short-duration
    audit (once per record). Change set: (experiment_record_id, old_status, new_status)."""
    records = current_records(t) if records is None else records
    flagged = short_durations_by_group(t, cfg, records) if flagged is None else flagged
    return Correction(*set_status(records, flagged, cfg.in_progress_status))


def demote_duplicates(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                      members: DataFrame | None = None) -> Correction:
    """Set ``cfg.in_progress_status`` on every member of every duplicate group; no survivor
    is kept. Change set: (experiment_record_id, old_status, new_status). Members that are not given are searched
    once, for the table and the change set."""
    records = current_records(t) if records is None else records
    if members is None:
        members = stage(duplicate_record_members(t, cfg, records).select("experiment_record_id").distinct(), "duplicate-records")
    return Correction(*set_status(records, members, cfg.in_progress_status))


def record_status_change_set(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """One row per record whose status either demotion changes, with the reasons joined in
    alphabetical order ('duplicate', 'short_duration' or 'duplicate,short_duration')."""
    records = current_records(t) if records is None else records
    reasons = (
        duplicate_record_members(t, cfg, records).select("experiment_record_id", F.lit("duplicate").alias("reason"))
        .unionByName(short_durations_by_group(t, cfg, records).select("experiment_record_id",
                                                                       F.lit("short_duration").alias("reason")))
        .groupBy("experiment_record_id")
        .agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reason"))
    )
    return (
        records.select("experiment_record_id", F.col("curation_status").alias("old_status"))
        .join(reasons, "experiment_record_id")
        .where(~F.col("old_status").eqNullSafe(F.lit(cfg.in_progress_status)))
        .select("experiment_record_id", "old_status", F.lit(cfg.in_progress_status).cast("int").alias("new_status"),
                "reason")
    )


def repair_unit_spellings(t: Tables, records: DataFrame | None = None) -> Correction:
    """Rewrite recorded units that differ from one catalog unit only in case or outer spaces: ' MMHG'
    becomes 'mmHg'. Known units are those of the generic conversions and the standard units. A unit that is known,
    matches none or matches several spellings stays, so a second run changes nothing. Change set:
    (experiment_record_id, old_unit, new_unit)."""
    records = current_records(t) if records is None else records
    known = (
        t.unit_scales.select(F.explode(F.array("unit_from", "unit_to")).alias("unit"))
        .unionByName(t.standard_units.select(F.col("standard_unit").alias("unit"))).where(F.col("unit") != "")
    )
    spellings = known.groupBy(F.lower(F.trim("unit")).alias("_key")).agg(F.collect_set("unit").alias("_known"))
    joined = records.join(spellings, F.lower(F.trim("measurement_units")) == F.col("_key"), "left")
    misspelt = (F.size("_known") == 1) & ~F.array_contains("_known", F.col("measurement_units"))
    repaired = joined.withColumn("_old", F.col("measurement_units")).withColumn(
        "measurement_units", F.when(misspelt, F.col("_known")[0]).otherwise(F.col("measurement_units")))
    changes = repaired.where(F.col("_old") != F.col("measurement_units")).select(
        "experiment_record_id", F.col("_old").alias("old_unit"), F.col("measurement_units").alias("new_unit"))
    return Correction(repaired.select(*RECORD_COLUMNS), changes)
