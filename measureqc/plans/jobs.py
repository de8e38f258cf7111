"""The scheduled runs.

``audit_and_repair_run`` audits, repairs the unit catalog and derives statistics, but never
changes a curation status. ``weekly_qc_run`` first sends flagged records back to curation
(optionally duplicates too), so the later steps no longer see them as active.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.relational import current_records, term_usage
from measureqc.functions.staging import stage
from measureqc.model import RECORD_COLUMNS, QcConfig, Tables
from measureqc.operators import audits, corrections, duplicates
from measureqc.plans.catalog import reconcile_unit_catalog
from measureqc.plans.reports import audit_lines, count_metrics


class RunResult(NamedTuple):
    tables: Tables
    records: DataFrame
    reports: dict
    changes: dict
    metrics: DataFrame


def _repairs(t: Tables, cfg: QcConfig, records: DataFrame, reports: dict, changes: dict,
             counted: dict, null_conversions_first: bool = True) -> tuple[Tables, DataFrame]:
    """Catalog checks and repairs and the statistic derivations shared by both runs."""
    if null_conversions_first:
        reports["null_unit_conversions"] = audits.null_unit_conversions(t)
    usage = term_usage(t, records).checkpoint()
    rec = reconcile_unit_catalog(t, cfg, usage=usage)
    repaired = rec.tables(t)
    reports["standard_unit_candidates"] = rec.candidates
    reports["standard_unit_inserts"] = rec.standard_unit_inserts
    reports["identity_scale_inserts"] = rec.identity_scale_inserts
    reports["retarget_term_scales_changes"] = rec.retarget_changes
    reports["backfill_term_scales"] = rec.backfill_inserts
    reports["terms_missing_standard_unit"] = audits.terms_missing_standard_unit(repaired, cfg, records)
    reports["undefined_unit_conversions"] = audits.undefined_unit_conversions(repaired, cfg, records)

    stats = corrections.derive_sem_and_sd(repaired, cfg, records)
    fixed = stage(stats.table, "run-records-derived")
    animals = corrections.derive_animal_count(repaired, cfg, fixed)
    samples = stage(animals.table, "run-samples-derived")
    final = repaired.replace(animal_sample=samples)
    reports["missing_sem_preview"] = audits.missing_sem_preview(final, cfg, fixed)
    reports["animal_count_rejects"] = animals.rejects
    changes["statistics"] = stats.changes
    changes["animal_count"] = animals.changes

    counted.update({
        "standard_unit_candidates": rec.candidates,
        "standard_units_inserted": rec.standard_unit_inserts,
        "identity_scales_inserted": rec.identity_scale_inserts,
        "term_scales_retargeted": rec.retarget_matched.select(F.col("matched_rows").alias("value")),
        "term_scales_backfilled": rec.backfill_inserts,
        "terms_missing_standard_unit": reports["terms_missing_standard_unit"],
        "undefined_unit_conversions": reports["undefined_unit_conversions"],
        "sem_derived": stats.changes.where(F.col("column") == "measurement_sem"),
        "sd_derived": stats.changes.where(F.col("column") == "measurement_sd"),
        "animal_counts_derived": animals.changes,
        "animal_count_rejects": animals.rejects,
        "missing_sem_preview": reports["missing_sem_preview"],
    })
    return final, fixed


def audit_and_repair_run(t: Tables, cfg: QcConfig = QcConfig()) -> RunResult:
    """Audits (direct-link short durations and their links, null conversions, strain usage),
    unit catalog reconciliation, the audits that depend on the repaired catalog, SEM/SD and
    animal-count derivation, and the SEM preview. Curation statuses are left alone."""
    records = stage(current_records(t), "run-records")
    reports: dict = {}
    changes: dict = {}
    violations = audits.short_condition_durations(t, cfg, records)
    reports["short_condition_durations"] = violations
    reports["short_duration_edit_links"] = audits.short_duration_edit_links(violations, cfg)
    reports["invalid_strain_usage"] = audits.invalid_strain_usage(t, cfg, records)
    counted = {
        "short_duration_links": reports["short_duration_edit_links"],
        "short_duration_records": violations.select("experiment_record_id").distinct(),
    }
    reports["null_unit_conversions"] = audits.null_unit_conversions(t)
    final, fixed = _repairs(t, cfg, records, reports, changes, counted, null_conversions_first=False)
    counted["null_unit_conversions"] = reports["null_unit_conversions"]
    counted["invalid_strain_usage"] = reports["invalid_strain_usage"]
    return RunResult(final, fixed, reports, changes, count_metrics(counted))


def weekly_qc_run(t: Tables, cfg: QcConfig = QcConfig(), with_duplicates: bool = False) -> RunResult:
    """The weekly run: optionally find duplicate groups and demote their members, then flag
    and demote short sodium-diet durations (grouped link, exempt studies skipped), and run
    the catalog checks, repairs and derivations on what is still active.

    Whole records are moved and written once for all demotions. Before that the checks read only the columns they
    need from the table, and the change sets are kept."""
    records = current_records(t)
    reports: dict = {}
    changes: dict = {}
    counted: dict = {}
    if with_duplicates:
        base = duplicates.first_condition_rows(t, cfg, records, materialize=True)
        groups = duplicates.duplicate_signature_groups(t, cfg, records, base)
        members = stage(duplicates.duplicate_record_members(t, cfg, records, groups, base), "run-duplicate-members")
        reports["duplicate_signature_groups"] = groups
        reports["duplicate_record_members"] = members
        reports["duplicate_group_links"] = duplicates.duplicate_group_links(members, cfg)
        demoted = corrections.demote_duplicates(t, cfg, records, members)
        changes["duplicate_demotions"] = stage(demoted.changes, "run-duplicate-demotions")
        counted["duplicate_groups"] = groups
        counted["duplicate_members_demoted"] = changes["duplicate_demotions"]
        records = demoted.table
    flagged = stage(audits.short_durations_by_group(t, cfg, records), "run-short-durations")
    reports["short_durations_by_group"] = flagged
    reports["short_duration_edit_links"] = audits.short_duration_edit_links(flagged, cfg)
    demoted = corrections.demote_short_durations(t, cfg, records, flagged)
    changes["short_duration_demotions"] = stage(demoted.changes, "run-short-duration-demotions")
    records = stage(demoted.table, "run-records-demoted")
    counted["short_duration_links"] = reports["short_duration_edit_links"]
    counted["short_durations_demoted"] = changes["short_duration_demotions"]
    reports["invalid_strain_usage"] = audits.invalid_strain_usage(t, cfg, records)
    counted["invalid_strain_usage"] = reports["invalid_strain_usage"]
    final, fixed = _repairs(t, cfg, records, reports, changes, counted)
    counted["null_unit_conversions"] = reports["null_unit_conversions"]
    return RunResult(final, fixed, reports, changes, count_metrics(counted))


def records_with_samples(result: RunResult) -> DataFrame:
    """The corrected records joined to their (corrected) samples."""
    samples = result.tables.animal_sample
    return result.records.select(*RECORD_COLUMNS).join(samples, "sample_id", "left")


def run_audit_lines(result: RunResult) -> DataFrame:
    return audit_lines(result.reports)
