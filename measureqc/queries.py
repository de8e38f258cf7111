"""Ready-to-run jobs: each function takes a SparkSession and the folder holding the tables
(``<source>/<table>.parquet``) and returns the job's result as a DataFrame, with the default
configuration. Library users who hold DataFrames already call the operators directly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from measureqc.model import QcConfig
from measureqc.operators import audits, corrections, history, imputation, units, values
from measureqc.plans import catalog, incremental, jobs, publication
from measureqc.sinks import corrected, runs, snapshots
from measureqc.sinks.paths import fresh_dir
from measureqc.sources import load_tables, ontology
from measureqc.sources.snapshot import SNAPSHOT_PARTITIONS, clean_tables, snapshot_frames
from measureqc.streaming import history as history_streams
from measureqc.streaming import jobs as streams

CONFIG = QcConfig()


def short_condition_durations(spark: SparkSession, source: str) -> DataFrame:
    """Short sodium-diet duration bounds of active records, direct condition link."""
    return audits.short_condition_durations(load_tables(spark, source), CONFIG)


def short_durations_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Short sodium-diet duration bounds through condition groups, exempt studies skipped."""
    return audits.short_durations_by_group(load_tables(spark, source), CONFIG)


def short_duration_edit_links(spark: SparkSession, source: str) -> DataFrame:
    """One curation edit link per condition term over the short-duration findings."""
    t = load_tables(spark, source)
    return audits.short_duration_edit_links(audits.short_condition_durations(t, CONFIG), CONFIG)


def short_duration_record_count(spark: SparkSession, source: str) -> DataFrame:
    """Distinct records and rows flagged with a short sodium-diet duration."""
    t = load_tables(spark, source)
    return audits.short_duration_record_count(audits.short_condition_durations(t, CONFIG))


def null_unit_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Term conversions whose scale or zero offset is missing."""
    return audits.null_unit_conversions(load_tables(spark, source))


def invalid_strain_usage(spark: SparkSession, source: str) -> DataFrame:
    """Live strain terms in use that lack the canonical strain-id synonym."""
    return audits.invalid_strain_usage(load_tables(spark, source), CONFIG)


def terms_missing_standard_unit(spark: SparkSession, source: str) -> DataFrame:
    """Curated record count per term without a standard unit, largest first."""
    return audits.terms_missing_standard_unit(load_tables(spark, source), CONFIG)


def undefined_unit_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Active record count per (term, unit) that cannot be converted to the standard unit."""
    return audits.undefined_unit_conversions(load_tables(spark, source), CONFIG)


def missing_sem_preview(spark: SparkSession, source: str) -> DataFrame:
    """Curated records whose SEM can be derived, with raw and report-rounded SEM."""
    return audits.missing_sem_preview(load_tables(spark, source), CONFIG)


def condition_link_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Records whose direct and group-linked condition sets differ."""
    return audits.condition_link_mismatch(load_tables(spark, source))


def unit_usage_profile(spark: SparkSession, source: str) -> DataFrame:
    """Record count per (term, unit, status)."""
    return audits.unit_usage_profile(load_tables(spark, source))


def standardize_measurement_values(spark: SparkSession, source: str) -> DataFrame:
    """Each active value in its term's standard unit, or why not."""
    return audits.standardize_measurement_values(load_tables(spark, source), CONFIG)


def orphan_record_references(spark: SparkSession, source: str) -> DataFrame:
    """Every broken parent reference of every record."""
    return audits.orphan_record_references(load_tables(spark, source))


def unknown_term_references(spark: SparkSession, source: str) -> DataFrame:
    """Active records per (role, accession) using an unknown or obsolete accession."""
    return audits.unknown_term_references(load_tables(spark, source), CONFIG)


def measurement_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate 1%, 50% and 99% values per (term, unit)."""
    return audits.measurement_value_quantiles(load_tables(spark, source), CONFIG)


def approx_distinct_strains_per_term(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct strain count per measurement term."""
    return audits.approx_distinct_strains_per_term(load_tables(spark, source), CONFIG)


def _written(spark: SparkSession, result: units.CatalogChange | units.Retarget | corrections.Correction, name: str,
             returned: str = "table") -> DataFrame:
    """Write a corrected table and its change set as a new snapshot and return one of them read back."""
    target, today = fresh_dir(spark, name), dt.date.today()
    snapshots.write_snapshot(spark, {name: result.table, "changes": result.changes}, target, today)
    return snapshots.read_snapshot(spark, target, today, name if returned == "table" else returned)


def derive_sem(spark: SparkSession, source: str) -> DataFrame:
    """Records with missing curated SEM derived from SD and animal count."""
    return _written(spark, corrections.derive_sem(load_tables(spark, source), CONFIG), "experiment_record")


def derive_sd(spark: SparkSession, source: str) -> DataFrame:
    """Records with missing curated SD derived from SEM and animal count."""
    return _written(spark, corrections.derive_sd(load_tables(spark, source), CONFIG), "experiment_record")


def derive_animal_count(spark: SparkSession, source: str) -> DataFrame:
    """Samples with an unknown animal count derived from agreeing curated records."""
    return _written(spark, corrections.derive_animal_count(load_tables(spark, source), CONFIG), "animal_sample")


def animal_count_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Records whose animal-count derivation was refused, with the reason."""
    return corrections.derive_animal_count(load_tables(spark, source), CONFIG).rejects


def demote_short_durations(spark: SparkSession, source: str) -> DataFrame:
    """Records with short sodium-diet durations set to in progress."""
    return _written(spark, corrections.demote_short_durations(load_tables(spark, source), CONFIG), "experiment_record")


def demote_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Members of every duplicate group set to in progress."""
    return _written(spark, corrections.demote_duplicates(load_tables(spark, source), CONFIG), "experiment_record")


def record_status_change_set(spark: SparkSession, source: str) -> DataFrame:
    """One change row per demoted record, with the reasons."""
    return corrections.record_status_change_set(load_tables(spark, source), CONFIG)


def standard_unit_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Inferred standard unit of each term whose curated records use one unit."""
    return units.standard_unit_candidates(load_tables(spark, source), CONFIG)


def standard_unit_candidates_all_status(spark: SparkSession, source: str) -> DataFrame:
    """Units of candidate terms over records of every status."""
    return units.standard_unit_candidates(load_tables(spark, source), CONFIG, scope="all")


def register_identity_scales(spark: SparkSession, source: str) -> DataFrame:
    """Conversion table with identity rows for inferred standard units."""
    t = load_tables(spark, source)
    return _written(spark, units.register_identity_scales(t, units.standard_unit_candidates(t, CONFIG)), "term_unit_scales")


def register_standard_units(spark: SparkSession, source: str) -> DataFrame:
    """Standard unit table with the inferred standard units registered."""
    t = load_tables(spark, source)
    return _written(spark, units.register_standard_units(t, units.standard_unit_candidates(t, CONFIG)), "standard_units")


def retarget_term_scales(spark: SparkSession, source: str) -> DataFrame:
    """Term conversions pointed at their term's standard unit."""
    return _written(spark, units.retarget_term_scales(load_tables(spark, source)), "term_unit_scales")


def retarget_term_scales_changes(spark: SparkSession, source: str) -> DataFrame:
    """Term conversions whose target unit retargeting changes."""
    return units.retarget_term_scales(load_tables(spark, source)).changes


def backfill_term_scales(spark: SparkSession, source: str) -> DataFrame:
    """Generic conversions to copy into the term-specific table."""
    return _written(spark, units.backfill_term_scales(load_tables(spark, source)), "term_unit_scales", "changes")


def unit_conversion_closure(spark: SparkSession, source: str) -> DataFrame:
    """Every unit pair convertible through chains of generic conversions."""
    return units.unit_conversion_closure(load_tables(spark, source))


def impute_missing_units(spark: SparkSession, source: str) -> DataFrame:
    """Proposed units for active records whose unit is missing."""
    return imputation.impute_missing_units(load_tables(spark, source), CONFIG)


def unit_imputation_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Held-out accuracy of the unit proposals and of the per-term majority."""
    return imputation.unit_imputation_accuracy(load_tables(spark, source), CONFIG)


def incremental_short_duration_audit(spark: SparkSession, source: str) -> DataFrame:
    """Grouped short-duration audit of records modified since the stored watermark (a fresh
    state folder here, so every record is new)."""
    state = fresh_dir(spark, "incremental-short-durations")
    return incremental.incremental_short_duration_audit(spark, load_tables(spark, source), state, CONFIG)


def reconcile_unit_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Unit catalog reconciliation; returns the repaired term_unit_scales table."""
    return catalog.reconcile_unit_catalog(load_tables(spark, source), CONFIG).term_unit_scales


def reconcile_rerun_changes(spark: SparkSession, source: str) -> DataFrame:
    """Catalog changes made by a second reconciliation; none when idempotent."""
    return catalog.reconcile_rerun_changes(load_tables(spark, source), CONFIG)


def audit_and_repair_run(spark: SparkSession, source: str) -> DataFrame:
    """Audit-and-repair run; returns the corrected records joined to their corrected samples."""
    return jobs.records_with_samples(jobs.audit_and_repair_run(load_tables(spark, source), CONFIG))


def qc_summary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Metrics of an audit-and-repair run: findings, candidates, inserts, updates."""
    return jobs.audit_and_repair_run(load_tables(spark, source), CONFIG).metrics


def audit_log_lines(spark: SparkSession, source: str) -> DataFrame:
    """Audit log lines of an audit-and-repair run, per channel."""
    return jobs.run_audit_lines(jobs.audit_and_repair_run(load_tables(spark, source), CONFIG))


def _weekly(spark: SparkSession, source: str, with_duplicates: bool) -> DataFrame:
    result = jobs.weekly_qc_run(load_tables(spark, source), CONFIG, with_duplicates=with_duplicates)
    runs.write_run(spark, result, fresh_dir(spark, "weekly-run"), dt.date.today())
    return jobs.records_with_samples(result)


def weekly_qc_run(spark: SparkSession, source: str) -> DataFrame:
    """Runs the weekly job, writes its corrected tables, change sets and dated reports, and
    returns the corrected records."""
    return _weekly(spark, source, with_duplicates=False)


def weekly_qc_with_duplicate_demotion(spark: SparkSession, source: str) -> DataFrame:
    """The weekly job with duplicate demotion first; returns the corrected records."""
    return _weekly(spark, source, with_duplicates=True)


DATED_REPORTS = (
    "short_duration_edit_links", "null_unit_conversions", "missing_sem_preview", "invalid_strain_usage",
    "terms_missing_standard_unit", "undefined_unit_conversions", "short_durations_by_group",
)


def write_corrected_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Writes SEM/SD-corrected records and change set as a snapshot; returns the records."""
    target = fresh_dir(spark, "corrected-snapshot")
    return corrected.write_corrected_snapshot(spark, load_tables(spark, source), target, dt.date.today(), CONFIG)


def load_curation_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Validates and cleans the twelve tables, writes them as one snapshot and returns the
    cleaned records read back from it."""
    target = fresh_dir(spark, "curation-snapshot")
    today = dt.date.today()
    snapshots.write_snapshot(spark, snapshot_frames(clean_tables(load_tables(spark, source))), target, today,
                             SNAPSHOT_PARTITIONS)
    return snapshots.read_snapshot(spark, target, today, "experiment_record")


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_dir(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def _record_stream(spark: SparkSession, source: str) -> DataFrame:
    """The record table as a stream, stored as one file or as a folder of part files: a stream
    takes a single file only through a pattern."""
    return streams.record_stream(spark, f"{source}/{{experiment_record.parquet}}")


def stream_short_duration_audit(spark: SparkSession, source: str) -> DataFrame:
    """Grouped short-duration audit kept current over the record stream."""
    sink, checkpoint = _stream_dirs(spark, "stream-short-durations")
    stream = _record_stream(spark, source)
    return streams.stream_short_duration_audit(spark, load_tables(spark, source), stream, sink, checkpoint, CONFIG)


def stream_undefined_conversion_counts(spark: SparkSession, source: str) -> DataFrame:
    """Undefined-conversion counts kept current over the record stream."""
    sink, checkpoint = _stream_dirs(spark, "stream-undefined-conversions")
    stream = _record_stream(spark, source)
    return streams.stream_undefined_conversion_counts(spark, load_tables(spark, source), stream, sink, checkpoint, CONFIG)


def stream_duplicate_signature_counts(spark: SparkSession, source: str) -> DataFrame:
    """Duplicate signature counts kept current over the record stream."""
    sink, checkpoint = _stream_dirs(spark, "stream-duplicate-signatures")
    stream = _record_stream(spark, source)
    return streams.stream_duplicate_signature_counts(spark, load_tables(spark, source), stream, sink, checkpoint, CONFIG)


def stream_latest_record_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Current-records table upserted from the record stream."""
    target, checkpoint = _stream_dirs(spark, "stream-current-records")
    stream = _record_stream(spark, source)
    return streams.stream_latest_record_upsert(spark, stream, target, checkpoint)


def stream_short_duration_demotion(spark: SparkSession, source: str) -> DataFrame:
    """Current-records table with short-duration records demoted as they stream in."""
    target, checkpoint = _stream_dirs(spark, "stream-demotion")
    stream = _record_stream(spark, source)
    return streams.stream_short_duration_demotion(spark, load_tables(spark, source), stream, target,
                                                  f"{target}-changes", checkpoint, CONFIG)


def stream_record_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Curation-status changes between successive exports of a record, kept current over their stream."""
    sink, checkpoint = _stream_dirs(spark, "stream-status-changes")
    exports = streams.record_stream(spark, f"{source}/{{record_export.parquet}}", table="record_export")
    return history_streams.stream_record_status_changes(spark, exports, sink, checkpoint)


def returned_record_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """When each record sent back to curation was approved again, and what was corrected."""
    return history.returned_record_outcomes(load_tables(spark, source).record_export, CONFIG)


def unit_family_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Active records far from their term's median or in a unit of another family."""
    return values.unit_family_mismatch(load_tables(spark, source), CONFIG)


def strain_value_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Mean, spread and range per measurement term, strain and sex, in standard units."""
    return values.strain_value_ranges(load_tables(spark, source), CONFIG)


def repair_unit_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Records with misspelt units rewritten as the catalog spells them."""
    return _written(spark, corrections.repair_unit_spellings(load_tables(spark, source)), "experiment_record")


def load_ontology_terms(spark: SparkSession, source: str) -> DataFrame:
    """Ontology terms with synonyms from a table of their own; writes them and the quarantined synonyms
    as a snapshot and returns the terms read back."""
    target, today = fresh_dir(spark, "ontology-terms"), dt.date.today()
    loaded = ontology.load_ontology_terms(spark, source)
    snapshots.write_snapshot(spark, {"ont_terms": loaded.terms, "quarantine": loaded.quarantine}, target, today)
    return snapshots.read_snapshot(spark, target, today, "ont_terms")


def inconsistent_sd_sem_count(spark: SparkSession, source: str) -> DataFrame:
    """Curated records whose SD, SEM and animal count contradict each other."""
    return audits.inconsistent_sd_sem_count(load_tables(spark, source), CONFIG)


def strain_term_replacements(spark: SparkSession, source: str) -> DataFrame:
    """For each rejected strain term in use, the valid term of the same name; synonyms come from their own table."""
    return audits.strain_term_replacements(ontology.with_synonym_rows(load_tables(spark, source)), CONFIG)


def stale_conversion_factors(spark: SparkSession, source: str) -> DataFrame:
    """Term conversions whose factor contradicts the generic conversion between the same units."""
    return units.stale_conversion_factors(load_tables(spark, source))


def replay_quality_history(spark: SparkSession, source: str) -> DataFrame:
    """Records and their unit problems as of each past export."""
    return history.replay_quality_history(load_tables(spark, source), CONFIG)


def publish_standard_measurements(spark: SparkSession, source: str) -> DataFrame:
    """Runs the weekly demotion and repairs, writes the curated measurements in standard units and those left
    out as a snapshot, and returns the measurements read back."""
    target, today = fresh_dir(spark, "standard-measurements"), dt.date.today()
    result = publication.standard_measurements(publication.repaired_tables(load_tables(spark, source), CONFIG), CONFIG)
    snapshots.write_snapshot(spark, {"measurements": result.measurements, "quarantine": result.quarantine}, target, today)
    return snapshots.read_snapshot(spark, target, today, "measurements")


def condition_effects(spark: SparkSession, source: str) -> DataFrame:
    """How each condition shifts each measurement, over the published measurements of all studies."""
    return publication.condition_effects(publish_standard_measurements(spark, source))
