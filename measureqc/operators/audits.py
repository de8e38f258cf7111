"""Audits: findings about records and catalogs. None of these changes a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.columns import edit_link, paged_edit_links, report_rounded_sem
from measureqc.functions.relational import (
    bridge_pairs,
    current_records,
    is_active,
    is_curated,
    never_broadcast,
    not_in,
    record_conditions,
    record_terms,
    unconvertible,
)
from measureqc.functions.staging import stage
from measureqc.model import QcConfig, Tables

DURATION_COLUMNS = ["study_id", "experiment_id", "experiment_name", "experiment_record_id",
                    "exp_cond_ont_id", "duration"]


def short_durations(t: Tables, cfg: QcConfig = QcConfig(), link: str = "group", records: DataFrame | None = None,
                    skip_exempt: bool = True) -> DataFrame:
    """Short duration bounds of ``cfg.duration_term`` conditions of active records whose
    experiment, study and method exist, with conditions reached through ``link`` ("direct"
    or "group") and, with ``skip_exempt``, exempt studies left out. One row per short bound."""
    records = current_records(t) if records is None else records
    bounds = ["exp_cond_dur_sec_low_bound", "exp_cond_dur_sec_high_bound"]

    def short(c: str) -> F.Column:
        return (F.col(c) > 0) & (F.col(c) < F.lit(cfg.min_seconds))

    # Term and "some bound is short" are applied before the unpivot, so they reach the scan.
    conditions = (
        t.experiment_condition.where((F.col("exp_cond_ont_id") == F.lit(cfg.duration_term))
                                     & (short(bounds[0]) | short(bounds[1])))
        .select("experiment_condition_id", "experiment_record_id", "exp_cond_ont_id", *bounds)
        .unpivot(["experiment_condition_id", "experiment_record_id", "exp_cond_ont_id"],
                 bounds, "bound", "duration")
        .where(short("duration"))
        .drop("bound")
    )
    active = records.where(is_active(cfg)).select(
        "experiment_record_id", "experiment_id", "measurement_method_id", "condition_group_id"
    )
    experiments = t.experiment.select("experiment_id", "study_id", "experiment_name").join(
        t.study.select("study_id"), "study_id", "left_semi"
    )
    if skip_exempt:
        experiments = experiments.where(~F.col("study_id").isin(list(cfg.exempt_studies)))
    flagged = (
        record_conditions(t, active, conditions, link)
        .join(never_broadcast(t.measurement_method.select("measurement_method_id").distinct()), "measurement_method_id")
        .join(experiments, "experiment_id")
    )
    return flagged.select(*DURATION_COLUMNS)


def short_condition_durations(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """One row per short duration bound (0 < bound < ``cfg.min_seconds``) of a condition with
    term ``cfg.duration_term`` owned, through the direct condition link, by an active record
    whose experiment, study and method exist. A condition with both bounds short gives two
    rows; the result is a multiset."""
    return short_durations(t, cfg, "direct", records, skip_exempt=False)


def short_durations_by_group(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """As ``short_condition_durations``, linking conditions through the record's condition
    group (every record of a shared group gets rows) and skipping exempt studies."""
    return short_durations(t, cfg, "group", records, skip_exempt=True)


def short_duration_edit_links(violations: DataFrame, cfg: QcConfig = QcConfig(),
                              ids_per_link: int | None = None) -> DataFrame:
    """One curation edit link per condition term over rows of a short-duration audit. With
    ``ids_per_link`` the link is split into numbered pages of that many ids (same tokens, same
    order), so no row grows with the number of findings."""
    if ids_per_link:
        return paged_edit_links(violations, "exp_cond_ont_id", "experiment_record_id", cfg.base_url, ids_per_link)
    return violations.groupBy("exp_cond_ont_id").agg(
        edit_link(cfg.base_url, F.col("experiment_record_id")).alias("record_urls")
    )


def short_duration_record_count(violations: DataFrame) -> DataFrame:
    """Distinct flagged records and flagged rows of a short-duration audit, as one row."""
    return violations.agg(
        F.countDistinct("experiment_record_id").cast("long").alias("flagged_records"),
        F.count(F.lit(1)).cast("long").alias("flagged_rows"),
    )


def null_unit_conversions(t: Tables) -> DataFrame:
    """Term-specific conversions whose scale or zero offset is missing, repeats kept."""
    return t.term_unit_scales.where(F.col("term_specific_scale").isNull() | F.col("zero_offset").isNull())


def invalid_strain_usage(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Live strain terms (prefix ``cfg.strain_prefix``, ``is_obsolete = 0``) without a synonym
    starting with ``cfg.synonym_prefix`` in any case, used by the sample of a record whose
    status is set and is not ``cfg.strain_audit_skip_status``."""
    records = current_records(t) if records is None else records
    prefix = cfg.synonym_prefix.lower()
    has_canonical = F.coalesce(
        F.exists(F.col("synonyms"), lambda s: F.startswith(F.lower(s), F.lit(prefix))), F.lit(False)
    )
    candidates = t.ont_terms.where(
        F.col("term_acc").startswith(cfg.strain_prefix) & (F.col("is_obsolete") == 0) & ~has_canonical
    ).select("term_acc", "term")
    # Narrow samples to candidate strains (a catalog-sized set) before touching the records.
    samples = t.animal_sample.select("sample_id", F.col("strain_ont_id").alias("term_acc")).join(
        candidates.select("term_acc"), "term_acc", "left_semi"
    )
    using = records.where(
        F.col("curation_status").isNotNull() & (F.col("curation_status") != F.lit(cfg.strain_audit_skip_status))
    ).select("sample_id")
    in_use = samples.join(using, "sample_id", "left_semi").select("term_acc")
    return candidates.join(in_use, "term_acc", "left_semi")


def terms_missing_standard_unit(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Curated-record count per measurement term that has no standard unit (SQL ``NOT IN``
    semantics), with the term's label, largest first."""
    records = current_records(t) if records is None else records
    counts = (
        record_terms(t, records.where(is_curated(cfg)).select("clinical_measurement_id"))
        .groupBy("ont_id").agg(F.count(F.lit(1)).alias("record_count"))
    )
    missing = not_in(counts, "ont_id", t.standard_units.select("ont_id"))
    labels = t.ont_terms.select(F.col("term_acc").alias("ont_id"), "term")
    return (
        missing.join(labels, "ont_id", "left")
        .select("ont_id", "term", "record_count")
        .orderBy(F.desc("record_count"), F.asc_nulls_last("ont_id"))
    )


def undefined_unit_conversions(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Active-record count per (term, unit) that the term-specific catalog cannot convert to
    the term's standard unit, largest first. Records are counted before any join, so the
    anti join sees one row per (term, unit)."""
    records = current_records(t) if records is None else records
    groups = (
        record_terms(t, records.where(is_active(cfg)).select("clinical_measurement_id", "measurement_units"))
        .groupBy("ont_id", "measurement_units")
        .agg(F.count(F.lit(1)).alias("number_of_records_affected"))
        .join(t.standard_units.select("ont_id", "standard_unit"), "ont_id")
    )
    return (
        unconvertible(groups, t.term_unit_scales)
        .select("ont_id", "measurement_units", "standard_unit", "number_of_records_affected")
        .orderBy(F.desc("number_of_records_affected"), F.asc_nulls_last("ont_id"),
                 F.asc_nulls_last("measurement_units"))
    )


def missing_sem_preview(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Curated records whose SEM could be derived (SD set, SEM missing, animal count > 0),
    with the raw SEM = SD / sqrt(N) and the report-rounded SEM."""
    records = current_records(t) if records is None else records
    eligible = records.where(
        is_curated(cfg) & F.col("measurement_sd").isNotNull() & F.col("measurement_sem").isNull()
    ).select("experiment_record_id", "sample_id", "measurement_sem", "measurement_sd")
    samples = t.animal_sample.where(F.col("number_of_animals") > 0).select("sample_id", "number_of_animals")
    raw = F.col("measurement_sd") / F.sqrt(F.col("number_of_animals"))
    return (
        eligible.join(samples, "sample_id")
        .withColumn("sem_raw", raw)
        .withColumn("sem_rounded", report_rounded_sem(F.col("sem_raw")))
        .select("experiment_record_id", "measurement_sem", "measurement_sd", "number_of_animals",
                "sem_raw", "sem_rounded")
    )


def inconsistent_sd_sem_count(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                              max_deviation: float = 0.1) -> DataFrame:
    """Curated records whose stored SEM differs from SD / sqrt(N) by more than ``max_deviation`` of it, with the
    animal count that SD and SEM imply (NULL for a SEM of 0). Such a record would spread its contradiction through
    the derivations."""
    records = current_records(t) if records is None else records
    stored = records.where(is_curated(cfg) & F.col("measurement_sd").isNotNull() & F.col("measurement_sem").isNotNull()).select(
        "experiment_record_id", "sample_id", "measurement_sd", "measurement_sem")
    samples = t.animal_sample.where(F.col("number_of_animals") > 0).select("sample_id", "number_of_animals")
    implied = F.round(F.pow(F.try_divide("measurement_sd", "measurement_sem"), 2), 0).try_cast("long")
    return (
        stored.join(samples, "sample_id").withColumn("expected_sem", F.col("measurement_sd") / F.sqrt("number_of_animals"))
        .where(F.abs(F.col("measurement_sem") - F.col("expected_sem")) > max_deviation * F.abs("expected_sem"))
        .select("experiment_record_id", "sample_id", "measurement_sd", "measurement_sem", "number_of_animals", "expected_sem",
                implied.alias("implied_animals"))
    )


def strain_term_replacements(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """For each strain term in use that is obsolete or lacks the canonical strain-id synonym: the records that
    use it, how many valid strain terms share a name with it, and the only one, if it is, as ``replacement``.

    Names are the label and the synonyms, compared without case and outer spaces; blank ones match nothing. Records
    count as in ``invalid_strain_usage``."""
    records = current_records(t) if records is None else records
    canonical = F.exists(F.coalesce("synonyms", F.array().cast("array<string>")),
                         lambda s: F.coalesce(F.startswith(F.lower(s), F.lit(cfg.synonym_prefix.lower())), F.lit(False)))
    reason = F.when(F.col("is_obsolete") == 1, "obsolete").when((F.col("is_obsolete") == 0) & ~canonical, "no_strain_id")
    strains = t.ont_terms.where(F.col("term_acc").startswith(cfg.strain_prefix)).withColumn("reason", reason)
    names = strains.select("term_acc", "reason", (canonical & (F.col("is_obsolete") == 0)).alias("_valid"), F.explode(F.concat(
        F.array("term"), F.coalesce("synonyms", F.array().cast("array<string>")))).alias("_name")).withColumn("_name", F.lower(F.trim("_name")))
    names = names.where(F.col("_name") != "").distinct()
    valid = names.where("_valid").select("_name", F.col("term_acc").alias("_candidate"))
    found = names.where("reason is not null").join(valid, "_name").groupBy("term_acc").agg(
        F.countDistinct("_candidate").alias("candidates"), F.min("_candidate").alias("_only"))
    rejected = strains.where("reason is not null").select("term_acc", "term", "reason")
    samples = t.animal_sample.select("sample_id", F.col("strain_ont_id").alias("term_acc")).join(rejected.select("term_acc"), "term_acc", "left_semi")
    using = records.where(F.col("curation_status") != F.lit(cfg.strain_audit_skip_status)).select("experiment_record_id", "sample_id")
    used = using.join(samples, "sample_id").groupBy("term_acc").agg(F.countDistinct("experiment_record_id").alias("record_count"))
    return rejected.join(used, "term_acc").join(found, "term_acc", "left").select(
        "term_acc", "term", "reason", "record_count", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("replacement"))


def condition_link_mismatch(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Records whose condition set differs between the direct link and the group link.

    Both links are turned into (record, condition) pairs tagged with their origin and folded
    with two aggregations, so no set is ever collected into one row.
    """
    records = current_records(t) if records is None else records
    ids = records.select("experiment_record_id", "condition_group_id")
    direct = (
        t.experiment_condition.select("experiment_record_id", "experiment_condition_id")
        .join(ids.select("experiment_record_id"), "experiment_record_id", "left_semi")
        .withColumn("_d", F.lit(1)).withColumn("_g", F.lit(0))
    )
    existing = t.experiment_condition.select("experiment_condition_id")
    group = (
        ids.join(bridge_pairs(t).join(existing, "experiment_condition_id", "left_semi"), "condition_group_id")
        .select("experiment_record_id", "experiment_condition_id")
        .withColumn("_d", F.lit(0)).withColumn("_g", F.lit(1))
    )
    pairs = direct.unionByName(group).groupBy("experiment_record_id", "experiment_condition_id").agg(
        F.max("_d").alias("_d"), F.max("_g").alias("_g")
    )
    per_record = pairs.groupBy("experiment_record_id").agg(
        F.sum("_d").cast("long").alias("direct_conditions"),
        F.sum("_g").cast("long").alias("group_conditions"),
        F.sum(F.col("_d") * (1 - F.col("_g"))).cast("long").alias("only_direct"),
        F.sum(F.col("_g") * (1 - F.col("_d"))).cast("long").alias("only_group"),
    )
    return per_record.where((F.col("only_direct") > 0) | (F.col("only_group") > 0))


def unit_usage_profile(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Record count per (term, unit, status) over all current records; a record without a
    clinical measurement row counts under a NULL term."""
    records = current_records(t) if records is None else records
    return (
        record_terms(t, records.select("clinical_measurement_id", "measurement_units", "curation_status"), "left")
        .groupBy("ont_id", "measurement_units", "curation_status")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def with_standard_values(t: Tables, records: DataFrame, how: str = "inner", measured: str | None = None) -> DataFrame:
    """Records, with any columns besides their measurement, unit and value, extended by ``ont_id``,
    ``standard_unit``, ``conversion`` (see ``standardize_measurement_values``), ``standard_value`` and
    ``unit_scale``, the factor that also converts a spread: 1 for the same unit, NULL without a conversion.
    With ``how="left"`` records without a clinical measurement row stay, as 'no_standard_unit'; ``measured`` names a
    column that tells them apart (see ``record_terms``)."""
    rows = record_terms(t, records, how, measured).join(t.standard_units.select("ont_id", "standard_unit"), "ont_id", "left")
    factors = (
        t.term_unit_scales.where(F.col("term_specific_scale").isNotNull() & F.col("zero_offset").isNotNull())
        .select("ont_id", F.col("unit_from").alias("measurement_units"), F.col("unit_to").alias("standard_unit"),
                "term_specific_scale", "zero_offset")
        .distinct()
        .groupBy("ont_id", "measurement_units", "standard_unit")
        .agg(F.count(F.lit(1)).alias("_factors"), F.first("term_specific_scale").alias("_scale"),
             F.first("zero_offset").alias("_offset"))
    )
    joined = rows.join(factors, ["ont_id", "measurement_units", "standard_unit"], "left")
    conversion = (
        F.when(F.col("standard_unit").isNull(), F.lit("no_standard_unit"))
        .when(F.col("measurement_value").isNull(), F.lit("no_value"))
        .when(F.col("measurement_units") == F.col("standard_unit"), F.lit("same_unit"))
        .when(F.col("_factors") == 1, F.lit("converted"))
        .when(F.col("_factors") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("no_conversion"))
    )
    standard_value = (
        F.when(F.col("conversion") == "same_unit", F.col("measurement_value"))
        .when(F.col("conversion") == "converted",
              F.col("measurement_value") * F.col("_scale") + F.col("_offset"))
    )
    unit_scale = F.when(F.col("conversion") == "same_unit", F.lit(1.0)).when(F.col("conversion") == "converted", F.abs("_scale"))
    return (joined.withColumn("conversion", conversion).withColumn("standard_value", standard_value)
            .withColumn("unit_scale", unit_scale).drop("_factors", "_scale", "_offset"))


def standardize_measurement_values(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Each active record's value in its term's standard unit, or the reason it cannot be
    converted: no_standard_unit, no_value, same_unit, converted, ambiguous, no_conversion."""
    records = current_records(t) if records is None else records
    rows = records.where(is_active(cfg)).select("experiment_record_id", "clinical_measurement_id",
                                                "measurement_units", "measurement_value")
    return with_standard_values(t, rows).select(
        "experiment_record_id", "ont_id", "measurement_units", "standard_unit", "measurement_value",
        "standard_value", "conversion",
    )


def orphan_record_references(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """One row per current record and broken reference (experiment, study, sample,
    clinical_measurement, measurement_method, condition_group), with the failing id."""
    records = current_records(t) if records is None else records

    def keys(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    # Experiment and study are joined to each other first (both are dimensions), so the
    # records meet them in a single join.
    studies = keys(t.study, "study_id", "_s").withColumnRenamed("study_id", "_study_id")
    experiments = t.experiment.select(
        "experiment_id", F.col("study_id").alias("_study_id"), F.lit(True).alias("_e")
    ).join(studies, "_study_id", "left")
    groups = keys(t.cond_group_experiment_cond, "condition_group_id", "_g")
    joined = (
        records.select("experiment_record_id", "experiment_id", "sample_id", "clinical_measurement_id",
                       "measurement_method_id", "condition_group_id")
        .join(experiments, "experiment_id", "left")
        .join(keys(t.animal_sample, "sample_id", "_a"), "sample_id", "left")
        .join(keys(t.clinical_measurement, "clinical_measurement_id", "_c"), "clinical_measurement_id", "left")
        .join(keys(t.measurement_method, "measurement_method_id", "_m"), "measurement_method_id", "left")
        .join(groups, "condition_group_id", "left")
    )

    def ref(name: str, failed, missing) -> F.Column:
        return F.struct(F.lit(name).alias("reference"), missing.cast("long").alias("missing_id"),
                        failed.alias("_failed"))

    def missing(flag: str) -> F.Column:
        return F.col(flag).isNull()

    refs = F.array(
        ref("experiment", missing("_e"), F.col("experiment_id")),
        ref("study", F.col("_e").isNotNull() & missing("_s"), F.col("_study_id")),
        ref("sample", missing("_a"), F.col("sample_id")),
        ref("clinical_measurement", missing("_c"), F.col("clinical_measurement_id")),
        ref("measurement_method", missing("_m"), F.col("measurement_method_id")),
        ref("condition_group", missing("_g"), F.col("condition_group_id")),
    )
    return (
        joined.select("experiment_record_id", F.inline(F.filter(refs, lambda r: r["_failed"])))
        .drop("_failed")
    )


def unknown_term_references(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Active-record count per (role, accession) whose accession is missing from the term
    table ('unknown') or obsolete ('obsolete'). Accessions are matched against the catalog
    first, so only problem rows reach the distinct count. The active records are staged, since each role reads them."""
    records = current_records(t) if records is None else records
    active = stage(records.where(is_active(cfg)).select(
        "experiment_record_id", "sample_id", "clinical_measurement_id", "measurement_method_id", "condition_group_id"
    ), "term-reference-records")
    strain = active.join(t.animal_sample.select("sample_id", F.col("strain_ont_id").alias("term_acc")), "sample_id")
    measurement = active.join(
        never_broadcast(t.clinical_measurement.select("clinical_measurement_id", F.col("clinical_measurement_ont_id").alias("term_acc"))),
        "clinical_measurement_id")
    method = active.join(
        never_broadcast(t.measurement_method.select("measurement_method_id", F.col("measurement_method_ont_id").alias("term_acc"))),
        "measurement_method_id")
    condition = record_conditions(
        t, active.select("experiment_record_id", "condition_group_id"),
        t.experiment_condition.select("experiment_condition_id", "experiment_record_id",
                                      F.col("exp_cond_ont_id").alias("term_acc")),
        "group",
    )
    uses = None
    for role, df in (("strain", strain), ("measurement", measurement), ("method", method), ("condition", condition)):
        part = df.select(F.lit(role).alias("role"), "term_acc", "experiment_record_id").where(F.col("term_acc").isNotNull())
        uses = part if uses is None else uses.unionByName(part)
    terms = t.ont_terms.select("term_acc", F.lit(True).alias("_known"), "is_obsolete")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("is_obsolete") == 1, F.lit("obsolete"))
    )
    return (
        uses.join(terms, "term_acc", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .groupBy("role", "term_acc", "problem")
        .agg(F.countDistinct("experiment_record_id").cast("long").alias("record_count"))
        .select("role", "term_acc", "problem", "record_count")
    )


def measurement_value_quantiles(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 50% and 99% values per (term, unit) of active records, with the exact
    count. Each group keeps a bounded quantile sketch (relative rank error 1/``accuracy``), so
    a hot group costs no more memory than a small one."""
    records = current_records(t) if records is None else records
    rows = record_terms(
        t, records.where(is_active(cfg) & F.col("measurement_value").isNotNull())
        .select("clinical_measurement_id", "measurement_units", "measurement_value")
    )
    q = F.percentile_approx("measurement_value", [0.01, 0.5, 0.99], accuracy)
    return (
        rows.groupBy("ont_id", "measurement_units")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("ont_id", "measurement_units", "n_values", F.col("_q")[0].alias("p01"),
                F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_strains_per_term(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                                     rsd: float = 0.01) -> DataFrame:
    """Exact active-record count and approximate (HyperLogLog++) distinct strain count per
    measurement term, over records with a clinical measurement and a sample row."""
    records = current_records(t) if records is None else records
    rows = record_terms(
        t, records.where(is_active(cfg)).select("clinical_measurement_id", "sample_id")
    ).join(t.animal_sample.select("sample_id", "strain_ont_id"), "sample_id")
    return rows.groupBy("ont_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("strain_ont_id", rsd).cast("long").alias("n_strains"),
    )
