"""Publish curated measurements in standard units, and estimate condition effects from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measureqc.functions.relational import bridge_pairs, current_records, is_curated, term_usage
from measureqc.functions.staging import stage
from measureqc.model import QcConfig, Tables
from measureqc.operators import corrections, units
from measureqc.operators.audits import with_standard_values


class Publication(NamedTuple):
    measurements: DataFrame
    quarantine: DataFrame


def repaired_tables(t: Tables, cfg: QcConfig = QcConfig()) -> Tables:
    """The tables after the weekly demotion and repairs, in order: short durations demoted, unit spellings
    repaired, standard units registered, generic conversions backfilled, SEM, SD and animal counts derived. Conversions
    are not retargeted, since that would keep factors of the old unit.

    Whole records are written twice: before their units are counted, and with all repairs. Both unit repairs read
    the same counts."""
    demoted = corrections.demote_short_durations(t, cfg).table
    spelt = stage(corrections.repair_unit_spellings(t, demoted).table, "publish-records-spelt")
    t = t.replace(experiment_record=spelt, records_current=True)
    usage = stage(term_usage(t, current_records(t)), "publish-term-usage")
    t = t.replace(standard_units=units.register_standard_units(t, units.standard_unit_candidates(t, cfg, usage=usage)).table)
    t = t.replace(term_unit_scales=units.backfill_term_scales(t, usage=usage).table)
    t = t.replace(experiment_record=stage(corrections.derive_sem_and_sd(t, cfg).table, "publish-records-derived"), records_current=True)
    return t.replace(animal_sample=corrections.derive_animal_count(t, cfg).table)


def standard_measurements(t: Tables, cfg: QcConfig = QcConfig()) -> Publication:
    """Curated measurements of repaired tables that have a value in their term's standard unit, with study, strain,
    sex, animal count and condition terms; SD and SEM are scaled like the value, without its offset. The other
    curated records come back as ``quarantine`` (experiment_record_id, reason): why they have no standard value, or
    'no_measurement' without a clinical measurement row.

    Condition terms are gathered once per condition group, not per record."""
    curated = current_records(t).where(is_curated(cfg)).select(
        "experiment_record_id", "experiment_id", "sample_id", "clinical_measurement_id", "condition_group_id", "measurement_value",
        "measurement_units", "measurement_sd", "measurement_sem")
    rows = stage(with_standard_values(t, curated, how="left", measured="_measured"), "publish-values")
    usable = F.col("conversion").isin("same_unit", "converted")
    terms = t.experiment_condition.where(F.col("exp_cond_ont_id") != "").select("experiment_condition_id", "exp_cond_ont_id")
    conditions = bridge_pairs(t).join(terms, "experiment_condition_id").groupBy("condition_group_id").agg(
        F.array_sort(F.collect_set("exp_cond_ont_id")).alias("conditions"))

    def blank(c: str | Column) -> Column:
        return F.nullif(c, F.lit(""))

    samples = t.animal_sample.select("sample_id", blank(F.col("strain_ont_id")).alias("strain_ont_id"),
                                     blank(F.lower(F.trim("sex"))).alias("sex"), "number_of_animals")
    published = (
        rows.where(usable).join(t.experiment.select("experiment_id", "study_id"), "experiment_id", "left")
        .join(samples, "sample_id", "left").join(conditions, "condition_group_id", "left")
        .select("experiment_record_id", "study_id", "ont_id", "strain_ont_id", "sex", "number_of_animals", "standard_unit",
                F.col("standard_value").alias("value"), (F.col("measurement_sd") * F.col("unit_scale")).alias("sd"),
                (F.col("measurement_sem") * F.col("unit_scale")).alias("sem"), "conditions")
    )
    reason = F.when(F.col("_measured").isNull(), "no_measurement").otherwise(F.col("conversion"))
    return Publication(published, rows.where(~usable).select("experiment_record_id", reason.alias("reason")))


def condition_effects(measurements: DataFrame) -> DataFrame:
    """How each condition shifts each measurement: the standardised mean difference between treated and untreated
    animals of the same study, strain and sex, pooled over all such comparisons by inverse variance.

    ``measurements`` are published ones; those with a study, a strain, a positive SD and two animals or more count, each for
    the animals of its sample. Treated are the records that hold the condition, controls all others of the group, and
    both must exist. An ``effect`` below a billionth is 0.

    Controls are the group without its treated records, so their sums are differences and no record is matched with
    another. Values are taken as distances from the group's mean, which keeps these differences exact enough.
    """
    group = ["study_id", "ont_id", "strain_ont_id", "sex"]
    rows = measurements.where("study_id is not null and strain_ont_id is not null and sd > 0 and number_of_animals >= 2").select(
        *group, F.col("number_of_animals").alias("n"), "value", "sd", "conditions")
    means = rows.groupBy(*group).agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    same_group = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in group]
    rows = stage(rows.alias("r").join(means.alias("m"), same_group).select("r.*", (F.col("value") - F.col("mean")).alias("x")), "effect-values")

    def sums(side: str) -> list[Column]:
        n, x = F.col("n"), F.col("x")
        return [F.count(F.lit(1)).alias(f"records{side}"), F.sum("n").alias(f"n{side}"), F.sum(n * x).alias(f"x{side}"),
                F.sum((n - 1) * F.col("sd") * F.col("sd") + n * x * x).alias(f"xx{side}")]

    treated = rows.withColumn("condition", F.explode("conditions")).groupBy(*group, "condition").agg(*sums("1"))
    whole = rows.groupBy(*group).agg(*sums(""))
    sides = treated.alias("r").join(whole.alias("m"), same_group).where("records > records1").select(
        *[f"r.{c}" for c in group], "condition", "n1", "x1", "xx1", (F.col("n") - F.col("n1")).alias("n0"),
        (F.col("x") - F.col("x1")).alias("x0"), (F.col("xx") - F.col("xx1")).alias("xx0"))
    n1, n0 = F.col("n1"), F.col("n0")
    squares = F.col("xx1") - F.col("x1") * F.col("x1") / n1 + F.col("xx0") - F.col("x0") * F.col("x0") / n0
    d = (F.col("x1") / n1 - F.col("x0") / n0) / F.sqrt(squares / (n1 + n0 - 2))
    effect = F.sum(F.col("d") / F.col("v")) / F.sum(1 / F.col("v"))
    return (
        sides.withColumn("d", d).withColumn("v", (n1 + n0) / (n1 * n0) + F.col("d") * F.col("d") / (2 * (n1 + n0)))
        .groupBy("ont_id", "condition").agg(
            F.count(F.lit(1)).alias("comparisons"), F.countDistinct("study_id").alias("studies"), F.sum(n1 + n0).alias("animals"),
            F.when(F.abs(effect) < 1e-9, 0.0).otherwise(effect).alias("effect"), (1 / F.sqrt(F.sum(1 / F.col("v")))).alias("standard_error"))
    )
