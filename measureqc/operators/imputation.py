"""Propose units for records that lack one, learned from records that state one."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.relational import current_records, is_active, record_terms
from measureqc.model import QcConfig, Tables


class UnitModel(NamedTuple):
    by_term: DataFrame       # ont_id, predicted_unit, confidence
    by_magnitude: DataFrame  # ont_id, _magnitude, predicted_unit, confidence (well-supported cells only)


def _magnitude(value: F.Column) -> F.Column:
    """Order of magnitude of a value; units of one family differ by powers of ten."""
    return F.when(value.isNotNull() & (value != 0), F.floor(F.log10(F.abs(value))).cast("int"))


def _mode(labeled: DataFrame, keys: list[str], min_support: int = 1) -> DataFrame:
    counts = labeled.groupBy(*keys, "measurement_units").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    ranked = counts.withColumn("_total", F.sum("_n").over(by_key)).withColumn(
        "_pick", F.row_number().over(by_key.orderBy(F.desc("_n"), F.asc("measurement_units")))
    )
    return ranked.where((F.col("_pick") == 1) & (F.col("_total") >= min_support)).select(
        *keys, F.col("measurement_units").alias("predicted_unit"),
        (F.col("_n") / F.col("_total")).alias("confidence"),
    )


def labeled_records(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Active records with a clinical measurement row, their term, unit and value magnitude."""
    records = current_records(t) if records is None else records
    return record_terms(
        t, records.where(is_active(cfg)).select("experiment_record_id", "clinical_measurement_id",
                                                 "measurement_units", "measurement_value")
    ).withColumn("_magnitude", _magnitude(F.col("measurement_value")))


def fit_unit_model(labeled: DataFrame, min_support: int = 5) -> UnitModel:
    """Per term, the most common unit; per (term, magnitude) cell with at least
    ``min_support`` labeled records, the most common unit of that cell. Ties go to the
    smallest unit text. Both are small aggregate tables."""
    known = labeled.where(F.col("measurement_units").isNotNull())
    return UnitModel(_mode(known, ["ont_id"]), _mode(known, ["ont_id", "_magnitude"], min_support))


def predict_units(model: UnitModel, rows: DataFrame) -> DataFrame:
    """Predicted unit and confidence for rows with ``ont_id`` and ``_magnitude``: the cell's
    unit when the cell is well supported, else the term's. Rows of unseen terms drop out."""
    cell = model.by_magnitude.select("ont_id", "_magnitude", F.col("predicted_unit").alias("_cell_unit"),
                                     F.col("confidence").alias("_cell_conf"))
    term = model.by_term.select("ont_id", F.col("predicted_unit").alias("_term_unit"),
                                F.col("confidence").alias("_term_conf"))
    joined = rows.join(term, "ont_id").join(cell, ["ont_id", "_magnitude"], "left")
    return joined.withColumn("predicted_unit", F.coalesce("_cell_unit", "_term_unit")).withColumn(
        "confidence", F.when(F.col("_cell_unit").isNotNull(), F.col("_cell_conf")).otherwise(F.col("_term_conf"))
    ).drop("_cell_unit", "_cell_conf", "_term_unit", "_term_conf")


def impute_missing_units(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                         min_support: int = 5) -> DataFrame:
    """(experiment_record_id, ont_id, predicted_unit, confidence) for every active record with
    no unit whose term has at least one labeled record."""
    labeled = labeled_records(t, cfg, records)
    model = fit_unit_model(labeled, min_support)
    missing = labeled.where(F.col("measurement_units").isNull())
    return predict_units(model, missing).select("experiment_record_id", "ont_id", "predicted_unit", "confidence")


def unit_imputation_accuracy(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                             holdout_percent: int = 20, seed: int = 7, min_support: int = 5) -> DataFrame:
    """Held-out accuracy of the unit model and of the per-term majority baseline.

    Labeled records are split by a hash of the record id (deterministic, so a re-run task
    sees the same split): ``holdout_percent`` percent are held out, the rest train both
    models. Held-out records of a term unseen in training count as misses for both.
    Returns one row: held_out, model_accuracy, baseline_accuracy.
    """
    labeled = labeled_records(t, cfg, records).where(F.col("measurement_units").isNotNull())
    bucket = F.pmod(F.xxhash64(F.col("experiment_record_id"), F.lit(seed)), F.lit(100))
    split = labeled.withColumn("_held", bucket < holdout_percent)
    train, test = split.where(~F.col("_held")), split.where(F.col("_held"))
    model = fit_unit_model(train, min_support)
    predicted = predict_units(model, test.select("experiment_record_id", "ont_id", "_magnitude"))
    baseline = model.by_term.select("ont_id", F.col("predicted_unit").alias("_baseline"))
    scored = (
        test.select("experiment_record_id", "ont_id", "measurement_units")
        .join(predicted.select("experiment_record_id", "predicted_unit"), "experiment_record_id", "left")
        .join(baseline, "ont_id", "left")
    )

    def hit(c: str) -> F.Column:
        return F.coalesce((F.col(c) == F.col("measurement_units")).cast("long"), F.lit(0))

    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        (F.sum(hit("predicted_unit")) / F.count(F.lit(1))).alias("model_accuracy"),
        (F.sum(hit("_baseline")) / F.count(F.lit(1))).alias("baseline_accuracy"),
    )
