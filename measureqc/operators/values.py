"""Checks and summaries of measurement values in standard units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.graph import connected_components
from measureqc.functions.ranking import exact_medians
from measureqc.functions.relational import current_records, is_curated
from measureqc.functions.staging import stage
from measureqc.model import QcConfig, Tables
from measureqc.operators.audits import standardize_measurement_values, with_standard_values


def unit_families(t: Tables) -> DataFrame:
    """(unit, family): units joined by chains of generic conversions, each usable in both directions, are
    one family, named by its first unit."""
    edges = t.unit_scales.select(F.col("unit_from").alias("src"), F.col("unit_to").alias("dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(nodes, edges).select(F.col("id").alias("unit"), F.col("component").alias("family"))


def unit_family_mismatch(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                         factor: float = 100.0) -> DataFrame:
    """Active records that look entered in a wrong unit, with the ``problem``:

    - ``magnitude``: the value in the standard unit is ``factor`` times its term's median or more, or the
      median is ``factor`` times the value or more (signs apart; zeros are not judged);
    - ``family``: there is no conversion to the standard unit, and the generic conversions know both units but
      no chain joins them, such as mmHg for a term measured in g. Misspelt and missing units are not judged.

    ``term_median`` is the exact median over the term's active records.
    """
    rows = stage(standardize_measurement_values(t, cfg, records), "standard-values")
    medians = exact_medians(rows, "ont_id", "standard_value").withColumnRenamed("median", "term_median")
    families = unit_families(t)
    own = families.select(F.col("unit").alias("measurement_units"), F.col("family").alias("_own"))
    standard = families.select(F.col("unit").alias("standard_unit"), F.col("family").alias("_standard"))
    value, median = F.abs("standard_value"), F.abs("term_median")
    far = (value > 0) & (median > 0) & ((value >= factor * median) | (factor * value <= median))
    problem = F.when(far, "magnitude").when((F.col("conversion") == "no_conversion") & (F.col("_own") != F.col("_standard")), "family")
    return (
        rows.join(medians, "ont_id", "left").join(own, "measurement_units", "left").join(standard, "standard_unit", "left")
        .withColumn("problem", problem).where(F.col("problem").isNotNull())
        .select("experiment_record_id", "ont_id", "measurement_units", "standard_unit", "measurement_value", "standard_value",
                "term_median", "problem")
    )


def strain_value_ranges(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Mean, spread and range of curated measurements per (term, strain, sex), in standard units.

    Each record stands for the animals of its sample: ``mean`` weighs records by them, and ``sd`` is the standard
    deviation of all animals together, from the spread within records and between their means. A record's own spread is its
    SD, or its SEM times the root of the animal count, in the standard unit; records without either, or without a usable
    value, strain or animal count, are left out. Sex is compared without case and outer spaces, and blank is NULL. ``sd``
    is NULL for one animal, and 0 when below a billionth of the mean, which is rounding.

    Sums of squares would lose a small spread around a large mean. So records are first pooled by animal count, where all
    weigh the same, with mergeable means and squared deviations; each group then combines these few parts.
    """
    records = current_records(t) if records is None else records
    samples = t.animal_sample.where((F.col("number_of_animals") > 0) & (F.col("strain_ont_id") != "")).select(
        "sample_id", "strain_ont_id", F.nullif(F.lower(F.trim("sex")), F.lit("")).alias("sex"), F.col("number_of_animals").alias("n"))
    curated = records.where(is_curated(cfg) & F.col("measurement_value").isNotNull()).select(
        "sample_id", "clinical_measurement_id", "measurement_units", "measurement_value", "measurement_sd", "measurement_sem")
    spread = F.coalesce("measurement_sd", F.col("measurement_sem") * F.sqrt("n")) * F.col("unit_scale")
    rows = (with_standard_values(t, curated).where(F.col("standard_value").isNotNull())
            .join(samples, "sample_id").withColumn("s", spread).where(F.col("s").isNotNull()))
    group = ["ont_id", "strain_ont_id", "sex", "standard_unit"]
    x = F.col("standard_value")
    parts = rows.groupBy(*group, "n").agg(
        F.count(F.lit(1)).alias("records"), F.avg(x).alias("mean"), F.var_pop(x).alias("between"),
        F.avg(F.col("s") * F.col("s")).alias("within"), F.min(x).alias("lowest"), F.max(x).alias("highest"))
    part = F.struct((F.col("records") * F.col("n")).alias("animals"), "mean", "between",
                    (F.col("records") * (F.col("n") - 1) * F.col("within")).alias("within"))
    pooled = parts.groupBy(*group).agg(
        F.sum("records").alias("records"), F.sum(F.col("records") * F.col("n")).alias("animals"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.collect_list(part).alias("parts"))
    # Means are pooled as distances from the lowest value, which keeps their small differences.
    shift = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["animals"] * (p["mean"] - F.col("lowest"))) / F.col("animals")
    squares = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["within"] + p["animals"] * (
        p["between"] + F.pow(p["mean"] - F.col("lowest") - F.col("_shift"), 2)))
    sd = F.when(F.col("animals") > 1, F.sqrt(squares / (F.col("animals") - 1)))
    return (
        pooled.withColumn("_shift", shift).withColumn("mean", F.col("lowest") + F.col("_shift")).withColumn("sd", sd)
        .withColumn("sd", F.when(F.col("sd") < 1e-9 * F.abs("mean"), 0.0).otherwise(F.col("sd")))
        .select("ont_id", "strain_ont_id", "sex", "standard_unit", "records", "animals", "mean", "sd", "lowest", "highest")
    )
