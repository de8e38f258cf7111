"""Unit catalog maintenance: infer standard units and keep term conversions usable.

Inserted rows are staged, since both the new table and the change set read them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.relational import (
    current_records,
    insert_if_absent,
    not_in,
    term_usage,
    unconvertible,
)
from measureqc.functions.staging import stage
from measureqc.model import QcConfig, Tables

SCALE_COLUMNS = ["ont_id", "unit_from", "unit_to", "term_specific_scale", "zero_offset"]


class CatalogChange(NamedTuple):
    table: DataFrame
    changes: DataFrame


def standard_unit_candidates(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                             scope: str = "curated", usage: DataFrame | None = None) -> DataFrame:
    """(ont_id, unit) for terms without a standard unit (SQL ``NOT IN`` semantics) whose
    curated records use exactly one unit, NULL counting as a unit.

    ``scope="curated"`` gives that unit. ``scope="all"`` gives every unit the candidate terms
    use in records of any status, which can be several per term. ``usage`` is the shared
    (term, unit, status, count) table, so the records are scanned once per run.
    """
    if usage is None:
        usage = term_usage(t, current_records(t) if records is None else records)
    curated = usage.where(F.col("curation_status") == F.lit(cfg.curated_status))
    per_term = curated.groupBy("ont_id").agg(
        (F.countDistinct("measurement_units") + F.max(F.col("measurement_units").isNull().cast("int"))).alias("_units"),
        F.max("measurement_units").alias("unit"),
    )
    candidates = not_in(per_term, "ont_id", t.standard_units.select("ont_id")).where(F.col("_units") == 1)
    if scope == "curated":
        return candidates.select("ont_id", "unit")
    if scope == "all":
        terms = candidates.select(F.col("ont_id").alias("_term"))
        return (
            usage.join(terms, F.col("ont_id").eqNullSafe(F.col("_term")), "left_semi")
            .select("ont_id", F.col("measurement_units").alias("unit"))
            .distinct()
        )
    raise ValueError(f"scope must be 'curated' or 'all', not {scope!r}")


def register_identity_scales(t: Tables, candidates: DataFrame) -> CatalogChange:
    """Add (ont_id, unit, unit, 1.0, 0.0) to term_unit_scales for each candidate with a unit,
    unless exactly that five-column row exists. Change set: the inserted rows."""
    rows = candidates.where(F.col("unit").isNotNull()).select(
        "ont_id", F.col("unit").alias("unit_from"), F.col("unit").alias("unit_to"),
        F.lit(1.0).alias("term_specific_scale"), F.lit(0.0).alias("zero_offset"),
    )
    inserts = stage(insert_if_absent(t.term_unit_scales, rows, SCALE_COLUMNS), "identity-scales")
    return CatalogChange(t.term_unit_scales.select(*SCALE_COLUMNS).unionByName(inserts), inserts)


def register_standard_units(t: Tables, candidates: DataFrame) -> CatalogChange:
    """Add (ont_id, unit) to standard_units for each candidate with a unit unless the pair
    exists. A NULL unit is skipped, so its term stays without a standard. Change set: the
    inserted rows."""
    rows = candidates.where(F.col("unit").isNotNull()).select("ont_id", F.col("unit").alias("standard_unit"))
    inserts = stage(insert_if_absent(t.standard_units, rows, ["ont_id", "standard_unit"]), "standard-units")
    return CatalogChange(t.standard_units.select("ont_id", "standard_unit").unionByName(inserts), inserts)


class Retarget(NamedTuple):
    table: DataFrame
    changes: DataFrame
    matched: DataFrame


def retarget_term_scales(t: Tables) -> Retarget:
    """Point every term conversion at its term's standard unit (even a NULL one), keeping
    scale and offset. Fails if a term it touches has several standard units.

    Returns the new table, the rows whose ``unit_to`` really changes (ont_id, unit_from,
    old_unit_to, new_unit_to, term_specific_scale, zero_offset) and a one-row count of rows
    that had a standard unit (``matched_rows``).
    """
    standards = t.standard_units.groupBy(F.col("ont_id").alias("_term")).agg(
        F.count(F.lit(1)).alias("_standards"), F.first("standard_unit").alias("_standard")
    )
    joined = t.term_unit_scales.select(*SCALE_COLUMNS).join(
        standards, F.col("ont_id") == F.col("_term"), "left"
    )
    matched = F.col("_term").isNotNull()
    guarded = F.when(
        F.col("_standards") > 1,
        F.raise_error(F.concat(F.lit("term has several standard units: "), F.col("ont_id"))),
    ).otherwise(F.col("_standard"))
    new_unit = F.when(matched, guarded.cast("string")).otherwise(F.col("unit_to"))
    retargeted = joined.withColumn("_new_to", new_unit).withColumn("_matched", matched)
    table = retargeted.select("ont_id", "unit_from", F.col("_new_to").alias("unit_to"),
                              "term_specific_scale", "zero_offset")
    changes = retargeted.where(~F.col("unit_to").eqNullSafe(F.col("_new_to"))).select(
        "ont_id", "unit_from", F.col("unit_to").alias("old_unit_to"), F.col("_new_to").alias("new_unit_to"),
        "term_specific_scale", "zero_offset",
    )
    matched_rows = retargeted.agg(F.sum(F.col("_matched").cast("long")).alias("matched_rows")).select(
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows")
    )
    return Retarget(table, changes, matched_rows)


def backfill_term_scales(t: Tables, records: DataFrame | None = None, usage: DataFrame | None = None) -> CatalogChange:
    """For each (term, unit) used by a record of any status, copy the generic conversion
    unit -> standard unit from unit_scales when the term has no conversion that could serve
    (see ``unconvertible``). One hop only; NULL units never match. Change set: the rows
    appended."""
    if usage is None:
        usage = term_usage(t, current_records(t) if records is None else records)
    used = usage.select("ont_id", "measurement_units").distinct()
    generic = t.unit_scales.select(
        F.col("unit_from").alias("measurement_units"), F.col("unit_to").alias("standard_unit"),
        F.col("scale").alias("term_specific_scale"), "zero_offset",
    )
    rows = used.join(t.standard_units.select("ont_id", "standard_unit"), "ont_id").join(
        generic, ["measurement_units", "standard_unit"]
    )
    inserts = stage(unconvertible(rows, t.term_unit_scales).select(
        "ont_id", F.col("measurement_units").alias("unit_from"), F.col("standard_unit").alias("unit_to"),
        "term_specific_scale", "zero_offset",
    ).distinct(), "backfilled-scales")
    return CatalogChange(t.term_unit_scales.select(*SCALE_COLUMNS).unionByName(inserts), inserts)


def unit_conversion_closure(t: Tables, max_hops: int | None = None) -> DataFrame:
    """Every ordered unit pair joined by a directed path of generic conversions, with the
    shortest path length and the composed map x -> x × scale + zero_offset along a shortest
    path. Breadth-first: each round extends the newest paths by one edge and keeps only pairs
    not reached before; the catalog is small, and each round is checkpointed."""
    edges = t.unit_scales.select("unit_from", "unit_to", "scale", "zero_offset").dropDuplicates(["unit_from", "unit_to"])
    edges = edges.where(F.col("unit_from") != F.col("unit_to")).checkpoint(eager=True)
    paths = edges.withColumn("hops", F.lit(1)).checkpoint(eager=True)
    frontier = paths
    hops = 1
    while max_hops is None or hops < max_hops:
        p = frontier.select(F.col("unit_from").alias("_p_from"), F.col("unit_to").alias("_via"),
                            F.col("scale").alias("_p_scale"), F.col("zero_offset").alias("_p_offset"))
        e = edges.select(F.col("unit_from").alias("_via"), F.col("unit_to").alias("_e_to"),
                         F.col("scale").alias("_e_scale"), F.col("zero_offset").alias("_e_offset"))
        step = p.join(e, "_via").select(
            F.col("_p_from").alias("unit_from"), F.col("_e_to").alias("unit_to"),
            (F.col("_p_scale") * F.col("_e_scale")).alias("scale"),
            (F.col("_p_offset") * F.col("_e_scale") + F.col("_e_offset")).alias("zero_offset"),
        ).where(F.col("unit_from") != F.col("unit_to"))
        fresh = step.join(paths.select("unit_from", "unit_to"), ["unit_from", "unit_to"], "left_anti")
        fresh = fresh.groupBy("unit_from", "unit_to").agg(
            F.min_by(F.struct("scale", "zero_offset"), F.struct("scale", "zero_offset")).alias("_m")
        ).select("unit_from", "unit_to", "_m.scale", "_m.zero_offset")
        hops += 1
        frontier = fresh.withColumn("hops", F.lit(hops)).checkpoint(eager=True)
        if frontier.limit(1).count() == 0:
            break
        paths = paths.unionByName(frontier).checkpoint(eager=True)
    return paths.select("unit_from", "unit_to", F.col("hops").cast("int"), "scale", "zero_offset")


def stale_conversion_factors(t: Tables, tolerance: float = 1e-6) -> DataFrame:
    """Conversions, once pointed at their term's standard unit, whose factor or offset contradicts the generic
    conversion between the same units, with the expected ones. Retargeting renames a unit without rescaling, which leaves
    such factors. Equal units expect 1 and 0; pairs that no chain of generic conversions joins are not judged."""
    rows = retarget_term_scales(t).table.dropna("any").distinct()
    generic = unit_conversion_closure(t).select("unit_from", "unit_to", F.col("scale").alias("_scale"), F.col("zero_offset").alias("_offset"))
    same = F.col("unit_from") == F.col("unit_to")
    judged = (
        rows.join(generic, ["unit_from", "unit_to"], "left")
        .withColumn("expected_scale", F.when(same, 1.0).otherwise(F.col("_scale")))
        .withColumn("expected_offset", F.when(same, 0.0).otherwise(F.col("_offset")))
    )
    stale = ((F.abs(F.col("term_specific_scale") - F.col("expected_scale")) > tolerance * F.abs("expected_scale"))
             | (F.abs(F.col("zero_offset") - F.col("expected_offset")) > tolerance))
    return judged.where(stale).select(*SCALE_COLUMNS, "expected_scale", "expected_offset")
