"""Unit catalog reconciliation: the four catalog repairs chained in their required order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.relational import current_records, term_usage
from measureqc.model import QcConfig, Tables
from measureqc.operators import units


class Reconciliation(NamedTuple):
    standard_units: DataFrame
    term_unit_scales: DataFrame
    candidates: DataFrame
    standard_unit_inserts: DataFrame
    identity_scale_inserts: DataFrame
    retarget_changes: DataFrame
    retarget_matched: DataFrame
    backfill_inserts: DataFrame

    def tables(self, t: Tables) -> Tables:
        return t.replace(standard_units=self.standard_units, term_unit_scales=self.term_unit_scales)


def reconcile_unit_catalog(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None,
                           usage: DataFrame | None = None, scope: str = "curated") -> Reconciliation:
    """Register inferred standard units and their identity conversions, retarget the term
    conversions to the standard units, then backfill generic conversions.

    Candidates are computed once from the catalog as it was before any insert. The catalogs
    are small and are checkpointed between steps, so the plan of each step stays short and
    the records are scanned once, through the shared usage table.
    """
    if usage is None:
        usage = term_usage(t, current_records(t) if records is None else records)
    candidates = units.standard_unit_candidates(t, cfg, scope=scope, usage=usage).checkpoint()
    identity = units.register_identity_scales(t, candidates)
    standard = units.register_standard_units(t, candidates)
    registered = t.replace(standard_units=standard.table.checkpoint(),
                           term_unit_scales=identity.table.checkpoint())
    retarget = units.retarget_term_scales(registered)
    retargeted = registered.replace(term_unit_scales=retarget.table.checkpoint())
    backfill = units.backfill_term_scales(retargeted, usage=usage)
    return Reconciliation(
        standard_units=registered.standard_units,
        term_unit_scales=backfill.table.checkpoint(),
        candidates=candidates,
        standard_unit_inserts=standard.changes,
        identity_scale_inserts=identity.changes,
        retarget_changes=retarget.changes,
        retarget_matched=retarget.matched,
        backfill_inserts=backfill.changes,
    )


def catalog_changes(result: Reconciliation) -> DataFrame:
    """Every catalog row a reconciliation inserted or changed: (table_name, ont_id, unit_from,
    unit_to, change). For standard_units rows ``unit_from`` holds the standard unit."""
    std = result.standard_unit_inserts.select(
        F.lit("standard_units").alias("table_name"), "ont_id", F.col("standard_unit").alias("unit_from"),
        F.lit(None).cast("string").alias("unit_to"), F.lit("insert").alias("change"),
    )
    identity = result.identity_scale_inserts.select(
        F.lit("term_unit_scales").alias("table_name"), "ont_id", "unit_from", "unit_to", F.lit("insert").alias("change")
    )
    retarget = result.retarget_changes.select(
        F.lit("term_unit_scales").alias("table_name"), "ont_id", "unit_from",
        F.col("new_unit_to").alias("unit_to"), F.lit("update").alias("change"),
    )
    backfill = result.backfill_inserts.select(
        F.lit("term_unit_scales").alias("table_name"), "ont_id", "unit_from", "unit_to", F.lit("insert").alias("change")
    )
    return std.unionByName(identity).unionByName(retarget).unionByName(backfill)


def reconcile_rerun_changes(t: Tables, cfg: QcConfig = QcConfig(), records: DataFrame | None = None) -> DataFrame:
    """Reconcile, then reconcile again on the result with the same records, and list what
    the second run changes. Reconciliation is idempotent, so a correct catalog gives no rows."""
    records = current_records(t) if records is None else records
    usage = term_usage(t, records)
    first = reconcile_unit_catalog(t, cfg, usage=usage)
    second = reconcile_unit_catalog(first.tables(t), cfg, usage=usage)
    return catalog_changes(second)
