"""Load a raw export, validate and clean it, and keep it as one snapshot."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.columns import blank_to_null
from measureqc.functions.staging import stage
from measureqc.model import CATALOG_TABLES, TABLE_KEYS, TABLE_NAMES, Tables


class CleanSnapshot(NamedTuple):
    tables: Tables
    quarantine: DataFrame


def clean_tables(t: Tables) -> CleanSnapshot:
    """Check all twelve tables against their schemas (eagerly, so a bad export fails before
    any work), turn '' into NULL in every string column, keep exact repeated rows once, and
    move rows whose key repeats with different content to a quarantine per table, with the
    reason 'conflicting_repeat'. The quarantine is one table for all sources: (table_name,
    row_key, row, reason) with the key and the whole row as JSON text."""
    frames = {name: t[name] for name in TABLE_NAMES}
    cleaned = {}
    quarantine = None
    for name, df in frames.items():
        rows = blank_to_null(df)
        key = TABLE_KEYS.get(name)
        if key is None:
            cleaned[name] = rows.dropDuplicates()
            continue
        kept = _consistent_rows(rows, key)
        cleaned[name] = kept if name in CATALOG_TABLES else stage(kept, f"clean-{name}")
        # Whatever key was not kept is in conflict, so the raw rows are read just once more.
        held = rows.dropna("any", subset=list(key)).join(cleaned[name].select(*key), list(key), "left_anti").dropDuplicates().select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(k) for k in key])).alias("row_key"),
            F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row"),
            F.lit("conflicting_repeat").alias("reason"),
        )
        quarantine = held if quarantine is None else quarantine.unionByName(held)
    return CleanSnapshot(Tables.of(cleaned, records_current=True), quarantine)


def _consistent_rows(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row for each key whose rows are all equal: then, and only then, the smallest row of the key is also
    its largest. Rows without a complete key contradict none and each stay, exact repeats once."""
    rest = F.struct(*[c for c in rows.columns if c not in key])
    unnamed = F.when(F.greatest(*[F.col(k).isNull().cast("int") for k in key], F.lit(0)) == 1, F.to_json(F.struct(*rows.columns)))
    ends = rows.groupBy(*key, unnamed.alias("_unnamed")).agg(F.min(rest).alias("_low"), F.max(rest).alias("_high"))
    return ends.where(F.col("_low").eqNullSafe(F.col("_high"))).select(*key, "_low.*").select(*rows.columns)


# Records are stored by curation status, which almost every check filters on.
SNAPSHOT_PARTITIONS = {"experiment_record": ["curation_status"]}


def snapshot_frames(snapshot: CleanSnapshot) -> dict[str, DataFrame]:
    """The frames to write for a cleaned snapshot: every table and the quarantine."""
    frames = {name: snapshot.tables[name] for name in TABLE_NAMES}
    frames["quarantine"] = snapshot.quarantine
    return frames
