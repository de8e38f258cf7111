"""Relational building blocks shared by the audits, repairs and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measureqc.functions.columns import blank_to_null
from measureqc.model import QcConfig, Tables


def current_records(t: Tables, where: Column | None = None) -> DataFrame:
    """The record table as the checks see it: '' read as NULL and exact repeated rows once.

    Repeated exports of a record are exact copies (rows equal in ``experiment_record_id`` are
    equal everywhere; ``load_curation_snapshot`` checks this and quarantines violations), so
    the repeats are removed by key. Deduplicating on the key rather than on the whole row lets
    Catalyst prune the columns a job does not use, such as the long notes, through the
    aggregate down to the Parquet scan. ``curation_status`` is part of the key (copies agree on
    it anyway) so that status filters, which almost every job applies, are pushed below the
    deduplication into the scan. ``where`` filters the raw rows before deduplication (copies
    agree on every column, so this is the same as filtering afterwards, only cheaper). The rows are
    dealt by record first, so a join by record that follows does not move them again. A bundle whose records are already current (a cleaned snapshot) is used as it is.
    """
    if t.records_current:
        return t.experiment_record if where is None else t.experiment_record.where(where)
    rows = blank_to_null(t.experiment_record)
    if where is not None:
        rows = rows.where(where)
    return rows.repartition("experiment_record_id").dropDuplicates(["experiment_record_id", "curation_status"])


def is_active(cfg: QcConfig, status: Column | None = None) -> Column:
    return (status if status is not None else F.col("curation_status")).isin(list(cfg.active_statuses))


def is_curated(cfg: QcConfig, status: Column | None = None) -> Column:
    return (status if status is not None else F.col("curation_status")) == F.lit(cfg.curated_status)


def bridge_pairs(t: Tables) -> DataFrame:
    """(condition_group_id, experiment_condition_id) with repeated pairs once."""
    return t.cond_group_experiment_cond.select("condition_group_id", "experiment_condition_id").distinct()


def record_conditions(t: Tables, records: DataFrame, conditions: DataFrame, link: str) -> DataFrame:
    """Join records to their conditions.

    ``link="direct"`` follows ``experiment_condition.experiment_record_id``; ``link="group"``
    goes through the record's ``condition_group_id`` and the bridge table, ignoring the direct
    link. ``records`` must carry ``experiment_record_id`` (and ``condition_group_id`` for the
    group link); ``conditions`` must carry ``experiment_condition_id`` (and
    ``experiment_record_id`` for the direct link). The result has the columns of both.
    """
    if link == "direct":
        return records.join(conditions, "experiment_record_id")
    if link == "group":
        conds = conditions.drop("experiment_record_id")
        linked = bridge_pairs(t).join(conds, "experiment_condition_id")
        return records.join(linked, "condition_group_id")
    raise ValueError(f"link must be 'direct' or 'group', not {link!r}")


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join that moves both sides by key. Meant for tables that grow with the records: Spark decides by
    the size of their Parquet files, where ids take a byte or two, but a broadcast of them takes fifty times as much memory
    in the driver and in every executor."""
    return df.hint("merge")


def record_terms(t: Tables, records: DataFrame, how: str = "inner", measured: str | None = None) -> DataFrame:
    """Records with their measurement term as ``ont_id``. With ``how="left"``, the column named by ``measured`` is
    true for records with a clinical measurement row and NULL for the others."""
    flag = [F.lit(True).alias(measured)] if measured else []
    cm = t.clinical_measurement.select(
        "clinical_measurement_id", F.col("clinical_measurement_ont_id").alias("ont_id"), *flag
    )
    return records.join(never_broadcast(cm), "clinical_measurement_id", how)


def term_usage(t: Tables, records: DataFrame) -> DataFrame:
    """(ont_id, measurement_units, curation_status, record_count) over records that have a
    clinical measurement row. Nulls form their own groups; units compare exactly. The unit
    audits and repairs all start from this small table instead of rescanning the records."""
    return (
        record_terms(t, records.select("clinical_measurement_id", "measurement_units", "curation_status"))
        .groupBy("ont_id", "measurement_units", "curation_status")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def not_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` the single column of ``values``, with SQL's
    three-valued logic: a NULL among ``values`` rejects every row, and a NULL in ``column``
    passes only when ``values`` is empty."""
    listed = values.select(F.col(values.columns[0]).alias("_listed"))
    size = listed.agg(F.count(F.lit(1)).alias("rows"), F.count("_listed").alias("known"))
    none_null = size.select(F.col("rows") == F.col("known")).scalar()
    empty = size.select(F.col("rows") == 0).scalar()
    left = df.join(listed, F.col(column) == F.col("_listed"), "left_anti")
    return left.where(none_null & (F.col(column).isNotNull() | empty))


def unconvertible(groups: DataFrame, scales: DataFrame, term: str = "ont_id",
                  unit: str = "measurement_units", standard: str = "standard_unit") -> DataFrame:
    """Rows of ``groups`` with no conversion row in ``scales`` (a term_unit_scales table) that
    could be the one from ``unit`` to ``standard`` for ``term``.

    This is the tuple ``(unit, standard) NOT IN (SELECT unit_from, unit_to ... WHERE ont_id =
    term)``: a row blocks when both comparisons are true or unknown, so a NULL ``unit_from``
    matches every unit and a NULL unit matches every row. The term equality stays an equi-join
    key, so the anti join is a hash or sort-merge join, never a nested loop.
    """
    s = scales.select(
        F.col("ont_id").alias("_s_term"), F.col("unit_from").alias("_s_from"), F.col("unit_to").alias("_s_to")
    )
    cond = (
        (F.col(term) == F.col("_s_term"))
        & F.coalesce(F.col(unit) == F.col("_s_from"), F.lit(True))
        & F.coalesce(F.col(standard) == F.col("_s_to"), F.lit(True))
    )
    return groups.join(s, cond, "left_anti")


def insert_if_absent(existing: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``rows`` (distinct) with no equal row in ``existing`` on columns ``on``."""
    cond = [rows[c] == existing[c] for c in on]
    return rows.distinct().join(existing.select(*on).distinct(), cond, "left_anti")


def flag_ids(ids: DataFrame, flag: str) -> DataFrame:
    """Distinct ``experiment_record_id`` values with a constant true ``flag`` column, for a left
    join that marks records without multiplying them."""
    return ids.select("experiment_record_id").distinct().withColumn(flag, F.lit(True))


def set_status(records: DataFrame, flagged_ids: DataFrame, status: int) -> tuple[DataFrame, DataFrame]:
    """Records with ``curation_status`` set to ``status`` on every flagged id, and the change
    set (experiment_record_id, old_status, new_status) of the records that really change."""
    marked = records.join(flag_ids(flagged_ids, "_flagged"), "experiment_record_id", "left")
    flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    new_status = F.when(flagged, F.lit(status)).otherwise(F.col("curation_status")).cast("int")
    updated = marked.withColumn("curation_status", new_status)
    cols = records.columns
    changes = (
        marked.where(flagged & ~F.col("curation_status").eqNullSafe(F.lit(status)))
        .select("experiment_record_id", F.col("curation_status").alias("old_status"),
                F.lit(status).cast("int").alias("new_status"))
    )
    return updated.select(*cols), changes
