"""Plan shape and properties that must hold whatever the data."""

import contextlib
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from measureqc import queries
from measureqc.functions.ranking import global_row_number
from measureqc.functions.relational import current_records, record_terms
from measureqc.operators import audits, corrections
from measureqc.plans.catalog import reconcile_rerun_changes
from measureqc.sources import load_tables


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_record_filters_and_columns_reach_the_scan(spark, source):
    plan = _plan(queries.undefined_unit_conversions(spark, source))
    assert "PushedFilters: [In(curation_status, [35,40])]" in plan
    scans = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema: struct<experiment_record_id")]
    assert scans and all("record_notes" not in s for s in scans)


def test_tables_that_grow_with_the_records_are_not_broadcast(spark, source):
    t = load_tables(spark, source)
    records = current_records(t).select("experiment_record_id", "clinical_measurement_id")
    assert "BroadcastExchange" not in _plan(record_terms(t, records, "left", "measured"))
    for found in (audits.unknown_term_references(t), audits.short_durations_by_group(t)):
        plan = _plan(found)
        for key in ("clinical_measurement_id", "measurement_method_id"):
            joins = [block for block in plan.split("\n\n") if "HashJoin" in block and f"Left keys [1]: [{key}#" in block]
            assert not joins, f"{key} is broadcast"


def test_global_row_number_equals_window_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).alias("a"), (F.col("id") % 13).alias("b"),
                                     F.col("id"))
    order = [F.col("a").desc_nulls_first(), F.col("b").asc(), F.col("id").asc()]
    ours = global_row_number(df, order, "rn", partitions=7)
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))


def test_derivations_never_overwrite_and_keep_keys(spark, source):
    t = load_tables(spark, source)
    records = current_records(t)
    fixed = corrections.derive_sem_and_sd(t).table
    joined = records.alias("o").join(fixed.alias("n"), "experiment_record_id")
    assert joined.count() == records.count() == fixed.count()
    assert joined.where(F.col("o.measurement_sem").isNotNull()
                        & ~F.col("o.measurement_sem").eqNullSafe(F.col("n.measurement_sem"))).count() == 0
    assert joined.where(F.col("o.measurement_sd").isNotNull()
                        & ~F.col("o.measurement_sd").eqNullSafe(F.col("n.measurement_sd"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_is_idempotent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    assert reconcile_rerun_changes(load_tables(spark, path)).count() == 0


def test_demoted_duplicates_are_searched_once(spark, source):
    t = load_tables(spark, source)
    demoted = corrections.demote_duplicates(t)
    for df in demoted:
        assert "clinical_measurement.parquet" not in _plan(df), "the search runs again with each output"


def test_whole_records_move_once_for_derivations_and_demotions(spark, source):
    t = load_tables(spark, source)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fixed in (corrections.derive_sem_and_sd(t), corrections.demote_short_durations(t)):
            blocks = _plan(fixed.table).split("\n\n")
            moved = [b for b in blocks if "Exchange\n" in b and "record_notes" in b]
            assert len(moved) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
