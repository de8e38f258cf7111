"""Round trips of the report and snapshot writers and of the snapshot loader."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from measureqc.functions.compare import multiset_diff
from measureqc.model import TABLE_NAMES, Tables, schema_of
from measureqc.operators import audits
from measureqc.operators.corrections import derive_sem_and_sd
from measureqc.plans.incremental import incremental_short_duration_audit, read_watermark
from measureqc.sinks.corrected import write_corrected_snapshot
from measureqc.sinks.snapshots import completed_attempt, read_snapshot, write_attempt
from measureqc.sources import SchemaMismatch, load_tables
from measureqc.sources.snapshot import clean_tables
from tests.builders import record

DAY = dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_corrected_snapshot_resumes_without_repeats(spark, source, scratch):
    t = load_tables(spark, source)
    expected = derive_sem_and_sd(t)
    stopped = write_attempt({"experiment_record": expected.table}, scratch, DAY)
    assert completed_attempt(spark, scratch, DAY) is None
    rows = write_corrected_snapshot(spark, t, scratch, DAY)
    done = completed_attempt(spark, scratch, DAY)
    assert done is not None and done != stopped
    a, b = multiset_diff(map(tuple, rows.collect()), map(tuple, expected.table.collect()))
    assert not a and not b
    changes = read_snapshot(spark, scratch, DAY, "changes")
    assert changes.count() == changes.select("key", "column").distinct().count() == expected.changes.count()
    again = write_corrected_snapshot(spark, t, scratch, DAY)
    assert completed_attempt(spark, scratch, DAY) == done
    assert again.count() == rows.count()


def test_clean_snapshot_quarantines_conflicting_repeats(spark):
    # Rows made up for the test: record 2 is exported twice with different values.
    recs = [record(1, units=""), record(1, units=""), record(2, value=1.0), record(2, value=2.0), record(3)]
    frames = {name: spark.createDataFrame([], schema_of(name)) for name in TABLE_NAMES}
    frames["experiment_record"] = spark.createDataFrame(recs, schema_of("experiment_record"))
    cleaned = clean_tables(Tables.of(frames))
    kept = cleaned.tables.experiment_record.collect()
    assert sorted(r["experiment_record_id"] for r in kept) == [1, 3]
    assert [r["measurement_units"] for r in kept if r["experiment_record_id"] == 1] == [None]
    quarantined = cleaned.quarantine.collect()
    assert sorted((r["table_name"], r["row_key"], r["reason"]) for r in quarantined) == [
        ("experiment_record", '{"experiment_record_id":2}', "conflicting_repeat"),
        ("experiment_record", '{"experiment_record_id":2}', "conflicting_repeat")]
    assert all('"measurement_value"' in r["row"] for r in quarantined)


def test_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "study_id string, study_name string").write.parquet(f"{scratch}/study.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, scratch).study


def test_incremental_audit_and_watermark(spark, source, scratch):
    t = load_tables(spark, source)
    full = audits.short_durations_by_group(t)
    dates = full.join(spark.read.parquet(f"{source}/experiment_record.parquet")
                      .select("experiment_record_id", "last_modified_date").distinct(), "experiment_record_id")
    cut = sorted(r["last_modified_date"] for r in dates.collect())[len(full.collect()) // 2]
    got = incremental_short_duration_audit(spark, t, scratch, since=cut)
    expected = dates.where(F.col("last_modified_date") >= F.lit(cut)).select(*full.columns)
    a, b = multiset_diff(map(tuple, got.collect()), map(tuple, expected.collect()))
    assert not a and not b
    newest = spark.read.parquet(f"{source}/experiment_record.parquet").agg(F.max("last_modified_date")).first()[0]
    assert read_watermark(spark, scratch) == newest
    # The next run starts at the stored watermark.
    nxt = incremental_short_duration_audit(spark, t, scratch)
    assert nxt.count() <= got.count()


def test_catalog_tables_read_like_files(spark, source):
    from measureqc.sources.tables import load_catalog_tables

    for name in TABLE_NAMES:
        spark.read.parquet(f"{source}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = audits.undefined_unit_conversions(load_catalog_tables(spark, "global_temp"))
    from_files = audits.undefined_unit_conversions(load_tables(spark, source))
    a, b = multiset_diff(map(tuple, from_catalog.collect()), map(tuple, from_files.collect()))
    assert not a and not b


def test_coerce_schema_casts_and_requires_columns(spark):
    from measureqc.sources.tables import coerce_schema

    from decimal import Decimal

    df = spark.createDataFrame([(1, "CMO:1", "g", Decimal("1.50"), 0)], "ONT_ID int, unit_from string, unit_to string, "
                               "term_specific_scale decimal(10,2), zero_offset int")
    df = df.withColumn("ONT_ID", F.col("ONT_ID").cast("string"))
    out = coerce_schema("term_unit_scales", df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "string", "double", "double"]
    with pytest.raises(SchemaMismatch):
        coerce_schema("term_unit_scales", df.drop("unit_to"))


def test_audits_on_a_cleaned_snapshot_skip_deduplication(spark, source, scratch):
    import contextlib
    import io

    from measureqc.sinks.snapshots import load_snapshot_tables, write_snapshot
    from measureqc.sources.snapshot import SNAPSHOT_PARTITIONS, snapshot_frames

    raw = load_tables(spark, source)
    write_snapshot(spark, snapshot_frames(clean_tables(raw)), scratch, DAY, SNAPSHOT_PARTITIONS)
    snap = load_snapshot_tables(spark, scratch, DAY)
    for job in (audits.undefined_unit_conversions, audits.short_durations_by_group, audits.missing_sem_preview):
        a, b = multiset_diff(map(tuple, job(snap).collect()), map(tuple, job(raw).collect()))
        assert not a and not b
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        audits.undefined_unit_conversions(snap).explain(mode="formatted")
    text = plan.getvalue()
    pruned = [ln for ln in text.splitlines() if ln.startswith("PartitionFilters: [curation_status")]
    assert pruned and "IN (35,40)" in pruned[0]
    assert snap.experiment_record.columns == raw.experiment_record.columns


def test_a_stop_inside_the_marker_does_not_block_the_snapshot(spark, scratch):
    import datetime as dt
    import os

    from measureqc.sinks import snapshots

    day = dt.date(2024, 1, 2)
    os.makedirs(f"{snapshots.snapshot_dir(scratch, day)}/_complete/_temporary/0")
    for _ in range(2):
        snapshots.write_snapshot(spark, {"numbers": spark.range(4)}, scratch, day)
    assert snapshots.read_snapshot(spark, scratch, day, "numbers").count() == 4
