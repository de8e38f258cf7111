"""Streams over shuffled, repeated record files, stopped midway and restarted from their
checkpoint, end with the same result as the batch job over the whole table."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from measureqc.functions.compare import multiset_diff
from measureqc.functions.relational import current_records
from measureqc.model import RECORD_COLUMNS, schema_of
from measureqc.operators import audits, corrections
from measureqc.sources import load_tables
from measureqc.streaming import jobs as streams
from tests.builders import base_tables, build, condition, record, sample


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


@pytest.fixture
def split_files(spark, source, tmp_path):
    """The record table as five files in random order, with a tenth of the rows repeated in
    the last file (late copies). Returns (all files, folder the stream reads)."""
    records = spark.read.parquet(f"{source}/experiment_record.parquet")
    staged = tmp_path / "staged"
    shuffled = records.orderBy(F.rand(11)).repartition(4)
    shuffled.write.parquet(str(staged / "a"))
    records.sample(fraction=0.1, seed=3).write.parquet(str(staged / "b"))
    files = sorted(str(p) for p in (staged / "a").glob("*.parquet")) + sorted(
        str(p) for p in (staged / "b").glob("*.parquet"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return files, str(inbox)


def _feed(files, inbox, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def _same(a, b):
    only_a, only_b = multiset_diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not only_a and not only_b, (list(only_a.items())[:3], list(only_b.items())[:3])


def test_short_duration_audit_stream_restarts(spark, source, split_files, tmp_path):
    files, inbox = split_files
    t = load_tables(spark, source)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(files, inbox, 2)
    streams.stream_short_duration_audit(spark, t, streams.record_stream(spark, inbox, 1), sink, ckpt)
    _feed(files, inbox, len(files))
    result = streams.stream_short_duration_audit(spark, t, streams.record_stream(spark, inbox, 1), sink, ckpt)
    _same(result, audits.short_durations_by_group(t))


def test_undefined_conversion_stream_restarts(spark, source, split_files, tmp_path):
    files, inbox = split_files
    t = load_tables(spark, source)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(files, inbox, 3)
    streams.stream_undefined_conversion_counts(spark, t, streams.record_stream(spark, inbox, 1), sink, ckpt)
    _feed(files, inbox, len(files))
    result = streams.stream_undefined_conversion_counts(spark, t, streams.record_stream(spark, inbox, 2), sink, ckpt)
    expected = audits.undefined_unit_conversions(t)
    _same(result.select(*expected.columns), expected)


def test_signature_stream_stores_only_duplicates(spark, tmp_path):
    """Records made up for the test: the second batch brings a late copy of record 1 and its duplicate, record 5."""
    first = [record(1, value=None, units=""), record(2, value=2.0), record(3, status=10), record(4, status=None)]
    second = [first[0], record(5, value=None, units=None), record(6, value=2.0, sd=0.5)]
    ids = range(1, 7)
    t = build(spark, base_tables(first + second, samples=[sample(i) for i in ids], conditions=[condition(i, i) for i in ids]))
    inbox, sink, ckpt = (str(tmp_path / x) for x in ("inbox", "out", "ckpt"))
    stored = []
    for batch in (first, second):
        spark.createDataFrame(batch, schema_of("experiment_record")).coalesce(1).write.mode("append").parquet(inbox)
        result = streams.stream_duplicate_signature_counts(spark, t, streams.record_stream(spark, inbox), sink, ckpt)
        stored.append(streams.read_batches(spark, sink).count())
    assert stored == [0, 1]
    assert [(r.measurement_value, r.measurement_units, r.row_count) for r in result.collect()] == [(None, None, 2)]


def test_upsert_stream_keeps_newest_row(spark, source, split_files, tmp_path):
    files, inbox = split_files
    t = load_tables(spark, source)
    target, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    _feed(files, inbox, 2)
    streams.stream_latest_record_upsert(spark, streams.record_stream(spark, inbox, 1), target, ckpt)
    _feed(files, inbox, len(files))
    # An older version of one record, made up for the test, arrives last and must not win.
    some = spark.read.parquet(files[0]).limit(1)
    older = some.withColumn("last_modified_date", F.col("last_modified_date") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("curation_status", F.lit(10))
    older.write.parquet(str(tmp_path / "older"))
    shutil.copy(next((tmp_path / "older").glob("*.parquet")), os.path.join(inbox, "zz-older.parquet"))
    result = streams.stream_latest_record_upsert(spark, streams.record_stream(spark, inbox, 1), target, ckpt)
    _same(result, current_records(t).select(*RECORD_COLUMNS))


def test_demotion_stream_matches_batch_and_records_each_change_once(spark, source, split_files, tmp_path):
    files, inbox = split_files
    t = load_tables(spark, source)
    target, changes, ckpt = str(tmp_path / "current"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    _feed(files, inbox, 2)
    streams.stream_short_duration_demotion(spark, t, streams.record_stream(spark, inbox, 1), target, changes, ckpt)
    _feed(files, inbox, len(files))
    result = streams.stream_short_duration_demotion(spark, t, streams.record_stream(spark, inbox, 1), target,
                                                    changes, ckpt)
    batch = corrections.demote_short_durations(t)
    _same(result, batch.table)
    logged = streams.read_batches(spark, changes)
    assert logged.count() == logged.select("experiment_record_id").distinct().count()
    _same(logged.select("experiment_record_id", "old_status", "new_status"), batch.changes)


def test_replayed_batch_rewrites_its_own_change_rows(spark, source, tmp_path):
    t = load_tables(spark, source)
    target, changes = str(tmp_path / "current"), str(tmp_path / "changes")
    step = streams.demotion_step(spark, t, target, changes)
    batch = spark.read.parquet(f"{source}/experiment_record.parquet")
    step(batch, 0)
    first = streams.read_batches(spark, changes).collect()
    step(batch, 0)  # the same batch again, as after a failure before the checkpoint commit
    second = streams.read_batches(spark, changes).collect()
    assert len(first) > 0
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    step(batch, 1)  # the same rows arriving again in a later batch demote nothing new
    assert streams.read_batches(spark, changes).where("batch_id = 1").count() == 0
    _same(streams.read_current(spark, target), corrections.demote_short_durations(t).table)


def test_stream_jobs_read_a_table_of_several_part_files(spark, data_dir, scratch):
    import os

    from measureqc import queries

    source, parts = os.path.join(data_dir, "sf0.001"), f"{scratch}/parts"
    os.makedirs(parts)
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(parts, name))
    os.unlink(f"{parts}/experiment_record.parquet")
    spark.read.parquet(f"{source}/experiment_record.parquet").repartition(3).write.parquet(f"{parts}/experiment_record.parquet")
    for job in (queries.stream_latest_record_upsert, queries.stream_undefined_conversion_counts):
        whole, split = (sorted(map(str, job(spark, folder).collect())) for folder in (source, parts))
        assert whole and whole == split


def test_a_stop_inside_a_mark_does_not_block_the_batch(spark, scratch):
    import os

    rows = spark.range(3)
    os.makedirs(f"{scratch}/log/generation=0/_committed/batch_id=0/_temporary/0")
    streams._write_batch_once(spark, rows, f"{scratch}/log", 0)
    streams._write_batch_once(spark, rows, f"{scratch}/log", 0)
    assert streams.read_batches(spark, f"{scratch}/log").count() == 3


def test_a_long_stream_reads_one_base_and_a_short_tail(spark, scratch, monkeypatch):
    """Sixteen batches of versions made up for the test, in generations of three."""
    monkeypatch.setattr(streams, "GENERATION", 3)
    target, start = f"{scratch}/current", dt.datetime(2024, 1, 1)
    newest = {}
    for batch_id in range(16):
        versions = [record(rid, value=float(batch_id), modified=start + dt.timedelta(days=(batch_id * 7 + rid) % 10)) for rid in range(batch_id % 5, 8)]
        batch = spark.createDataFrame(versions, schema_of("experiment_record"))
        streams.merge_into_current(spark, batch, batch_id, target)
        if batch_id % 3 == 0:  # replayed, as after a stop before the checkpoint was written
            streams.merge_into_current(spark, batch, batch_id, target)
        for r in versions:
            if r[0] not in newest or r[12] > newest[r[0]][12]:
                newest[r[0]] = r
    table = streams.read_current(spark, target)
    assert {r.experiment_record_id: r.measurement_value for r in table.collect()} == {k: r[7] for k, r in newest.items()}
    assert {f.split("generation=")[1].split("/")[0] for f in table.inputFiles() if "_committed" not in f} == {"5"}
