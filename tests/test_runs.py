"""The scheduled runs, their metrics and their log lines."""

import os

import pytest

from measureqc.functions.relational import current_records
from measureqc.operators import audits, units
from measureqc.plans import jobs
from measureqc.plans.reports import audit_lines
from measureqc.sources import load_tables
from tests.builders import base_tables, build, record


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_audit_line_formats(spark):
    extra = {
        "term_unit_scales": [("CMO:0000001", "mg", "g", 0.001, None), ("CMO:0000002", "kg", None, 1000.0, 0.0)],
        "ont_terms": [("RS:0000003", "label", "RS", 0, None, None)],
    }
    t = build(spark, base_tables([record(1)], extra=extra))
    lines = sorted(tuple(r) for r in audit_lines({"null_unit_conversions": audits.null_unit_conversions(t)}).collect())
    assert lines == [("null_unit_conversion",
                      "CMO:0000001  UNIT_FROM[ mg ] UNIT_TO[ g ]  TERM_SPECIFIC_SCALE[ 0.001 ] ZERO_OFFSET[  ]")]
    undefined = spark.createDataFrame([("CMO:0000009", None, "g", 3)],
                                      "ont_id string, measurement_units string, standard_unit string, "
                                      "number_of_records_affected bigint")
    missing = spark.createDataFrame([("CMO:0000009", None, 12)], "ont_id string, term string, record_count bigint")
    sem = spark.createDataFrame([(None, 6.0, 9, 2.0, 2.0)], "measurement_sem double, measurement_sd double, "
                                "number_of_animals bigint, sem_raw double, sem_rounded double")
    inserts = spark.createDataFrame([("CMO:0000009", "ml")], "ont_id string, standard_unit string")
    got = dict(tuple(r) for r in audit_lines({"undefined_unit_conversions": undefined,
                                              "terms_missing_standard_unit": missing,
                                              "missing_sem_preview": sem,
                                              "standard_unit_inserts": inserts}).collect())
    assert got["undefined_conversions"] == (
        "CMO:0000009 measurement_units=[]     standard_unit=[g]    number_of_records_affected=3")
    assert got["cmo_missing_standard_units"] == "CMO:0000009 ''   record_count=12"
    assert got["sem_sd_noa"] == "|6|9|2|2"
    assert got["new_standard_units"] == "new standard unit: CMO:0000009 ml"


def test_audit_and_repair_run_metrics_and_statuses(spark, tables):
    result = jobs.audit_and_repair_run(tables)
    metrics = dict(tuple(r) for r in result.metrics.collect())
    assert metrics["short_duration_records"] == audits.short_condition_durations(tables).select(
        "experiment_record_id").distinct().count()
    assert metrics["null_unit_conversions"] == audits.null_unit_conversions(tables).count()
    assert metrics["standard_unit_candidates"] == units.standard_unit_candidates(tables).count()
    before = {r[0]: r[1] for r in current_records(tables).select("experiment_record_id", "curation_status").collect()}
    after = {r[0]: r[1] for r in result.records.select("experiment_record_id", "curation_status").collect()}
    assert before == after
    lines = jobs.run_audit_lines(result)
    channels = {r["channel"] for r in lines.select("channel").distinct().collect()}
    assert {"null_unit_conversion", "invalid_rso_usage", "undefined_conversions"} <= channels


def test_weekly_run_demotes_before_later_steps(spark, tables):
    result = jobs.weekly_qc_run(tables, with_duplicates=True)
    final = result.tables.replace(experiment_record=result.records)
    assert audits.short_durations_by_group(final, records=result.records).count() == 0
    demoted = result.changes["short_duration_demotions"].count() + result.changes["duplicate_demotions"].count()
    assert demoted > 0
    assert result.records.count() == current_records(tables).count()
    metrics = dict(tuple(r) for r in result.metrics.collect())
    assert metrics["duplicate_members_demoted"] == result.changes["duplicate_demotions"].count()


def test_written_run_is_published_together(spark, tables, tmp_path):
    import datetime as dt

    from measureqc.sinks.runs import write_run
    from measureqc.sinks.snapshots import read_snapshot

    result = jobs.audit_and_repair_run(tables)
    day = dt.date(2026, 5, 4)
    listing = {(r["output"], r["kind"]): r["rows"] for r in write_run(spark, result, str(tmp_path), day).collect()}
    assert ("experiment_record", "table") in listing and ("changes_statistics", "table") in listing
    assert listing[("null_unit_conversions", "report")] == audits.null_unit_conversions(tables).count()
    back = read_snapshot(spark, str(tmp_path / "tables"), day, "experiment_record")
    assert back.count() == result.records.count()
    changes = read_snapshot(spark, str(tmp_path / "tables"), day, "changes_statistics")
    assert changes.count() == result.changes["statistics"].count()


def test_second_run_changes_only_what_newly_filled_samples_allow(spark, tables):
    first = jobs.audit_and_repair_run(tables)
    again = first.tables.replace(experiment_record=first.records, records_current=True)
    second = jobs.audit_and_repair_run(again)
    metrics = dict(tuple(r) for r in second.metrics.collect())
    assert metrics["standard_units_inserted"] == 0
    assert metrics["identity_scales_inserted"] == 0
    assert metrics["term_scales_backfilled"] == 0
    assert second.changes["animal_count"].count() == 0
    filled = first.changes["animal_count"].select("sample_id")
    allowed = {r[0] for r in first.records.join(filled, "sample_id", "left_semi")
               .select("experiment_record_id").collect()}
    changed = {r[0] for r in second.changes["statistics"].select("experiment_record_id").collect()}
    assert changed <= allowed
