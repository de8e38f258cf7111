"""Hand-derived answers for the rules that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from measureqc.operators import audits, corrections, units
from tests.builders import base_tables, build, condition, record, sample, term

XCO22 = "XCO:0000022"


def _none_first(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_none_first)


def test_short_durations_bounds_links_and_exempt_studies(spark):
    recs = [record(9), record(10, status=35), record(11), record(12, status=30), record(13),
            record(14, method=99), record(100, experiment=2)]
    conds = [condition(1, 9, XCO22, low=10.0, high=59.0), condition(2, 10, XCO22, low=30.0, high=60.0),
             condition(3, 11, XCO22, low=0.0), condition(4, 12, XCO22, low=10.0, high=20.0),
             condition(5, 13, "XCO:0000050", low=10.0, high=20.0), condition(6, 14, XCO22, low=10.0, high=20.0),
             condition(7, 100, XCO22, high=5.0)]
    t = build(spark, base_tables(recs, conditions=conds))
    direct = audits.short_condition_durations(t)
    assert rows(direct, "experiment_record_id", "duration") == [(9, 10.0), (9, 59.0), (10, 30.0), (100, 5.0)]
    links = audits.short_duration_edit_links(direct).first()
    assert links["record_urls"].endswith("&id=10&id=100&id=9&id=9")
    count = audits.short_duration_record_count(direct).first()
    assert (count["flagged_records"], count["flagged_rows"]) == (3, 4)
    grouped = audits.short_durations_by_group(t)
    assert rows(grouped, "experiment_record_id") == [(9,), (9,), (10,)]
    demoted = corrections.demote_short_durations(t)
    assert rows(demoted.changes) == [(9, 40, 30), (10, 35, 30)]
    again = corrections.demote_short_durations(t.replace(experiment_record=demoted.table))
    assert again.changes.count() == 0


def test_shared_condition_group_flags_every_record(spark):
    recs = [record(1, group=50), record(2, group=50)]
    conds = [condition(1, 1, XCO22, low=30.0)]
    t = build(spark, base_tables(recs, conditions=conds, bridge=[(50, 1), (50, 1)]))
    assert rows(audits.short_durations_by_group(t), "experiment_record_id") == [(1,), (2,)]


def test_empty_audit_gives_no_link_and_zero_count(spark):
    t = build(spark, base_tables([record(1)]))
    assert audits.short_duration_edit_links(audits.short_condition_durations(t)).count() == 0
    assert tuple(audits.short_duration_record_count(audits.short_condition_durations(t)).first()) == (0, 0)


def test_invalid_strain_usage(spark):
    terms = [term("RS:0000001", synonyms=["Strain ID: 7"]), term("RS:0000002", synonyms=["old STRAIN ID 7"]),
             term("RS:0000003"), term("RS:0000004", synonyms=[]), term("RS:0000005", obsolete=1),
             term("RS:0000006", obsolete=None), term("RS:0000007", synonyms=[" strain id 7"])]
    recs = [record(1), record(2), record(3, status=30), record(4, status=50), record(5), record(6), record(7),
            record(8, status=None)]
    samples = [sample(1, "RS:0000001"), sample(2, "RS:0000002"), sample(3, "RS:0000003"),
               sample(4, "RS:0000004"), sample(5, "RS:0000005"), sample(6, "RS:0000006"),
               sample(7, "RS:0000007"), sample(8, "RS:0000004")]
    t = build(spark, base_tables(recs, samples=samples, extra={"ont_terms": terms}))
    got = rows(audits.invalid_strain_usage(t), "term_acc")
    assert got == [("RS:0000002",), ("RS:0000003",), ("RS:0000007",)]


@pytest.mark.parametrize("units_, scales, reported", [
    ("g", [], True),
    ("kg", [("mg", "g", 0.001, 0.0)], True),
    ("mg", [("mg", "g", None, 0.0)], False),
    (None, [], True),
    (None, [("mg", "g", 0.001, 0.0)], False),
    (None, [("mg", "ml", 0.001, 0.0)], True),
    ("kg", [(None, "g", 1.0, 0.0)], False),
])
def test_undefined_conversions_null_logic(spark, units_, scales, reported):
    extra = {
        "standard_units": [("CMO:0000001", "g")],
        "term_unit_scales": [("CMO:0000001", f, to, s, o) for f, to, s, o in scales],
    }
    t = build(spark, base_tables([record(1, units=units_)], extra=extra))
    assert (audits.undefined_unit_conversions(t).count() == 1) is reported


def test_backfill_and_retarget(spark):
    extra = {
        "standard_units": [("CMO:0000001", "g")],
        "term_unit_scales": [("CMO:0000001", None, "ml", 2.0, 0.0), ("CMO:0000001", "mg", "ml", 3.0, None)],
        "unit_scales": [("kg", "g", 1000.0, 0.0)],
    }
    recs = [record(1, units="kg", status=50)]
    t = build(spark, base_tables(recs, extra=extra))
    # unit_to 'ml' differs from the standard, so neither row blocks the generic kg -> g copy.
    assert rows(units.backfill_term_scales(t).changes) == [("CMO:0000001", "kg", "g", 1000.0, 0.0)]
    retarget = units.retarget_term_scales(t)
    assert rows(retarget.table) == [("CMO:0000001", None, "g", 2.0, 0.0), ("CMO:0000001", "mg", "g", 3.0, None)]
    assert retarget.changes.count() == 2
    assert retarget.matched.first()["matched_rows"] == 2
    two = t.replace(standard_units=build(spark, base_tables([], extra={"standard_units": [
        ("CMO:0000001", "g"), ("CMO:0000001", "kg")]})).standard_units)
    with pytest.raises(Exception):
        units.retarget_term_scales(two).table.collect()


@pytest.mark.parametrize("used, curated, everything, missing", [
    ([("ml", 40), ("ml", 40)], [("CMO:0000001", "ml")], [("CMO:0000001", "ml")], None),
    ([("ml", 40), ("l", 30)], [("CMO:0000001", "ml")], [("CMO:0000001", "l"), ("CMO:0000001", "ml")], None),
    ([("ml", 40), ("l", 40)], [], [], 2),
    ([("ml", 40), (None, 40)], [], [], 2),
    ([(None, 40)], [("CMO:0000001", None)], [("CMO:0000001", None)], 1),
    ([("ml", 35)], [], [], None),
])
def test_standard_unit_candidates(spark, used, curated, everything, missing):
    recs = [record(i + 1, units=u, status=s) for i, (u, s) in enumerate(used)]
    t = build(spark, base_tables(recs, extra={"standard_units": [("CMO:0000002", "g")]}))
    def key(r):
        return (r[0], r[1] or "")

    assert sorted(map(tuple, units.standard_unit_candidates(t).collect()), key=key) == sorted(curated, key=key)
    got_all = sorted(map(tuple, units.standard_unit_candidates(t, scope="all").collect()), key=key)
    assert got_all == sorted(everything, key=key)
    cands = units.standard_unit_candidates(t)
    registered = units.register_standard_units(t, cands)
    after = t.replace(standard_units=registered.table)
    counts = {r["ont_id"]: r["record_count"] for r in audits.terms_missing_standard_unit(after).collect()}
    assert counts.get("CMO:0000001") == missing


def test_null_standard_unit_id_empties_not_in(spark):
    t = build(spark, base_tables([record(1, units="ml")], extra={"standard_units": [(None, "g")]}))
    assert units.standard_unit_candidates(t).count() == 0
    assert audits.terms_missing_standard_unit(t).count() == 0


def test_identity_scale_probe_uses_all_five_columns(spark):
    extra = {"term_unit_scales": [("CMO:0000001", "ml", "ml", 2.0, 0.0)]}
    t = build(spark, base_tables([record(1, units="ml")], extra=extra))
    inserted = units.register_identity_scales(t, units.standard_unit_candidates(t)).changes
    assert rows(inserted) == [("CMO:0000001", "ml", "ml", 1.0, 0.0)]
    exact = build(spark, base_tables([record(1, units="ml")], extra={
        "term_unit_scales": [("CMO:0000001", "ml", "ml", 1.0, 0.0)]}))
    assert units.register_identity_scales(exact, units.standard_unit_candidates(exact)).changes.count() == 0


def test_statistics(spark):
    recs = [record(1, sd=6.0),
            record(2, sem=2.0, sd=None), record(3, sd=5.0, sem=2.0), record(4, sd=1.0, sem=2.0),
            record(5, sd=5.0, sem=2.0), record(6, sd=5.0, sem=0.0), record(7, sd=6.0, status=35),
            record(8, sd=6.0, sem=2.0, sample=80), record(9, sd=8.0, sem=2.0, sample=80),
            record(10, sd=6.0, sem=2.0, sample=100), record(11, sd=3.0, sample=100)]
    samples = [sample(1, animals=9), sample(2, animals=16), sample(3, animals=0), sample(4, animals=0),
               sample(5, animals=None), sample(6, animals=0), sample(7, animals=9), sample(80, animals=0),
               sample(100, animals=0)]
    t = build(spark, base_tables(recs, samples=samples))
    sem = {r["experiment_record_id"]: r["measurement_sem"] for r in corrections.derive_sem(t).table.collect()}
    assert sem[1] == 2.0 and sem[7] is None and sem[3] == 2.0
    sd = {r["experiment_record_id"]: r["measurement_sd"] for r in corrections.derive_sd(t).table.collect()}
    assert sd[2] == 8.0
    animals = corrections.derive_animal_count(t)
    counts = {r["sample_id"]: r["number_of_animals"] for r in animals.table.collect()}
    assert counts[3] == 6 and counts[4] == 0 and counts[5] is None and counts[6] == 0
    assert counts[80] == 0 and counts[100] == 9
    assert rows(animals.rejects) == [(6, 6, "sem_zero", None), (80, 8, "conflict", 9), (80, 9, "conflict", 16)]
    assert rows(animals.changes) == [(3, 0, 6), (100, 0, 9)]
    preview = audits.missing_sem_preview(t.replace(animal_sample=animals.table))
    assert rows(preview, "experiment_record_id", "sem_raw") == [(1, 2.0), (11, 1.0)]


@pytest.mark.parametrize("raw, rounded", [
    (0.123456, 0.1235), (12.3456789, 12.345679), (0.0456, 0.046), (0.002, 0.0), (0.0, None),
])
def test_report_rounding(spark, raw, rounded):
    from measureqc.functions.columns import report_rounded_sem

    got = spark.range(1).select(report_rounded_sem(F.lit(raw)).alias("x")).first()["x"]
    assert got == pytest.approx(rounded) if rounded is not None else got is None


def _dup_tables(spark, recs, conds, samples=None, experiments=None):
    extra = {}
    if experiments:
        extra["experiment"] = experiments
    return build(spark, base_tables(recs, samples=samples, conditions=conds, extra=extra))


def test_record_status_change_set_reasons(spark):
    recs = [record(1, value=5.0), record(2, value=5.0), record(3)]
    conds = [condition(10, 1, XCO22, low=30.0), condition(20, 2, XCO22, low=30.0), condition(30, 3, XCO22, low=30.0)]
    t = build(spark, base_tables(recs, conditions=conds))
    got = rows(corrections.record_status_change_set(t), "experiment_record_id", "reason")
    assert got == [(1, "duplicate,short_duration"), (2, "duplicate,short_duration"), (3, "short_duration")]


def test_paged_edit_links_keep_every_id_in_order(spark):
    from measureqc.functions.columns import paged_edit_links

    recs = [record(9), record(10, status=35), record(100, experiment=2)]
    conds = [condition(1, 9, XCO22, low=10.0, high=59.0), condition(2, 10, XCO22, low=30.0),
             condition(7, 100, XCO22, high=5.0)]
    t = build(spark, base_tables(recs, conditions=conds))
    direct = audits.short_condition_durations(t)
    single = audits.short_duration_edit_links(direct).first()["record_urls"]
    base = "https://example.org/records?act=edit"
    pages = sorted((r["page"], r["record_urls"]) for r in paged_edit_links(
        direct, "exp_cond_ont_id", "experiment_record_id", base, 3).collect())
    via_operator = sorted((r["page"], r["record_urls"])
                          for r in audits.short_duration_edit_links(direct, ids_per_link=3).collect())
    assert via_operator == pages
    assert [p for p, _ in pages] == [1, 2]
    assert pages[0][1] == base + "&id=10&id=100&id=9" and pages[1][1] == base + "&id=9"
    assert base + "".join(u[len(base):] for _, u in pages) == single


def test_large_values_keep_their_digits_when_rounded(spark):
    from measureqc.functions.columns import report_rounded_sem

    df = spark.createDataFrame([(2.0e7,), (5.0e8,), (0.123456,)], "x double")
    assert [r[0] for r in df.select(report_rounded_sem(df.x)).collect()] == [2.0e7, 5.0e8, 0.1235]
