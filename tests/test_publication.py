"""Published measurements, condition effects and duplicate proposals against brute force and hand-made rows,
which are made up for the tests."""

import collections
import contextlib
import datetime as dt
import io
import math
import os

import pytest

from measureqc import queries
from measureqc.operators import units
from measureqc.plans import publication
from tests.builders import base_tables, build, condition, record, sample


def test_published_measurements(spark):
    rows = [
        record(1, value=2.0, sd=4.0), record(2, value=3000.0, units="MG ", sem=10.0), record(3, units="ml"), record(4, measurement=99),
        record(5, value=None), record(6, measurement=2), record(7, sd=1.0), record(8, status=35), record(9, experiment=77, sample=77, group=None)]
    samples = [sample(i, animals=4, sex=" Female") for i in range(1, 9)]
    conditions = [condition(10, 1, "XCO:2"), condition(11, 1, "XCO:1"), condition(12, 1, "XCO:2"), condition(13, 1, ""),
                  condition(14, 7, "XCO:0000022", low=5.0)]  # record 7 had five seconds of a diet and goes back to curation
    catalogs = {"standard_units": [("CMO:0000001", "g")], "unit_scales": [("mg", "g", 0.001, 0.0), ("l", "ml", 1000.0, 0.0)]}
    t = build(spark, base_tables(rows, samples, conditions, extra=catalogs))
    result = publication.standard_measurements(publication.repaired_tables(t))
    found = {r.experiment_record_id: tuple(r)[1:] for r in result.measurements.collect()}
    assert found[1] == (1, "CMO:0000001", "RS:0000001", "female", 4, "g", 2.0, 4.0, 2.0, ["XCO:1", "XCO:2"])
    assert found[2] == pytest.approx((1, "CMO:0000001", "RS:0000001", "female", 4, "g", 3.0, 0.02, 0.01, None))
    # Record 6 is the only one of its term, so its unit becomes the term's standard.
    assert found[6][:7] == (1, "CMO:0000002", "RS:0000001", "female", 4, "g", 1.0)
    assert found[9] == (None, "CMO:0000001", None, None, None, "g", 1.0, None, None, None)
    assert set(found) == {1, 2, 6, 9}
    assert {tuple(r) for r in result.quarantine.collect()} == {(3, "no_conversion"), (4, "no_measurement"), (5, "no_value")}


def test_measurements_are_looked_up_once(spark, monkeypatch):
    t = build(spark, base_tables([record(1, value=2.0), record(2, measurement=99)], [sample(1), sample(2)]))
    staged = {}
    monkeypatch.setattr(publication, "stage", lambda df, purpose: staged.setdefault(purpose, df))
    left_out = publication.standard_measurements(t).quarantine.where("reason = 'no_measurement'").collect()
    assert [r.experiment_record_id for r in left_out] == [2]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        staged["publish-values"].explain(mode="formatted")
    assert plan.getvalue().count("Left keys [1]: [clinical_measurement_id#") == 1


def test_repairs_copy_the_records_twice_and_count_units_once(spark, monkeypatch):
    """Rows made up for the test, with a repeated record and missing terms and units."""
    rows = [record(1, measurement=2), record(2, units=""), record(3, measurement=None, status=None), record(4, units="mg", status=35)]
    catalogs = {"standard_units": [("CMO:0000001", "g")], "unit_scales": [("mg", "g", 0.001, 0.0)]}
    t = build(spark, base_tables(rows + rows[:2], [sample(i) for i in range(1, 5)], extra=catalogs))
    staged, counted = {}, []
    monkeypatch.setattr(publication, "stage", lambda df, purpose: staged.setdefault(purpose, df))
    monkeypatch.setattr(units, "term_usage", lambda *a: counted.append(a))
    repaired = publication.repaired_tables(t)
    assert sum("record_notes" in df.columns for df in staged.values()) == 2 and not counted
    assert sorted(map(tuple, repaired.standard_units.collect())) == [("CMO:0000001", "g"), ("CMO:0000002", "g")]
    assert [tuple(r) for r in repaired.term_unit_scales.collect()] == [("CMO:0000001", "mg", "g", 0.001, 0.0)]
    assert sorted(r.experiment_record_id for r in repaired.experiment_record.collect()) == [1, 2, 3, 4]


def test_condition_effects_against_pooling_the_records(spark, data_dir):
    published = queries.publish_standard_measurements(spark, os.path.join(data_dir, "sf0.01"))
    groups = collections.defaultdict(list)
    for r in published.collect():
        if None not in (r.study_id, r.strain_ont_id, r.sd, r.number_of_animals) and r.sd > 0 and r.number_of_animals >= 2:
            groups[r.study_id, r.ont_id, r.strain_ont_id, r.sex].append((r.number_of_animals, r.value, r.sd, set(r.conditions or [])))
    compared = collections.defaultdict(list)
    for (study, term, _, _), rows in groups.items():
        for name in set().union(*(r[3] for r in rows)):
            sides = []
            for side in ([r for r in rows if name in r[3]], [r for r in rows if name not in r[3]]):
                n = sum(r[0] for r in side)
                mean = sum(r[0] * r[1] for r in side) / n if n else 0
                sides.append((n, mean, sum((r[0] - 1) * r[2] ** 2 + r[0] * (r[1] - mean) ** 2 for r in side)))
            (n1, m1, s1), (n0, m0, s0) = sides
            if n0:
                d = (m1 - m0) / math.sqrt((s1 + s0) / (n1 + n0 - 2))
                compared[term, name].append((study, n1 + n0, d, (n1 + n0) / (n1 * n0) + d * d / (2 * (n1 + n0))))
    want = {k: (len(c), len({x[0] for x in c}), sum(x[1] for x in c), sum(x[2] / x[3] for x in c) / sum(1 / x[3] for x in c),
                1 / math.sqrt(sum(1 / x[3] for x in c))) for k, c in compared.items()}
    found = {(r.ont_id, r.condition): tuple(r)[2:] for r in publication.condition_effects(published).collect()}
    assert len(want) > 10 and found.keys() == want.keys()
    for k, v in want.items():
        assert found[k] == pytest.approx(v, rel=1e-7, abs=1e-9)
    assert publication.condition_effects(published.limit(0)).count() == 0


def test_stale_factors(spark):
    scales = [("A", "mg", "kg", 1e-6, 0.0), ("A", "g", "g", 1.0, 0.0), ("A", "kg", "g", 1000.0, 0.5), ("A", "kg", "g", 1000.0, 0.5),
              ("A", "ml", "g", 7.0, 0.0), ("B", "mg", "kg", 1e-6, 0.0), ("A", "mg", "g", None, 0.0)]
    catalogs = {"term_unit_scales": scales, "standard_units": [("A", "g")], "unit_scales": [("mg", "g", 0.001, 0.0), ("g", "kg", 0.001, 0.0), ("kg", "g", 1000.0, 0.0)]}
    found = sorted(map(tuple, units.stale_conversion_factors(build(spark, base_tables([], extra=catalogs))).collect()))
    # The first row's target was kg: renamed to g, its factor is a thousandfold off.
    assert found == [("A", "kg", "g", 1000.0, 0.5, 1000.0, 0.0), ("A", "mg", "g", 1e-6, 0.0, 0.001, 0.0)]
