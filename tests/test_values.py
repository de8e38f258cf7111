"""Values in standard units against hand-made cases and brute force. All values are made up for the tests."""

import random
import statistics

import pytest

from measureqc.functions.ranking import exact_medians
from measureqc.operators import values
from tests.builders import base_tables, build, record, sample


def test_exact_medians_with_a_hot_key(spark):
    draw = random.Random(5)
    rows = [("hot", draw.choice([0.5, 7.0, draw.random()])) for _ in range(3001)]
    rows += [(k, draw.gauss(0, 1)) for k in "abcde" for _ in range(draw.randint(1, 9))] + [("none", None), (None, 1.0), ("a", None)]
    plain = {k: statistics.median(v for j, v in rows if j == k and v is not None) for k in ["hot", *"abcde"]}
    data = spark.createDataFrame(rows, "term string, x double")
    assert dict(map(tuple, exact_medians(data, "term", "x", partitions=16).collect())) == pytest.approx(plain, rel=1e-12)
    assert exact_medians(data.limit(0), "term", "x").count() == 0


def test_wrong_units_by_magnitude_and_family(spark):
    rows = [record(i, value=float(i)) for i in (8, 10, 12)]
    rows += [record(1, value=1000.0), record(2, value=-0.1), record(3, value=0.0), record(4, value=999.9), record(5, units="mmHg"),
             record(6, units="kg", value=0.01), record(7, units="G"), record(9, units=""), record(11, status=30, value=5000.0)]
    catalogs = {"standard_units": [("CMO:0000001", "g")], "term_unit_scales": [],
                "unit_scales": [("kg", "g", 1000.0, 0.0), ("kg", "mg", 1e6, 0.0), ("mmHg", "Pa", 133.3, 0.0)]}
    found = values.unit_family_mismatch(build(spark, base_tables(rows, extra=catalogs)))
    # Values in g: -0.1, 0, 8, 10, 12, 999.9 and 1000, so the median is 10.
    assert {(r.experiment_record_id, r.problem, r.term_median) for r in found.collect()} == {
        (1, "magnitude", 10.0), (2, "magnitude", 10.0), (5, "family", 10.0)}


def test_ranges_keep_a_small_spread_around_a_large_mean(spark):
    def add(rid, x, n, sex=" Male", **more):
        rows.append(record(rid, value=x, **more))
        samples.append(sample(rid, animals=n, sex=sex))

    rows, samples, animals = [], [], []
    draw = random.Random(1)
    for rid in range(1, 400):
        n, x = draw.choice([2, 5]), 1e8 + draw.choice([-0.25, 0.5])
        add(rid, x, n, sd=0.0)
        animals += [x - 1e8] * n
    add(500, 7.0, 1, "female", sd=3.0)  # a single animal has no spread
    add(501, 4000.0, 4, "", sem=1000.0, units="mg")  # SD 2000 mg, so 2 g
    add(502, 8.0, 3, None, sd=1.0)
    add(503, 8.0, 0, None, sd=1.0)
    add(504, 8.0, 3, None)
    add(505, 5.0, 3, "x", sd=1e-12)
    catalogs = {"standard_units": [("CMO:0000001", "g")], "term_unit_scales": [("CMO:0000001", "mg", "g", -0.001, 12.0)]}
    found = {r.sex: r for r in values.strain_value_ranges(build(spark, base_tables(rows, samples, extra=catalogs))).collect()}
    male = found["male"]
    assert male.sd == pytest.approx(statistics.stdev(animals), rel=1e-5) and male.mean - 1e8 == pytest.approx(statistics.mean(animals), abs=1e-6)
    assert (male.records, male.animals, male.lowest, male.highest) == (399, len(animals), 1e8 - 0.25, 1e8 + 0.5)
    assert found["female"].sd is None and found["x"].sd == 0.0
    blank = found[None]  # 8 g from the converted record (12 - 4) with 4 animals, and 8 g with 3
    assert (blank.records, blank.animals, blank.mean) == (2, 7, 8.0)
    assert blank.sd == pytest.approx(((3 * 2.0**2 + 2 * 1.0**2) / 6) ** 0.5)
