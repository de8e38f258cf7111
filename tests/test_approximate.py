"""Jobs without a SQL statement, checked against brute force or their error bounds."""

import math
import os
from collections import defaultdict, deque

import pytest

from measureqc.functions.relational import current_records, is_active
from measureqc.model import QcConfig
from measureqc.operators import audits, imputation, units
from measureqc.sources import load_tables
from tests.builders import base_tables, build, condition, record, sample


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def _active_values(t):
    from pyspark.sql import functions as F

    rows = (current_records(t).where(is_active(QcConfig()) & F.col("measurement_value").isNotNull())
            .join(t.clinical_measurement, "clinical_measurement_id")
            .select("clinical_measurement_ont_id", "measurement_units", "measurement_value").collect())
    groups = defaultdict(list)
    for term, unit, value in rows:
        groups[(term, unit)].append(value)
    return groups


def test_quantiles_within_rank_error(tables):
    groups = _active_values(tables)
    result = audits.measurement_value_quantiles(tables).collect()
    assert len(result) == len(groups)
    for r in result:
        values = sorted(groups[(r["ont_id"], r["measurement_units"])])
        n = len(values)
        assert r["n_values"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in [(0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])]:
            want = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want) for k in ranks) <= slack


def test_distinct_strains_within_bound(tables, spark):
    from pyspark.sql import functions as F

    exact = (current_records(tables).where(is_active(QcConfig()))
             .join(tables.clinical_measurement, "clinical_measurement_id")
             .join(tables.animal_sample, "sample_id")
             .groupBy(F.col("clinical_measurement_ont_id").alias("ont_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("strain_ont_id").alias("d")))
    want = {r["ont_id"]: (r["n"], r["d"]) for r in exact.collect()}
    got = audits.approx_distinct_strains_per_term(tables).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[r["ont_id"]]
        assert r["n_records"] == n
        assert abs(r["n_strains"] - d) <= (1 if d < 20 else 0.05 * d)


def test_unit_closure_matches_breadth_first_search(spark, tables):
    edges = {}
    for r in tables.unit_scales.collect():
        edges.setdefault((r["unit_from"], r["unit_to"]), (r["scale"], r["zero_offset"]))
    out = defaultdict(list)
    for (a, b), m in edges.items():
        if a != b:
            out[a].append((b, m))
    expected = {}
    for start in list(out):
        seen = {start: (0, (1.0, 0.0))}
        queue = deque([start])
        while queue:
            u = queue.popleft()
            hops, (s, o) = seen[u]
            for v, (s2, o2) in out[u]:
                if v not in seen:
                    seen[v] = (hops + 1, (s * s2, o * s2 + o2))
                    queue.append(v)
        for v, (hops, m) in seen.items():
            if v != start:
                expected[(start, v)] = (hops, m)
    got = {(r["unit_from"], r["unit_to"]): (r["hops"], (r["scale"], r["zero_offset"]))
           for r in units.unit_conversion_closure(tables).collect()}
    assert set(got) == set(expected)
    for k, (hops, (s, o)) in expected.items():
        assert got[k][0] == hops
        assert got[k][1][0] == pytest.approx(s, rel=1e-9) and got[k][1][1] == pytest.approx(o, rel=1e-9, abs=1e-9)


def test_unit_closure_chains(spark):
    rows = base_tables([], extra={"unit_scales": [("a", "b", 2.0, 1.0), ("b", "c", 3.0, 0.0), ("c", "a", 1.0, 0.0),
                                                   ("a", "c", 6.0, 3.0)]})
    got = {(r[0], r[1]): tuple(r[2:]) for r in units.unit_conversion_closure(build(spark, rows)).collect()}
    assert got[("a", "c")] == (1, 6.0, 3.0)
    assert got[("b", "a")] == (2, 3.0, 0.0)
    assert got[("c", "b")] == (2, 2.0, 1.0)
    assert ("a", "a") not in got


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for g, r in pairs:
        by_group[g].append(r)
        find(r)
    for members in by_group.values():
        for r in members[1:]:
            a, b = find(members[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(set)
    for r in parent:
        comp[find(r)].add(r)
    return comp, by_group


def test_imputation_beats_baseline_on_held_out(tables):
    report = imputation.unit_imputation_accuracy(tables).first()
    assert report["held_out"] > 0
    assert report["model_accuracy"] >= report["baseline_accuracy"] - 0.01
    predictions = imputation.impute_missing_units(tables)
    labeled = imputation.labeled_records(tables).where("measurement_units is not null")
    seen = {(r[0], r[1]) for r in labeled.select("ont_id", "measurement_units").distinct().collect()}
    for r in predictions.collect():
        assert (r["ont_id"], r["predicted_unit"]) in seen
        assert 0.0 <= r["confidence"] <= 1.0


def test_imputation_uses_magnitude(spark):
    recs = [record(i, units="mg", value=500.0) for i in range(1, 8)]
    recs += [record(i, units="g", value=0.5) for i in range(8, 20)]
    recs += [record(30, units=None, value=700.0), record(31, units=None, value=0.7)]
    t = build(spark, base_tables(recs, samples=[sample(r[2]) for r in recs], conditions=[condition(1, 1)]))
    got = {r["experiment_record_id"]: r["predicted_unit"] for r in imputation.impute_missing_units(t).collect()}
    assert got == {30: "mg", 31: "g"}
