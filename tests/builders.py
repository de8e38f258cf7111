"""Small hand-built tables for edge cases. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from measureqc.model import tables_from_rows

WHEN = dt.datetime(2020, 1, 1)


def record(rid, status=40, experiment=1, sample=None, measurement=1, method=1, group=None, value=1.0,
           units="g", sd=None, sem=None, error=None, modified=WHEN, by=None, notes=None):
    return (rid, experiment, rid if sample is None else sample, measurement, method,
            rid if group is None else group, status, value, units, sd, sem, error, modified, by, notes)


def sample(sid, strain="RS:0000001", animals=10, sex="male", low=10, high=20):
    return (sid, strain, animals, sex, low, high)


def condition(cid, rid, term="XCO:0000099", ordinality=1, low=None, high=None, vmin=None, vmax=None, units=None):
    return (cid, rid, term, ordinality, low, high, vmin, vmax, units)


def term(acc, label="a term", obsolete=0, synonyms=None, ont=None):
    return (acc, label, ont or acc.split(":")[0], obsolete, synonyms, None)


def base_tables(records, samples=None, conditions=None, bridge=None, extra=None, with_bridge=True):
    """Records plus parents that exist: study 1, experiment 1, measurement 1 (CMO:0000001),
    method 1 and a sample per record. Conditions are linked both directly and through the
    bridge (group id = record id) unless ``bridge`` is given."""
    rows = {
        "study": [(1, "s", None, None), (14, "legacy", None, None)],
        "experiment": [(1, 1, "exp one", None), (2, 14, "legacy exp", None)],
        "experiment_record": records,
        "animal_sample": samples if samples is not None else [sample(r[2]) for r in records],
        "clinical_measurement": [(1, "CMO:0000001", None, None), (2, "CMO:0000002", None, None)],
        "measurement_method": [(1, "MMO:0000001", None)],
        "experiment_condition": conditions or [],
    }
    if bridge is not None:
        rows["cond_group_experiment_cond"] = bridge
    elif with_bridge:
        rows["cond_group_experiment_cond"] = [(c[1], c[0]) for c in (conditions or [])]
    rows.update(extra or {})
    return rows


def build(spark, rows):
    return tables_from_rows(spark, rows)
