"""Unit spellings, synonym rows and the scorecard on hand-made rows, all made up for the tests."""

import os

from pyspark.sql import functions as F

from measureqc import queries
from measureqc.operators import audits, corrections
from measureqc.sources import load_tables
from measureqc.sources.ontology import fold_synonyms, with_synonym_rows
from tests.builders import base_tables, build, record, sample, term


def test_unit_spellings(spark):
    given = {1: " MMHG", 2: "mmHg", 3: "KG ", 4: "ml", 5: None, 6: "", 7: "stone", 8: "ML ", 9: "Gram", 10: "\tg"}
    catalogs = {"unit_scales": [("mmHg", "Pa", 133.3, 0.0), ("mL", "ml", 1.0, 0.0)], "standard_units": [("a", "kg"), ("b", " gram"), ("c", None), ("d", "")]}
    t = build(spark, base_tables([record(i, units=u, status=None) for i, u in given.items()], extra=catalogs))
    repaired = corrections.repair_unit_spellings(t)
    units = {r.experiment_record_id: r.measurement_units for r in repaired.table.collect()}
    # 'ML ' could be either of two known spellings, and a tab is no space.
    assert units == {**given, 1: "mmHg", 3: "kg", 6: None, 9: " gram"}
    assert sorted(map(tuple, repaired.changes.collect())) == [(1, " MMHG", "mmHg"), (3, "KG ", "kg"), (9, "Gram", " gram")]
    assert corrections.repair_unit_spellings(t.replace(experiment_record=repaired.table)).changes.count() == 0


def test_synonym_rows_serve_the_strain_audit(spark):
    names = {"RS:1": ["strain ID: 1", "b", "b", "", None], "RS:2": [" strain id: 2", "é", "z"], "RS:4": ["orphan"]}
    rows = [(acc, n) for acc, list_ in names.items() for n in list_]
    terms = [term("RS:1", synonyms=["ignored"]), term("RS:2", ""), term("RS:3", synonyms=["strain id: 3"])]
    t = build(spark, base_tables([record(i) for i in (1, 2, 3)], [sample(i, f"RS:{i}") for i in (1, 2, 3)],
                                 extra={"ont_terms": terms, "ont_synonyms": rows}))
    loaded = fold_synonyms(t.ont_terms, t.ont_synonyms)
    assert {r.term_acc: (r.term, r.synonyms) for r in loaded.terms.collect()} == {
        "RS:1": ("a term", ["b", "strain ID: 1"]), "RS:2": (None, [" strain id: 2", "z", "é"]), "RS:3": ("a term", None)}
    assert list(map(tuple, loaded.quarantine.collect())) == [("RS:4", "orphan", "unknown_term")]
    as_arrays = t.replace(ont_terms=t.ont_terms.drop("synonyms").join(
        t.ont_synonyms.groupBy("term_acc").agg(F.collect_list("synonym_name").alias("synonyms")), "term_acc", "left"))
    by_rows, by_arrays = (sorted(r.term_acc for r in audits.invalid_strain_usage(x).collect()) for x in (with_synonym_rows(t), as_arrays))
    assert by_rows == by_arrays == ["RS:2", "RS:3"]


def test_correction_jobs_write_their_change_sets(spark, data_dir):
    source, t = os.path.join(data_dir, "sf0.001"), load_tables(spark, os.path.join(data_dir, "sf0.001"))
    for job, correct in ((queries.derive_sem, corrections.derive_sem), (queries.derive_animal_count, corrections.derive_animal_count)):
        written = job(spark, source).inputFiles()[0].rsplit("/", 2)[0] + "/changes"
        assert sorted(map(str, spark.read.parquet(written).collect())) == sorted(map(str, correct(t).changes.collect())) != []
