"""Each stage of the document pipeline, and the whole of it, on rows made up for the tests: with nulls, repeated
rows, an empty table, and columns whose names the stages use themselves."""

import pytest

import corpus_pipeline
from tests.llm.test_jobs import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row string, copy string, doc string"
LONG = " ".join(words(200, 1))
ITEM = " ".join(words(30, 7))
ROWS = [(1, LONG), (2, LONG.upper()), (2, LONG.upper()), (3, LONG + " more"), (4, None), (5, ""), (6, "12 !"), (None, LONG), (None, "alone here"),
        (7, " ".join(words(50, 8)) + " " + ITEM), (7, "another text of the same id"), (1 << 62, "large id"), (8, LONG[:300])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, t, "en", "s", 1, "f", "r", "c", "d") for k, t in ROWS], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


EXPECTED = {
    "language identification": [r for r in ROWS if r[1] not in (None, "", "12 !")],
    "exact deduplication": [(None, LONG)] + [r for r in ROWS if r not in ((1, LONG), (2, LONG.upper()), (None, LONG), (5, ""))],
    "near-copy deduplication": [r for r in ROWS if r not in ((2, LONG.upper()), (3, LONG + " more"), (None, LONG))],
    "benchmark decontamination": [r for r in ROWS if ITEM not in (r[1] or "")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in rows))) == sorted(map(str, EXPECTED[name]))
    assert {tuple(r)[3:] for r in rows} == {("s", 1, "f", "r", "c", "d")}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, folder):
    out = {(r.doc_id, r.n_tokens > 0, r.decodes_to_text) for r in corpus_pipeline.run(spark, folder).collect()}
    # Of equal texts the row without an id stays, and of near copies the one with an id.
    assert {k for k, *_ in out} == {None, 3, 7, 8, 1 << 62} and all(some for _, some, _ in out)
