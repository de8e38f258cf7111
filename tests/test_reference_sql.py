"""Every job that has a SQL statement of its result returns exactly those rows."""

import os

import pytest

from measureqc import queries
from measureqc.functions.compare import multiset_diff
from measureqc.operators.sql import available, reference_sql
from tests.conftest import duck

FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = _folder(data_dir, folder)
    got = [tuple(r) for r in getattr(queries, name)(spark, source).collect()]
    expected = duck(source).execute(reference_sql(name)).fetchall()
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])


def test_sorted_reports_are_largest_first(spark, data_dir):
    source = _folder(data_dir, "sf0.001")
    for name, col in [("terms_missing_standard_unit", "record_count"),
                      ("undefined_unit_conversions", "number_of_records_affected")]:
        counts = [r[col] for r in getattr(queries, name)(spark, source).collect()]
        assert counts == sorted(counts, reverse=True)
