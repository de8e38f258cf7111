"""Version histories: status changes as a batch job and as a stream, and outcomes of returns. The small
histories are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from measureqc.model import schema_of
from measureqc.operators import history
from measureqc.streaming import history as streams
from measureqc.streaming.jobs import read_batches, record_stream

START = dt.datetime(2024, 1, 1)


def export(record, batch, status, value=1.0, units="g"):
    return (record, batch, START + dt.timedelta(weeks=batch), status, value, units, START)


def frame(spark, rows):
    return spark.createDataFrame(rows, schema_of("record_export"))


def test_outcomes_of_returned_records(spark):
    rows = [
        # Returned twice: first resolved with a new value, then with a new unit after a detour.
        export(1, 1, 40), export(1, 2, 30, 2.0), export(1, 3, 30, 3.0), export(1, 4, 35, 3.0), export(1, 5, 30), export(1, 6, 50),
        export(1, 7, None), export(1, 8, 40, 3.0, "kg"), export(1, 9, 40, 9.0),
        export(2, 3, 40, None, ""), export(2, 5, 30), export(2, 9, 40, None, None),  # '' and NULL are one unit
        export(3, 1, 35), export(3, 2, 30),  # still open
        export(4, 1, 30), export(4, 2, 40), export(4, 3, None), export(4, 4, 30),  # never returned from an active version
    ]
    found = history.returned_record_outcomes(frame(spark, rows[::-1] + rows[:3])).drop("returned_at", "resolved_at").collect()
    assert sorted(map(tuple, found)) == [
        (1, 2, 4, True, False), (1, 5, 8, False, True), (2, 5, 9, False, False), (3, 2, None, None, None)]
    assert history.returned_record_outcomes(frame(spark, [])).count() == 0


def test_late_version_withdraws_the_change_it_splits(spark, scratch):
    arrivals = [[export(1, 1, 30), export(1, 5, 40)], [export(1, 3, 35), export(1, 5, 40)], [export(1, 4, 40), export(2, 1, None)],
                [export(1, 3, 35), export(2, 2, None), export(2, 4, 40)], [export(2, 3, 40)]]
    feeds = []
    for k, rows in enumerate(arrivals):  # each run stops after one file and the next goes on from the checkpoint
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        held = streams.stream_record_status_changes(spark, record_stream(spark, f"{scratch}/in", table="record_export"),
                                                    f"{scratch}/out", f"{scratch}/checkpoint")
        expected = history.record_status_changes(frame(spark, sum(arrivals[: k + 1], [])))
        assert sorted(map(str, held.collect())) == sorted(map(str, expected.collect()))
        log = read_batches(spark, f"{scratch}/out").collect()
        feeds.append({(r.experiment_record_id, r.from_batch, r.to_batch, r.weight) for r in log})
    new = [b - a for a, b in itertools.pairwise([set(), *feeds])]
    assert new == [{(1, 1, 5, 1)}, {(1, 1, 5, -1), (1, 1, 3, 1), (1, 3, 5, 1)}, {(1, 3, 5, -1), (1, 3, 4, 1)}, {(2, 2, 4, 1)},
                   {(2, 2, 4, -1), (2, 2, 3, 1)}]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_batch_result(spark, scratch, seed):
    draw = random.Random(seed)
    rows = [export(r, b, draw.choice([30, 35, 40, None])) for r in range(60) for b in draw.sample(range(1, 30), draw.randint(1, 9))]
    late = rows + draw.sample(rows, 40)
    draw.shuffle(late)
    for k in range(4):
        frame(spark, late[k::4]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for files in (1, 3):  # the second run finds nothing new and changes nothing
        exports = record_stream(spark, f"{scratch}/in", files, "record_export")
        held = streams.stream_record_status_changes(spark, exports, f"{scratch}/out", f"{scratch}/checkpoint").collect()
        assert sorted(map(str, held)) == sorted(map(str, history.record_status_changes(frame(spark, rows)).collect()))
