"""Pass Arrow batches of a bounded number of rows, and read the groups of a sorted stream one at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, rows: int, size: int | None = None) -> Iterator[None]:
    """Jobs started in this block hand Python at most ``rows`` rows, and about ``size`` bytes, at a time,
    which bounds the memory that batches of texts take. The session's own settings hold again afterwards."""
    wanted = {_BATCH_ROWS: rows} | ({_BATCH_BYTES: size} if size else {})
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` (never null), from batches in which equal keys are neighbours.
    Only one group and one batch are held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        cuts = np.flatnonzero(pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)) + 1
        if held and held[-1].column(key)[-1] != column[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
