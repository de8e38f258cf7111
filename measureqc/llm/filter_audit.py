"""How document filters interact: what each removes at every place of every order of the filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measureqc.functions.staging import stage

MOST_FILTERS = 6
_FIELD = 8  # bytes of a counter: no count of rows reaches 2**63, so none overflows into the next
_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))
_MARKUP = b"#$%&*|"


def packed_outcomes(filters: int) -> list[int]:
    """For each mask of failed filters one big integer. It has a field for each step of each order
    of the filters, which is 1 if a row with that mask is removed there, and a last one that is always 1."""
    orders = list(permutations(range(filters)))
    outcomes = []
    for mask in range(1 << filters):
        fields = np.zeros(len(orders) * filters + 1, "<u8")
        fields[-1] = 1
        for k, order in enumerate(orders if mask else []):
            fields[k * filters + next(step for step, f in enumerate(order) if mask >> f & 1)] = 1
        outcomes.append(int.from_bytes(fields.tobytes(), "little"))
    return outcomes


def audit_interactions(rows: DataFrame, part: Column, failed: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """Apply the filters ``failed`` (name: whether a row fails it) in every order, per part.

    Rows are reduced to a count for each part, mask of failed filters and set of marks. Each mask's packed
    integer, times that count, is added up per part, and the sums are unpacked into one row per part,
    ``filter_order`` and ``step`` with these counts of rows: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing its filter only), one
    column for each of ``lost`` (removed here and marked), and ``shapley``: what the step's filter
    removes, summed over all orders. A null condition counts as false and a null part as the empty string. An
    empty table has no parts. Takes up to ``MOST_FILTERS`` filters, since the orders grow with their factorial.
    """
    names, marks = list(failed), list(lost)
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"give 1 to {MOST_FILTERS} filters")
    bits = [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failed.values())]
    marked = [F.coalesce(c, F.lit(False)).alias(f"mark{i}") for i, c in enumerate(lost.values())]
    cells = (
        rows.select(F.coalesce(part, F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"), *marked)
        .groupBy("part", "mask", *[f"mark{i}" for i in range(len(marks))]).agg(F.count(F.lit(1)).alias("n"))
    )
    size = len(names)
    outcomes = packed_outcomes(size)
    orders = np.array(list(permutations(range(size))))
    labels = ["".join(names[f] for f in order) for order in orders]
    fields = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{f}` long" for f in fields)

    def unpacked(total: int) -> tuple[np.ndarray, int]:
        flat = np.frombuffer(total.to_bytes(_FIELD * (orders.size + 1), "little"), "<u8").astype(np.int64)
        return flat[:-1].reshape(orders.shape), int(flat[-1])

    def tally(cells: pa.Table) -> pa.Table:
        total, of_mark = 0, [0] * len(marks)
        for row in cells.to_pylist():
            packed = outcomes[row["mask"]] * row["n"]
            total += packed
            for i in range(len(marks)):
                if row[f"mark{i}"]:
                    of_mark[i] += packed
        removed, n = unpacked(total)
        # A filter that comes first removes all that fail it; one that comes last, those that fail nothing else.
        fails, alone, everywhere = (np.zeros(size, np.int64) for _ in range(3))
        fails[orders[:, 0]] = removed[:, 0]
        alone[orders[:, -1]] = removed[:, -1]
        np.add.at(everywhere, orders, removed)
        values = [n - np.cumsum(removed, axis=1), removed, fails[orders] - removed, alone[orders],
                  *(unpacked(m)[0] for m in of_mark), everywhere[orders]]
        steps = np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))
        return pa.table([pa.array([cells["part"][0].as_py()] * orders.size, pa.string()), pa.array(np.repeat(labels, size)),
                         pa.array(steps), *(pa.array(v.ravel()) for v in values)],
                        names=["part", "filter_order", "step", *fields])

    return cells.groupBy("part").applyInArrow(tally, schema)


def text_traits(text: Column) -> Column:
    """Counts of each whole text (null: empty) that filters judge, with its SHA-256, as a struct."""

    @F.arrow_udf("struct<words:long,distinct_words:long,capitals:long,chars:long,markup:boolean,digest:binary>")
    def traits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts.cast(pa.large_binary()):
                data = t.as_py() or b""
                words = data.split()
                rows.append((len(words), len(set(words)), len(data) - len(data.translate(None, _CAPITALS)),
                             len(data.translate(None, _CONTINUED)), len(data.translate(None, _MARKUP)) < len(data),
                             hashlib.sha256(data).digest()))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.StructArray.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.bool_()), pa.array(columns[5], pa.binary())],
                ["words", "distinct_words", "capitals", "chars", "markup", "digest"])

    return traits(text)


def audited_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One small row per document: its source, text traits, quality marks, and whether a document with a
    smaller id has the same text (``copied``; a row without an id is never a copy and has none).

    ``labels`` (doc_id, quality, toxic) may lack documents, which then have no marks; of several labels one that
    says 1 counts. Copies are found by the smallest id of each repeated digest, so no group is gathered."""
    rows = stage(docs.select("doc_id", "source", text_traits(F.col("text")).alias("traits")).select("doc_id", "source", "traits.*"),
                 "text-traits")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        rows.join(first.where("copies > 1").drop("copies"), "digest", "left").join(marks, "doc_id", "left")
        .withColumn("copied", F.col("doc_id") > F.col("first_id")).drop("digest", "first_id")
    )
