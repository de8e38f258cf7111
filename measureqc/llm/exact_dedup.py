"""Exact document deduplication by a tree-merge of sorted digest runs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.staging import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["digest", "check", "n_bytes"]
_NO_ID = -(1 << 63)  # stands for a null id while runs are merged


def normalised(text):
    """Text as compared: null is the empty text and only A-Z are lower-cased."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "min", fan_in: int = 16) -> DataFrame:
    """Group documents whose normalised texts are identical and name the one that stays.

    Every input partition sorts its digests into a run and reduces equal digests to one entry
    (kept id, number of copies). ``fan_in`` runs at a time are then merged, level by level, until
    one logical run is left. It stays spread over all partitions by digest, so a text that makes
    up a third of the corpus adds at most ``fan_in`` entries to any merge. Entries are merged
    only when SHA-256, a second independent hash and the byte length all agree.

    ``keep`` is ``min`` or ``max``: the smallest or largest id of equal texts stays. Null texts
    equal empty ones. Rows that share an id and a text count as copies of each other. A null id
    counts as the smallest. Returns one row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``; an empty table gives
    an empty result. Other columns of ``docs`` are not read.
    """
    if keep not in ("min", "max"):
        raise ValueError("keep must be 'min' or 'max'")
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    digests = stage(
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("t"))
        .select("id", F.unhex(F.sha2("t", 256)).alias("digest"), F.xxhash64("t").alias("check"),
                F.octet_length("t").cast("long").alias("n_bytes")),
        "digests",
    )
    runs = digests.select(*_KEY, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.spark_partition_id().alias("node"))
    schema = runs.schema
    merge = _merger(keep)
    nodes = max(2, digests.rdd.getNumPartitions())
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.sortWithinPartitions("node", *_KEY).mapInArrow(merge, schema)
    for _ in range(math.ceil(math.log(nodes, fan_in) + 1e-9)):
        runs = (
            runs.withColumn("node", F.floor(F.col("node") / fan_in).cast("int"))
            .repartition(width, "node", F.substring("digest", 1, 2))
            .sortWithinPartitions("node", *_KEY)
            .mapInArrow(merge, schema)
        )
    shared = runs.where("group_size > 1").select(*_KEY, "keep_id", "group_size")
    return digests.join(shared, _KEY, "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias(id_col),
        F.nullif(F.coalesce("keep_id", "id"), F.lit(_NO_ID)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _merger(keep: str):
    """Reduce neighbouring entries with equal keys in a sorted stream to one entry each."""
    best = np.minimum if keep == "min" else np.maximum

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last entry may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            new = np.zeros(rows.num_rows, bool)
            new[0] = True
            for name in ("node", *_KEY):
                column = rows.column(name)
                differs = pa.compute.not_equal(column[1:], column[:-1])
                new[1:] |= differs.to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            ids = best.reduceat(rows.column("keep_id").to_numpy(), first)
            sizes = np.add.reduceat(rows.column("group_size").to_numpy(), first)
            merged = {"keep_id": pa.array(ids), "group_size": pa.array(sizes)}
            out = rows.take(pa.array(first))
            out = pa.RecordBatch.from_arrays([merged.get(name, out.column(name)) for name in out.schema.names], schema=batch.schema)
            yield out.slice(0, out.num_rows - 1)
            held = out.slice(out.num_rows - 1)
        if held is not None:
            yield held

    return merge
