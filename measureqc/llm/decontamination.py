"""Find benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.llm.hashing import shingle_sets, shingles, word_hashes

# Characters of benchmark text held at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000


def sketch_size(shingle_count: int, percent: int) -> int:
    """How many of an item's smallest hashes to look for. At least ``percent`` of its n shingles
    must occur in a document, so at most n minus that many can be missing: of one more, one is there."""
    return shingle_count - math.ceil(shingle_count * percent / 100) + 1


def contained_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", percent: int = 80, out: str = "benchmark_items",
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to each document the benchmark items of which it contains ``percent`` or more of the
    distinct five-word shingles, as ``array<struct<item_id,containment>>``.

    An item's MinHash sketch is its bottom-k hashes, with k set by the item's size so that no
    item over the threshold is missed, however long the document. Items lie in one table per size
    class; shingles found in a table name the candidates, and these are verified on the exact
    shingle sets. Null or empty documents contain nothing, and items without words are found
    nowhere. An item of fewer than five words is one shingle and only equals such a document.
    Item ids are integers; repeated items are all named. All columns of ``docs`` stay; an ``out``
    column that exists is replaced.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    chars = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    found = F.array().cast("array<struct<item_id:bigint,containment:double>>")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = F.concat(found, _searcher([r.id for r in rows], [r.text for r in rows], percent)(F.col(text_col)))
    return docs.withColumn(out, found)


def _searcher(ids: list[int], texts: list[str], percent: int):
    sets = list(shingle_sets(pa.array(texts, pa.string())))
    classes: dict[int, list[int]] = {}
    for k, s in enumerate(sets):
        if len(s):
            classes.setdefault(len(s).bit_length(), []).append(k)
    tables = []  # per size class: sketch hashes in order, and the item of each
    for members in classes.values():
        hashes = np.concatenate([sets[k][: sketch_size(len(sets[k]), percent)] for k in members])
        owner = np.repeat(members, [sketch_size(len(sets[k]), percent) for k in members])
        order = np.argsort(hashes, kind="stable")
        tables.append((hashes[order], owner[order]))
    seen = np.zeros(1 << 16, bool)
    for hashes, _ in tables:
        seen[hashes >> np.uint64(48)] = True

    @F.arrow_udf("array<struct<item_id:bigint,containment:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for words in word_hashes(batch):
                here = shingles(words)
                likely = here[seen[here >> np.uint64(48)]]
                candidates: set[int] = set()
                for hashes, owner in tables if len(likely) else ():
                    left, right = np.searchsorted(hashes, likely, "left"), np.searchsorted(hashes, likely, "right")
                    for a, b in set(zip(left[right > left].tolist(), right[right > left].tolist(), strict=True)):
                        candidates.update(owner[a:b].tolist())
                found = []
                for k in sorted(candidates):
                    shared = int(np.isin(sets[k], here).sum())
                    if 100 * shared >= percent * len(sets[k]):
                        found.append({"item_id": ids[k], "containment": shared / len(sets[k])})
                rows.append(found)
            yield pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return search
