"""Exact n-gram Jaccard self-join: size-banded tiles, bitmap signatures, sorted-array intersection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.graph import connected_components
from measureqc.functions.ranking import global_row_number
from measureqc.functions.staging import stage
from measureqc.llm.grouping import batches_of, sorted_groups
from measureqc.llm.hashing import shingle_sets

SIGNATURE_BYTES = 64  # of the smallest signature; larger sets have larger ones, of at least four bits a shingle
# A tile holds about this many shingles, small sets counted as SMALL; larger groups are split into several tiles.
TILE_SHINGLES = 2_000_000
SMALL = 1_000
FIRST_KEYS = 3
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20
_NO_ID = 1 << 62  # rows without an id are numbered from here by their text


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                order_sample: int = 5_000) -> DataFrame:
    """Link documents whose sets of distinct five-word shingles have a Jaccard similarity of
    ``percent`` or more, and name each document's connected component.

    Shingles stand in one global order, common ones last. Two similar sets share one of their first
    ``n - ceil(n * percent / 100) + 1`` shingles, so only documents that share such a key are
    compared. Those of one key and size band meet in a tile, and keys with much the same documents
    share one. In a tile, counts of differing signature bits bound each overlap from above. Only
    documents with a partner that may still reach the threshold get their exact sets shuffled, and
    these are intersected in the same tile. Documents known to be connected are not compared again,
    so a tile gives fewer links than it has documents.

    Equal sets are compared once. At first each document takes its likeliest partner in the tiles of
    a few of its keys, which joins most of a large group of near copies with few comparisons. Then all
    keys that still lie in several components are taken, with every pair of tiles of a split group, and
    no pair is left out. The order of shingles comes from a sample of about ``order_sample`` documents,
    which affects the speed and never the result.

    Null and empty texts have no shingles and no links. Ids are integers; rows that share an id are
    linked as one document. Rows with a null id are compared too, each text by itself. Returns per
    row: id, ``n_shingles``, ``component_id`` (the smallest id connected; null if none has an id).
    """
    with batches_of(docs.sparkSession, BATCH_ROWS, BATCH_BYTES):
        if not docs.where(F.col(id_col).cast("long") >= _NO_ID).take(1):
            return _clustered(docs, id_col, text_col, percent, order_sample)
        # Ids from there on stand for missing ones, so number these by size and name them again afterwards.
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        ids = stage(global_row_number(texts.select("id").where("id is not null").distinct(), [F.asc("id")], "number"), "id-numbers")
        found = _clustered(texts.join(ids, "id", "left").select("number", "text"), "number", "text", percent, order_sample)
        smallest = ids.select(F.col("number").alias("component_id"), F.col("id").alias("component"))
        return found.join(ids, "number", "left").join(smallest, "component_id", "left").select(
            F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"))


def _clustered(docs: DataFrame, id_col: str, text_col: str, percent: int, order_sample: int) -> DataFrame:
    unnamed = F.lit(_NO_ID) + F.pmod(F.xxhash64(text_col), F.lit(_NO_ID))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), unnamed).alias("id"), F.col(text_col).alias("text"))
    common = _common_shingles(texts, order_sample)
    sketches = stage(texts.mapInArrow(_sketch, "id long, n long, digest binary, signature binary"), "shingle-sets")
    sets = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    rows = stage(sketches.select("id", "n", "digest").join(sets, "digest", "left").select("id", "n", "first"), "set-numbers")
    firsts = rows.where("n > 0").distinct()
    # A key that is common in the sample is certainly shared, so its rows need not meet here in one task.
    keys = texts.mapInArrow(_key_finder(percent, common), "id long, key long, spread long")
    shared = keys.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("key", "spread"))).where("rows > 1 OR spread IS NOT NULL")
    members = stage(shared.select("key", "id").join(firsts, "id").select("key", F.col("first").alias("id"), "n").distinct(), "key-members")
    signatures = stage(sketches.select("id", "n", "signature").join(members.select("id", "n").distinct(), ["id", "n"])
                       .distinct(), "signatures")

    # Rows that share an id but not a set are linked.
    several = firsts.groupBy("id").agg(F.min("first").alias("src"), F.max("first").alias("last")).where("src < last")
    links = stage(firsts.join(several, "id").select("src", F.col("first").alias("dst")), "links")
    parts = _parts(links)
    # Near copies share most keys, so by any random order most of them have the same first key.
    some = members.groupBy("id", "n").agg(*[F.min_by("key", F.xxhash64("key", F.lit(k))).alias(f"key{k}") for k in range(FIRST_KEYS)])
    some = some.select("id", "n", F.explode(F.array_distinct(F.array(*[f"key{k}" for k in range(FIRST_KEYS)]))).alias("key"))
    for keys, exact in ((some, False), (members, True)):
        tiles = _by_tile(_tiles(keys, parts, percent, exact).join(signatures, ["id", "n"]))
        likely = stage(tiles.mapInArrow(_candidate_finder(percent, exact), "tile string, id long, part long, n long"), "candidates")
        links = links.unionByName(_settled(likely, texts, percent, exact))
        parts = _parts(links)
    named = lambda c: F.when(c < _NO_ID, c)
    return rows.join(parts.withColumnRenamed("id", "first"), "first", "left").select(
        named(F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
        named(F.coalesce("component", "first", "id")).alias("component_id"),
    )


def _common_shingles(texts: DataFrame, documents: int, most: int = 100_000) -> np.ndarray:
    """Shingles that occur in many of the sampled documents, rarest first."""
    total = max(1, texts.count())

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["h"])

    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, documents / total) * (1 << 30)) + 1
    counted = texts.where(draw).select("text").mapInArrow(hashes, "h long").groupBy("h").count()
    rows = counted.where(F.col("count") >= max(4, min(documents, total) // 2000)).orderBy(F.desc("count"), "h").limit(most).collect()
    return np.array([r.h for r in reversed(rows)], np.int64).view(np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size, a digest and the signature of each text's shingle set."""
    for batch in batches:
        found = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), _signature(s)) for s in shingle_sets(batch.column("text"))]
        sizes, digests, signatures = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n", "digest", "signature"])


def _signature(s: np.ndarray) -> bytes:
    """A bitmap in which bit h is set when a shingle's hash ends in h."""
    bits = np.zeros(max(8 * SIGNATURE_BYTES, 1 << (4 * len(s)).bit_length()), bool)
    bits[s & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _folded(signatures: list[bytes]) -> np.ndarray:
    """One row for each signature, all folded to the length of the shortest."""
    width = min(map(len, signatures)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in signatures])


def _key_finder(percent: int, common: np.ndarray):
    """The first shingles of each text in the global order: rare ones by hash, then the common ones, which
    carry a number to spread them by."""
    order = np.argsort(common)
    ranked = common[order]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rare = [], []
            for s in shingle_sets(batch.column("text")):
                first = len(s) - math.ceil(len(s) * percent / 100) + 1 if len(s) else 0
                at = np.minimum(np.searchsorted(ranked, s), max(0, len(ranked) - 1))
                late = ranked[at] == s if len(ranked) else np.zeros(len(s), bool)
                found = s[~late][:first]
                rare.append(np.arange(first) < len(found))
                if len(found) < first:
                    found = np.concatenate([found, s[late][np.argsort(order[at[late]])]])[:first]
                keys.append(found)
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            spread = pa.array(ids.to_numpy(zero_copy_only=False) & 0xFFFF, pa.int64(), mask=np.concatenate(rare))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(keys).view(np.int64)), spread], ["id", "key", "spread"])

    return find


def _tiles(members: DataFrame, parts: DataFrame, percent: int, exact: bool) -> DataFrame:
    """(tile, id, part, n): the tiles in which each document is compared.

    Sizes of similar sets differ by a factor of at most 100 / percent, so they lie in one band or in
    neighbouring ones. Without ``exact`` each document goes to its own band only, and a
    large group is dealt to its tiles at random; with it, every pair of documents of a key meets.
    """
    members = members.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    own = F.floor(F.log("n") / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("n")
    bands = F.array(own, own - 1) if exact else F.array(own)
    rows = members.select("key", "id", "part", "n", own.alias("own"), F.explode(bands).alias("band"))
    # Most keys have one component in each band. Sets that all belong to the next band meet there.
    apart = rows.groupBy("key", "band").agg(F.min("part").alias("a"), F.max("part").alias("b"), F.min("own").alias("least"))
    apart = stage(apart.where("a != b AND least = band").select("key", "band", "a"), "shared-bands")
    rows = stage(rows.drop("own").join(apart, ["key", "band"]), "band-members")
    groups = rows.groupBy("key", "band", "a").agg(
        F.sum(F.greatest("n", F.lit(SMALL))).alias("weight"), F.count(F.lit(1)).alias("documents"),
        F.bit_xor(F.xxhash64("id", "n")).alias("same"), F.bit_xor(F.xxhash64("id", "n", F.lit(1))).alias("same2"))
    # Many keys are shared by the very same documents: one of them is enough. An id may stand here with several sizes.
    groups = stage(groups.groupBy("band", "a", "weight", "documents", "same", "same2").agg(F.min("key").alias("key")), "key-groups")
    # Small groups around the same component overlap, so they share tiles.
    small = F.col("weight") <= TILE_SHINGLES
    shares = groups.where(small).groupBy("band", "a").agg(F.ceil(F.sum("weight") / TILE_SHINGLES).alias("shares"))
    groups = groups.join(shares, ["band", "a"], "left").select(
        "key", "band", F.ceil(F.col("weight") / TILE_SHINGLES).alias("split"),
        F.when(small, F.concat_ws(",", "band", "a", F.pmod(F.xxhash64("key"), "shares"))).alias("shared"))
    rows = rows.join(groups, ["key", "band"]).withColumn("own", F.pmod(F.xxhash64("id", "key"), "split"))
    if exact:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("split") - 1)))
        pair = (F.least("own", "other"), F.greatest("own", "other"))
    else:
        pair = (F.col("own"), F.col("own"))
    return rows.select(F.coalesce("shared", F.concat_ws(",", "key", "band", *pair)).alias("tile"), "id", "part", "n").distinct()


def _by_tile(rows: DataFrame) -> DataFrame:
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(width, "tile").sortWithinPartitions("tile")


def _candidate_finder(percent: int, exact: bool):
    """The documents of each tile that may reach the threshold with one of another component, by their
    signatures; without ``exact`` only the best partner of each document counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            tile = tile.take(np.argsort(tile.column("n").to_numpy(), kind="stable"))
            parts, sizes = tile.column("part").to_numpy(), tile.column("n").to_numpy()
            signs = _folded(tile.column("signature").to_pylist())
            found = np.zeros(len(sizes), bool)
            for i in range(1, len(sizes)):
                others = _partners(i, parts, sizes, signs, percent, exact)
                found[others] = True
                found[i] |= len(others) > 0
            columns = ["tile", "id", "part", "n"]
            yield from tile.select(columns).filter(pa.array(found)).group_by(columns).aggregate([]).to_batches()

    return find


def _partners(i: int, parts: np.ndarray, sizes: np.ndarray, signs: np.ndarray, percent: int, exact: bool) -> np.ndarray:
    """The smaller sets of other components that may reach the threshold with set i, likeliest first."""
    low = int(np.searchsorted(sizes[:i], math.ceil(sizes[i] * percent / 100)))
    others, likeness = _may_link(i, low + np.flatnonzero(parts[low:i] != parts[i]), sizes, signs, percent)
    return others[np.argsort(-likeness, kind="stable")][: None if exact else 1]


def _may_link(i: int, others: np.ndarray, sizes: np.ndarray, signs: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``others`` that may reach the threshold with set i, and their greatest possible similarity.
    Each bit that only one set has is an element that the other lacks."""
    bound = np.minimum(sizes[i] - np.bitwise_count(signs[i] & ~signs[others]).sum(1, dtype=np.int64),
                       sizes[others] - np.bitwise_count(signs[others] & ~signs[i]).sum(1, dtype=np.int64))
    both = sizes[i] + sizes[others]
    may = bound * (100 + percent) >= percent * both
    return others[may], bound[may] / (both - bound)[may]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _settled(likely: DataFrame, texts: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links between the components of each tile, by the exact sets of its candidates."""
    wanted = texts.join(likely.select("id").distinct(), "id")
    sets = stage(wanted.mapInArrow(_set_writer, "id long, n long, members binary").distinct(), "compared-sets")
    return stage(_by_tile(likely.join(sets, ["id", "n"])).mapInArrow(_linker(percent, exact), "src long, dst long"), "links")


def _set_writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["id", "n", "members"])


def _linker(percent: int, exact: bool):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            tile = tile.take(np.argsort(tile.column("n").to_numpy(), kind="stable"))
            ids, sizes = tile.column("id").to_numpy(), tile.column("n").to_numpy()
            parts = tile.column("part").to_numpy().copy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("members")]
            signs = _folded([_signature(s) for s in sets])
            links = []
            for i in range(1, len(ids)):
                for j in _partners(i, parts, sizes, signs, percent, exact):
                    if parts[i] != parts[j] and _similar(sets[i], sets[j], percent):
                        links.append((ids[i], ids[j]))
                        parts[parts == parts[i]] = parts[j]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*links, strict=True)], ["src", "dst"])

    return link


def _parts(links: DataFrame) -> DataFrame:
    return stage(connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links), "components")
