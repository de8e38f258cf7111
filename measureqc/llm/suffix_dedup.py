"""Remove long repeated strings by a distributed merge sort of front-coded suffixes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.staging import stage
from measureqc.llm.grouping import sorted_groups
from measureqc.llm.hashing import mixed, powers, prefix_sums, span_hashes, text_slices

GRAM = 64  # bytes from which a suffix is chosen
PIECE = 1 << 24  # longer texts are read in overlapping pieces
BUCKET_BYTES = 16 << 20  # suffix text that one merge holds
_NO_ID = -(1 << 63)
_RUN = ("bucket int, lcp array<int>, tail array<binary>, before array<binary>, doc array<struct<id:bigint,hash:bigint>>, "
        "first array<int>, windows array<int>, known array<boolean>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   order_sample: int = 2_000) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Each window of ``length`` bytes chooses one suffix that starts inside it: the one whose first 64
    bytes have the smallest hash, strings known to be common last. The choice depends on the
    window's bytes only, so equal windows choose suffixes at the same place. Suffixes whose first 64 bytes
    occur once are dropped. The others are sorted where their texts lie and written as front-coded runs
    (shared prefix length and rest). A loser tree merges the runs of a bucket; it compares two
    suffixes only behind the prefix they are known to share. Neighbours that share 64 bytes
    or more form a group, and the windows that occur twice in a group are the repeats.

    Suffixes with the same surroundings enter a run once, so a passage in a third of all documents stays
    small. Common strings are learnt from about ``order_sample`` documents; they affect the balance of
    the buckets and never the result.

    Text is judged as UTF-8 bytes, on the input, and matches never cross documents. Null texts are
    empty. Repeated rows are copies of each other and lose all long strings. Returns per row: id,
    ``n_bytes``, ``spans`` (array of removed (start, end), maximal), and ``kept`` (binary).
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} or more")
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.xxhash64(text_col).alias("hash"), F.coalesce(text_col, F.lit("")).alias("text"))
    common = _common_grams(texts.select("id", "text"), order_sample)
    long = texts.where(F.octet_length("text") >= length).select("id", "hash", "text")
    chosen = stage(long.mapInArrow(_chooser(length, common), "id long, hash long, gram long, at int, first int, windows int"), "suffixes")
    shared = stage(chosen.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "shared-strings")
    wanted = (
        chosen.join(shared, "gram").groupBy("id", "hash")
        .agg(F.collect_set(F.struct("at", "first", "windows", "gram")).alias("suffixes"))
    )
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    some = chosen.count()
    buckets = max(width, math.ceil(some * 1.5 * length / BUCKET_BYTES))
    # Both joins take the texts with the same columns and keys, so Spark shuffles them once.
    runs = texts.join(wanted, ["id", "hash"]).mapInArrow(_run_writer(length, buckets), _RUN)
    spans = (
        runs.repartition(width, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_run_merger(length), "id long, hash long, start int, end int")
        .groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    )
    cut = F.arrow_udf(_cut, "struct<spans:array<struct<start:int,end:int>>,kept:binary>")
    cut = texts.join(spans, ["id", "hash"], "left").withColumn("cut", cut("text", "found"))
    return cut.select(F.nullif("id", F.lit(_NO_ID)).alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.spans", "cut.kept")


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    sums = prefix_sums(data)
    return mixed((sums[GRAM:] - sums[:-GRAM]) * powers(len(sums), inverse=True)[: len(sums) - GRAM])


def _common_grams(texts: DataFrame, documents: int, most: int = 100_000) -> np.ndarray:
    """Hashes of strings that occur in many of the sampled documents."""
    total = max(1, texts.count())

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _ in text_slices(batch.column("text"), 1):
                if len(data) >= GRAM:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_gram_hashes(data)).view(np.int64))], ["h"])

    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, documents / total) * (1 << 30)) + 1
    counted = texts.where(draw).select("text").mapInArrow(grams, "h long").groupBy("h").count()
    rows = counted.where(F.col("count") >= max(4, min(total, documents) // 400)).orderBy(F.desc("count"), "h").limit(most).collect()
    return np.array([r.h for r in rows], np.int64).view(np.uint64)


def _chooser(length: int, common: np.ndarray):
    """For every text the chosen suffixes, each with the window starts that choose it."""
    span = length - GRAM + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.zeros(1 << 22, np.uint64)
        late[common >> np.uint64(42)] = 1 << 63
        for batch in batches:
            row = 0
            for data, bounds in text_slices(batch.column("text"), 1 << 18):
                starts = []
                for piece in range(0, max(1, len(data) - length + 1), PIECE - length + 1):
                    part = data[piece : piece + PIECE]
                    grams = _gram_hashes(part)
                    # Common or not, 39 bits of the hash, then the place: the first of equals is chosen.
                    low = late[grams >> np.uint64(42)] | (grams >> np.uint64(25) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
                    step = 1
                    while step * 2 <= span:
                        low = np.minimum(low[:-step], low[step:])
                        step *= 2
                    if span > step:
                        low = np.minimum(low[: step - span], low[span - step :])
                    at = (low & np.uint64(PIECE - 1)).astype(np.int64)
                    starts.append((piece + np.arange(len(at)), piece + at, grams[at]))
                window, at, gram = (np.concatenate(x) for x in zip(*starts, strict=True))
                text = np.searchsorted(bounds, window, "right") - 1
                inside = window + length <= bounds[text + 1]
                window, at, gram, text = window[inside], at[inside], gram[inside], text[inside]
                new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])][: len(at)])
                if len(new):
                    rows = pa.array(row + text[new])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(rows), batch.column("hash").take(rows), pa.array(gram[new].view(np.int64)),
                         pa.array((at - bounds[text])[new].astype(np.int32)), pa.array((window - bounds[text])[new].astype(np.int32)),
                         pa.array(np.diff(np.r_[new, len(at)]).astype(np.int32))],
                        ["id", "hash", "gram", "at", "first", "windows"])
                row += len(bounds) - 1

    return choose


def _run_writer(length: int, buckets: int):
    """Sort the suffixes of each batch of texts into one front-coded run per bucket."""
    schema = pa.schema([
        ("bucket", pa.int32()), ("lcp", pa.list_(pa.int32())), ("tail", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
        ("doc", pa.list_(pa.struct([("id", pa.int64()), ("hash", pa.int64())]))), ("first", pa.list_(pa.int32())),
        ("windows", pa.list_(pa.int32())), ("known", pa.list_(pa.bool_()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found: dict[int, dict[tuple[bytes, bytes], list]] = {}
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                doc = {"id": batch.column("id")[row].as_py(), "hash": batch.column("hash")[row].as_py()}
                suffixes = batch.column("suffixes")[row].values
                for at, first, windows, gram in zip(*(suffixes.field(k).to_pylist() for k in range(4)), strict=True):
                    entry = (text[at : first + windows - 1 + length], text[first:at])
                    found.setdefault(gram % buckets, {}).setdefault(entry, []).append((doc, first, windows))
            rows = []
            for bucket, entries in found.items():
                order = sorted(entries)
                last, lcps, tails = b"", [], []
                for suffix, _ in order:
                    lcps.append(shared_prefix(last, suffix, 0))
                    tails.append(suffix[lcps[-1] :])
                    last = suffix
                places = [entries[e] for e in order]
                rows.append({"bucket": bucket, "lcp": lcps, "tail": tails, "before": [e[1] for e in order],
                             "doc": [p[0][0] for p in places], "first": [p[0][1] for p in places],
                             "windows": [p[0][2] for p in places], "known": [len(p) > 1 for p in places]})
                # Places with equal surroundings are repeats already: only their spans travel on. They need no
                # merge, so they go to buckets of their own, drawn anew for each batch: no bucket gets all copies of a string.
                more = [p for same in places if len(same) > 1 for p in same]
                if more:
                    drawn = hash((bucket, number, more[0][0]["id"], more[0][0]["hash"])) % buckets
                    rows.append({"bucket": buckets + drawn, "doc": [p[0] for p in more], "first": [p[1] for p in more], "windows": [p[2] for p in more]})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return write


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree up to ``known``."""
    end, step = min(len(a), len(b)), 64
    while known < end:
        if a[known : min(end, known + step)] == b[known : min(end, known + step)]:
            known = min(end, known + step)
        elif step == 1:
            return known
        else:
            step //= 4 if step > 2 else 2
    return end


def merge_runs(runs: list[list[bytes]], lcps: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree: (prefix shared with the string before, run, place).

    Every loser keeps the length of the prefix it shares with the string that beat it. The string
    that shares more with the last output is the smaller one; only a tie needs a comparison, which
    starts behind the shared prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * size
    head = [runs[r][0] if r < len(runs) and runs[r] else b"" for r in range(size)]
    share = [0 if r < len(runs) and runs[r] else -1 for r in range(size)]  # -1: the run is used up
    loser = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        if share[a] != share[b]:
            return (a, b) if share[a] > share[b] else (b, a)
        if share[a] < 0:
            return a, b
        same = shared_prefix(head[a], head[b], share[a])
        if head[a][same : same + 1] <= head[b][same : same + 1]:
            share[b] = same
            return a, b
        share[a] = same
        return b, a

    winners = list(range(size))
    node = size
    while len(winners) > 1:
        node -= len(winners) // 2
        played = [play(winners[k], winners[k + 1]) for k in range(0, len(winners), 2)]
        for k, (_, lost) in enumerate(played):
            loser[node + k] = lost
        winners = [won for won, _ in played]
    best = winners[0]
    while share[best] >= 0:
        yield share[best], best, place[best]
        place[best] += 1
        if place[best] < len(runs[best]):
            head[best] = runs[best][place[best]]
            share[best] = lcps[best][place[best]]
        else:
            share[best] = -1
        node = (size + best) // 2
        while node:
            best, loser[node] = play(best, loser[node])
            node //= 2


def _run_merger(length: int):
    """Merge each bucket's runs and give the spans of repeated windows."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in sorted_groups(batches, "bucket"):
            runs, lcps, entries = [], [], []
            for row in (r for part in bucket.to_batches() for k in range(part.num_rows) for r in part.slice(k, 1).to_pylist()):
                if row["tail"] is None:
                    yield _spans(row["doc"], np.array(row["first"]), np.array(row["first"]) + np.array(row["windows"]) - 1 + length)
                    continue
                last, run = b"", []
                for lcp, tail in zip(row["lcp"], row["tail"], strict=True):
                    last = last[:lcp] + tail
                    run.append(last)
                runs.append(run)
                lcps.append(row["lcp"])
                entries.append(list(zip(row["before"], row["doc"], row["first"], row["windows"], row["known"], strict=True)))
            groups, group, held = [], [], 0
            for lcp, run, k in merge_runs(runs, lcps):
                if lcp < GRAM:
                    if len(group) > 1:
                        groups.append(group)
                        held += sum(e[4] for e in group)
                        if held > 1 << 19:
                            yield from _repeated_windows(groups, length)
                            groups, held = [], 0
                    group = []
                before, doc, first, windows, known = entries[run][k]
                group.append((before + runs[run][k], len(before), doc, first, windows, known))
            if len(group) > 1:
                groups.append(group)
            yield from _repeated_windows(groups, length)

    return merge


def _repeated_windows(groups: list[list[tuple]], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that occur at two places of a group, as spans of their bytes. Places that are known
    to be repeats count, but are not given again."""
    members = [(g, *m) for g, group in enumerate(groups) for m in group]
    if not members:
        return
    group, texts, before, docs, first, windows, known = zip(*members, strict=True)
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows, before, known = np.array(windows), np.array(before), np.array(known)
    start = np.cumsum([0, *map(len, texts)])[:-1]
    member = np.repeat(np.arange(len(members)), windows)
    step = np.arange(len(member)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = start[member] + step
    # Equal windows have their suffix at the same place, so that place and the group belong to the key.
    place = (np.array(group)[member] * length + before[member] - step).astype(np.uint64)
    key = mixed(span_hashes(prefix_sums(data), at, at + length) + mixed(place))
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    twice = (count[which] > 1) & ~known[member]
    edge = np.diff(np.r_[0, twice.view(np.int8), 0])
    new = np.r_[True, member[1:] != member[:-1]]
    begins = np.flatnonzero(twice & (new | (edge[:-1] == 1)))
    ends = np.flatnonzero(twice & (np.r_[new[1:], True] | (edge[1:] == -1)))
    if len(begins):
        of = member[begins]
        firsts = np.array(first)[of]
        yield _spans([docs[k] for k in of], firsts + step[begins], firsts + step[ends] + length)


def _spans(docs: list[dict], start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([d["id"] for d in docs], pa.int64()), pa.array([d["hash"] for d in docs], pa.int64()),
         pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "hash", "start", "end"])


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts, found, strict=True):
        data, merged = text.as_py().encode(), []
        if spans.is_valid:
            for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(merged[-1][1], span[1]))
                else:
                    merged.append(span)
        ends = [0, *(end for _, end in merged)]
        starts = [*(start for start, _ in merged), len(data)]
        rows.append({"spans": [{"start": a, "end": b} for a, b in merged],
                     "kept": b"".join(data[a:b] for a, b in zip(ends, starts, strict=True))})
    kind = pa.struct([("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])
    return pa.array(rows, kind)
