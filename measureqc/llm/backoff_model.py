"""Score texts with a Katz backoff model whose n-grams are counted, and their sums shared, by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measureqc.functions.staging import stage
from measureqc.llm.grouping import batches_of
from measureqc.llm.hashing import shingles, word_hashes

BEGIN, END = np.uint64(1), np.uint64(2)
ADDED = 0.1  # added to each unigram count
DISCOUNTED = 5  # counts above are trusted as they are
CHUNK_TOKENS = 1 << 20
_SUMS = "level int, bucket int, chunk long, sums binary"


def good_turing(frequencies: dict[int, int]) -> dict[int, float]:
    """Katz's discount for each count up to ``DISCOUNTED`` from the number of n-grams of each count.
    Where the data give no factor between 0 and 1, the count stays whole."""
    n = lambda r: frequencies.get(r, 0)
    rest = (DISCOUNTED + 1) * n(DISCOUNTED + 1) / n(1) if n(1) else 1
    found = {}
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n(r + 1) / (r * n(r)) - rest) / (1 - rest) if n(r) and rest < 1 else 1
        found[r] = factor if 0 < factor < 1 else 1.0
    return found


def katz_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Log10 probability of each whole text under a backoff model of ``order`` (2 or more) words,
    learnt from the rows where ``training`` holds.

    Tokens are the words (A-Z as a-z) and one end per text. An n-gram seen in training has its
    discounted share of its context's count. Any other has the probability of the shorter n-gram, times the weight that makes all
    probabilities after the context sum to 1. Single tokens have ``count + 0.1`` shares, and all
    unknown words together one share of 0.1. A context without discounted counts keeps one extra
    count for unseen words.

    Texts are gathered in chunks of about ``CHUNK_TOKENS`` tokens. A chunk sends each of its distinct n-grams
    once, as sorted hashes, to the bucket that adds up the counts of all chunks. The sums come back in the
    order of the hashes, so they need no keys. Null and empty texts have only the end. Returns per row: id, n_tokens, n_known,
    train_tokens, base_score (single tokens only), score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    with batches_of(spark, 1 << 10, 1 << 24):
        chunks = stage(texts.mapInArrow(_chunks(order, CHUNK_TOKENS), "ids array<long>, train array<boolean>, sizes array<long>, words binary, places binary")
                       .withColumn("chunk", F.monotonically_increasing_id()), "texts")
    buckets = chunks.count() + 1
    with batches_of(spark, 1):
        sums = stage(_shared(chunks.mapInArrow(_counts(order, buckets), f"{_SUMS}, keys binary")), "counts")
    found = {row[0]: row[1:] for row in sums.groupBy("level").agg(*(F.sum(F.col("found")[k]) for k in range(DISCOUNTED + 3))).collect()}
    tokens, known = found[1][:2] if found else (0, 0)
    factors = {m: np.array([0, *good_turing(dict(enumerate(found[m][2:], 1))).values(), 1]) for m in found if m > 1}
    model = tokens, known, factors
    for m in range(2, order + 1):
        asked = _with_sums(chunks, sums, _context_sums(m, buckets, model), f"{_SUMS}, keys binary")
        sums = sums.unionByName(stage(_shared(asked), f"contexts-{m}"))
    return _with_sums(chunks, sums, _scores(id_col, order, model),
                      f"`{id_col}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _packed(values: np.ndarray) -> bytes:
    """Compressed 8-byte values: first the lowest byte of each, then the next. High bytes that hardly change take no room."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, dtype: type) -> np.ndarray:
    data = data.as_buffer()
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _chunks(order: int, least: int) -> Callable:
    """Gather texts of ``least`` tokens or more: their ids, numbers of tokens, distinct words, and the word at each place. Each text begins with
    ``order - 1`` marks, so that no n-gram reaches into the text before."""

    def row(held: list) -> pa.RecordBatch:
        ids, train, words = zip(*held, strict=True)
        marks = np.full(order - 1, BEGIN)
        distinct, places, counts = np.unique(
            np.concatenate([part for text in words for part in (marks, text, [END])]), return_inverse=True, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")  # small numbers for frequent words
        rank = np.empty_like(frequent)
        rank[frequent] = np.arange(len(frequent))
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(pa.int64())), "train": [train], "sizes": [[len(text) + 1 for text in words]],
            "words": [_packed(distinct[frequent])], "places": [_packed(rank[places])]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in zip(batch["id"].to_pylist(), batch["train"].to_pylist(), word_hashes(batch["text"]), strict=True):
                held.append(text)
                size += len(text[2]) + order
                if size >= least:
                    yield row(held)
                    held, size = [], 0
        if held:
            yield row(held)

    return gather


class _Chunk:
    """The n-grams of one chunk: those that end in a given token stand at that token's place."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.id = row["chunk"][0].as_py()
        self.ids, self.sizes = row["ids"][0].values, row["sizes"][0].values.to_numpy()
        self.train = np.repeat(row["train"][0].values.to_numpy(zero_copy_only=False), self.sizes)
        self.distinct, self.places = _unpacked(row["words"][0], np.uint64), _unpacked(row["places"][0], np.int64)
        self.words = self.distinct[self.places]
        self.tokens = np.flatnonzero(self.words != BEGIN)

    def ngrams(self, m: int, back: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of the n-grams of ``m`` words, and which of them ends ``back`` words before each token."""
        if m == 1:
            keys, order = np.unique(shingles(self.distinct, 1), return_inverse=True)
            return keys, order[self.places[self.tokens - back]]
        return np.unique(shingles(self.words, m)[self.tokens - back - m + 1], return_inverse=True)

    def asked(self, level: int, buckets: int, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        """One row for each bucket of hashes that has some of ``keys``, with their ``sums`` in this chunk."""
        width = np.uint64((1 << 64) // buckets + 1)
        cuts = [0, *np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * width).tolist(), len(keys)]
        parts = [(b, slice(*cut)) for b, cut in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if cut[0] < cut[1]]
        return pa.RecordBatch.from_arrays([
            pa.array([level] * len(parts), pa.int32()), pa.array([b for b, _ in parts], pa.int32()), pa.array([self.id] * len(parts)),
            pa.array([_packed(sums[:, part].ravel()) for _, part in parts], pa.binary()),
            pa.array([_packed(np.diff(keys[part], prepend=np.uint64(0))) for _, part in parts], pa.binary()),
        ], ["level", "bucket", "chunk", "sums", "keys"])

    def probabilities(self, sums: dict[int, np.ndarray], order: int, model: tuple) -> Iterator[np.ndarray]:
        """The probability of each token after 0, 1, ... up to ``order - 1`` words."""
        tokens, known, factors = model
        p = (sums[1][0][self.ngrams(1)[1]] + ADDED) / (tokens + ADDED * (known + 1))
        yield p
        for m in range(2, order + 1):
            seen, context = sums[m][0][self.ngrams(m)[1]], self.ngrams(m - 1, back=1)[1]
            total, weight = sums[-m]
            p = np.where(seen > 0, seen * _factor(factors[m], seen) / total[context], weight[context] * p)
            yield p


def _factor(factors: np.ndarray, seen: np.ndarray) -> np.ndarray:
    return factors[np.minimum(seen, DISCOUNTED + 1).astype(np.int64)]


def _counts(order: int, buckets: int) -> Callable:
    """How often each distinct n-gram of up to ``order`` words stands in the training texts of a chunk."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                chunk = _Chunk(batch.slice(k, 1))
                for m in range(1, order + 1):
                    keys, places = chunk.ngrams(m)
                    yield chunk.asked(m, buckets, keys, np.bincount(places, chunk.train, len(keys))[None])

    return count


def _context_sums(m: int, buckets: int, model: tuple) -> Callable:
    """For each context of ``m - 1`` words a chunk's part of its count, of its discounted count, and of the
    probability that shorter contexts give to the words seen after it. Last, how many words after it the chunk has
    that training has not."""

    def add(chunk: _Chunk, sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys, places = chunk.ngrams(m - 1, back=1)
        *_, lower = chunk.probabilities(sums, m - 1, model)
        seen = sums[m][0][chunk.ngrams(m)[1]]
        parts = chunk.train, chunk.train * _factor(model[2][m], seen), chunk.train * lower / np.maximum(seen, 1), seen == 0
        return chunk.asked(-m, buckets, keys, np.stack([np.bincount(places, part, len(keys)) for part in parts]))

    return add


def _scores(id_col: str, order: int, model: tuple) -> Callable:
    def score(chunk: _Chunk, sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        logs = [np.add.reduceat(np.log10(p), starts) for p in chunk.probabilities(sums, order, model)]
        known = np.add.reduceat((sums[1][0][chunk.ngrams(1)[1]] > 0).astype(np.int64), starts)
        return pa.RecordBatch.from_arrays(
            [chunk.ids, pa.array(chunk.sizes), pa.array(known), pa.array(np.full(len(starts), model[0], np.int64)), pa.array(logs[0]), pa.array(logs[-1])],
            [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def _weights(total: np.ndarray, kept: np.ndarray, covered: np.ndarray, _: np.ndarray) -> np.ndarray:
    """The count of each context, and the weight of shorter contexts for words not seen after it."""
    total = total + (total - kept < 1e-9)
    return np.stack([total, (1 - kept / total) / (1 - covered)])


def _shared(asked: DataFrame) -> DataFrame:
    """Add up the sums of equal keys over all chunks, and give each chunk the totals of its own keys, in their order.
    Contexts get their count, and their weight where the chunk needs it.
    ``found`` describes the first sum: its total, the number of keys that have any, and of those that have 1, 2, ..."""

    def add(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        sums = np.concatenate([_unpacked(s, np.float64).reshape(-1, len(k)) for s, k in zip(rows["sums"], keys, strict=True)], 1)
        places = np.unique(np.concatenate(keys), return_inverse=True)[1]
        totals = np.stack([np.bincount(places, part) for part in sums])
        having = np.bincount(np.minimum(totals[0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1:]
        found = [int(totals[0].sum()), int(having.sum()), *having[:-1].tolist()]
        parts = np.split(places, ends[:-1])
        if rows["level"][0].as_py() > 0:
            back = [totals[:, part] for part in parts]
        else:
            totals, needed = _weights(*totals), np.split(sums[-1] > 0, ends[:-1])
            back = [np.stack([totals[0, part], totals[1, part] * used]) for part, used in zip(parts, needed, strict=True)]
        return rows.drop_columns(["keys", "sums"]).append_column(
            "sums", pa.array([_packed(part.ravel()) for part in back], pa.binary())).append_column(
            "found", pa.array([found, *[None] * (len(back) - 1)], pa.list_(pa.int64())))

    return asked.groupBy("level", "bucket").applyInArrow(add, "level int, bucket int, chunk long, sums binary, found array<long>")


def _with_sums(chunks: DataFrame, sums: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Call ``work`` with each chunk and its totals by level."""

    def join(chunk: pa.Table, rows: pa.Table) -> pa.Table:
        parts = {}
        for level, data in zip(*rows.sort_by("bucket").select(["level", "sums"]).columns, strict=True):
            parts.setdefault(level.as_py(), []).append(_unpacked(data, np.float64).reshape(1 if level.as_py() > 0 else 2, -1))
        return pa.Table.from_batches([work(_Chunk(chunk), {level: np.concatenate(found, 1) for level, found in parts.items()})])

    return chunks.groupBy("chunk").cogroup(sums.drop("found").groupBy("chunk")).applyInArrow(join, schema)
