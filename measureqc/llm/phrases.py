"""Mine the strongest word phrases of each language by best-first branch and bound."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.staging import stage
from measureqc.llm.grouping import batches_of
from measureqc.llm.hashing import text_slices

# Rows and bytes of text that a worker holds at a time.
BATCH_ROWS = 2000
SLICE_BYTES = 1 << 20
#: Size of the filter that tells tasks which phrases grow, in bits (4 MB whatever the corpus). A full
#: filter lets more phrases be counted than needed, never fewer.
FILTER_BITS = 1 << 25
_INK = np.zeros(256, np.uint8)
_INK[[9, 32]] = 1  # between words
_INK[[*b".,;:!?\n\x0b\x0c\r"]] = 2  # between pieces
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_COUNTS = "lang string, size int, phrase string, n long"


def strongest_phrases(docs: DataFrame, limit: int = 2000, least: int = 10, lang_col: str = "lang",
                      text_col: str = "text") -> DataFrame:
    """The ``limit`` strongest phrases of two or three words of each language (null: ``und``).

    Only A-Z are lower-cased. Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at spaces and tabs; phrases lie within a piece. A candidate occurs ``least`` times or more (``a``).
    Cutting it in two gives the counts ``l`` and ``r`` of its parts and the score 1000000*a*a/(l*r), rounded down;
    the weakest cut counts, the earlier one of equals. A two-word phrase is dropped if half of its
    occurrences or more lie in one longer candidate.

    A phrase that starts with the words p scores at most 1000000*f(p)/f(first word), so two-word phrases bound
    what can grow from them. In each round a language grows those whose bound reaches its cutoff: at first the
    score of its two-word phrase number 2*``limit``, then lower ones. It is settled once ``limit`` phrases
    survive at or above the cutoff, or nothing is left to grow. A round reads the texts once and counts only the longer
    phrases that grow from, or end in, a phrase of the frontier.

    Returns (lang, rank, phrase, a, l, r, n, score); ``n`` counts all words of the language. Null and
    empty texts have no phrases; a language without candidates has no rows. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = _counted(texts, _short_phrases, least)
    words = counted.where("size = 1").select("lang", F.col("phrase").alias("word"), "n")
    pairs = stage(_scored_pairs(counted.where("size = 2"), words), "phrase-pairs")
    langs = counted.where("size = 0").select("lang", "n")
    triples = None
    seen = np.zeros(FILTER_BITS // 8, np.uint8)
    goal = 2 * limit
    cutoffs = stage(_cutoffs(pairs, langs, goal), "phrase-cutoffs")
    while True:
        frontier = pairs.join(cutoffs.where("not settled"), "lang").where("bound >= cutoff")
        grown = _filter(frontier)
        found = stage(_scored_triples(_counted(texts, _long_phrases(grown, seen), least), words, pairs), "phrase-triples")
        triples = found if triples is None else triples.unionByName(found)
        seen |= grown
        covered = triples.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase")).groupBy("lang", "phrase").agg(
            F.max("a").alias("longer"))
        kept = pairs.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
        survivors = stage(
            kept.select("lang", "phrase", "a", "l", "r", "score").unionByName(triples.select("lang", "phrase", "a", "l", "r", "score"))
            .join(cutoffs.select("lang", "cutoff"), "lang").where("score >= cutoff").drop("cutoff"),
            "phrase-survivors")
        held = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("held"))
        done = cutoffs.join(held, "lang", "left").select("lang", ((F.col("cutoff") == 0) | (F.coalesce("held", F.lit(0)) >= limit)).alias("done"))
        if not done.where("not done").take(1):
            break
        goal *= 4
        cutoffs = stage(
            cutoffs.join(done, "lang").join(_cutoffs(pairs, langs, goal).select("lang", F.col("cutoff").alias("next")), "lang")
            .select("lang", F.when(F.col("done"), F.col("cutoff")).otherwise(F.col("next")).alias("cutoff"), F.col("done").alias("settled")),
            "phrase-cutoffs")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    best = survivors.withColumn("rank", rank).where(F.col("rank") <= limit)
    return best.join(langs, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _counted(texts: DataFrame, count: Callable, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or more, summed over the counts of all slices; size 0 always stays."""
    with batches_of(texts.sparkSession, BATCH_ROWS):
        sums = texts.mapInArrow(count, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
        return stage(sums.where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Exact: products of counts pass 64 bits, so they are taken as decimals without a fraction."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def _scored_pairs(found: DataFrame, words: DataFrame) -> DataFrame:
    """Two-word phrases with both words' counts, their score, and the bound for what grows from them."""
    head, tail = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    return (
        found.select("lang", "phrase", F.col("n").alias("a"), head.alias("head"), tail.alias("tail"))
        .join(words.select("lang", F.col("word").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(words.select("lang", F.col("word").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .select("lang", "phrase", "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"),
                _score(F.col("a"), F.col("a"), F.col("l")).alias("bound"))
    )


def _scored_triples(found: DataFrame, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Three-word phrases with the counts of the weaker of their two cuts."""
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    parts = (
        found.select("lang", "phrase", F.col("n").alias("a"), first.alias("first"), last.alias("last"),
                     F.substring_index("phrase", " ", 2).alias("head"), F.substring_index("phrase", " ", -2).alias("tail"))
        .join(words.select("lang", F.col("word").alias("first"), F.col("n").alias("l1")), ["lang", "first"])
        .join(words.select("lang", F.col("word").alias("last"), F.col("n").alias("r2")), ["lang", "last"])
        .join(pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l2")), ["lang", "head"])
        .join(pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r1")), ["lang", "tail"])
        .withColumn("s1", _score(F.col("a"), F.col("l1"), F.col("r1")))
        .withColumn("s2", _score(F.col("a"), F.col("l2"), F.col("r2")))
    )
    later = F.col("s2") < F.col("s1")
    return parts.select("lang", "phrase", "head", "tail", "a", F.when(later, F.col("l2")).otherwise(F.col("l1")).alias("l"),
                        F.when(later, F.col("r2")).otherwise(F.col("r1")).alias("r"), F.least("s1", "s2").alias("score"))


def _cutoffs(pairs: DataFrame, langs: DataFrame, goal: int) -> DataFrame:
    """Each language's score of its two-word phrase number ``goal``; 0 if it has fewer."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    at = pairs.select("lang", "score").withColumn("rank", rank).where(F.col("rank") <= goal).where(F.col("rank") == goal)
    return langs.select("lang").join(at, "lang", "left").select(
        "lang", F.coalesce("score", F.lit(0)).alias("cutoff"), F.lit(False).alias("settled"))


def _filter(frontier: DataFrame) -> np.ndarray:
    """One bit for the hash of each phrase, built in the cluster in parts of 4 KB."""
    place = F.pmod(F.crc32(F.concat("lang", F.lit("\0"), "phrase")), F.lit(FILTER_BITS)) + 1
    parts = frontier.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    whole = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        whole[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """From each slice of one language's texts: the distinct words, the number of each word in text order,
    and whether the next word follows in the same piece."""
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for data, bounds in text_slices(texts, SLICE_BYTES, rows=1 << 20):
                kind = _INK[data]
                ink = np.zeros(len(data) + 2, bool)
                ink[1:-1] = kind == 0
                begins, stops = ink[1:-1] & ~ink[:-2], ink[1:-1] & ~ink[2:]
                inner = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text ends
                begins[inner] = ink[inner + 1]
                stops[inner - 1] = ink[inner]
                starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
                if not len(starts):
                    continue
                offsets = np.concatenate([[0], np.cumsum(ends - starts)])
                letters = _FOLDED[data[ink[1:-1]]]
                found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
                coded = found.dictionary_encode()
                piece = np.cumsum(kind == 2, dtype=np.int32)[starts] + np.searchsorted(bounds, starts, "right")
                yield lang, coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64), piece[1:] == piece[:-1]


def _rows(lang: str, size: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(n)), pa.array(np.full(len(n), size, np.int32)), phrase, pa.array(n.astype(np.int64))],
        names=["lang", "size", "phrase", "n"])


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and two-word phrases of each slice; size 0 counts all words."""
    for lang, words, codes, joined in _word_runs(batches):
        yield _rows(lang, 0, pa.array([""]), np.array([len(codes)]))
        yield _rows(lang, 1, words, np.bincount(codes, minlength=len(words)))
        keys, n = np.unique((codes[:-1] * len(words) + codes[1:])[joined], return_counts=True)
        yield _rows(lang, 2, pc.binary_join_element_wise(words.take(keys // len(words)), words.take(keys % len(words)), " "), n)


def _long_phrases(grown: np.ndarray, seen: np.ndarray):
    """Counts of the three-word phrases that start or end with a phrase in ``grown`` and with none in ``seen``,
    which an earlier round counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, joined in _word_runs(batches):
            keys, pair = np.unique(np.where(joined, codes[:-1] * len(words) + codes[1:], -1), return_inverse=True)
            both = pc.binary_join_element_wise(words.take(np.maximum(keys, 0) // len(words)), words.take(np.maximum(keys, 0) % len(words)), " ")
            seed = crc32(lang.encode() + b"\0")
            place = np.array([crc32(b, seed) for b in both.cast(pa.binary()).to_pylist()], np.int64) % FILTER_BITS
            new, old = (bits[place >> 3] >> (place & 7) & 1 > 0 for bits in (grown, seen))
            at = np.flatnonzero(joined[:-1] & joined[1:])
            head, tail = pair[at], pair[at + 1]
            at = at[(new[head] | new[tail]) & ~(old[head] | old[tail])]
            keys, n = np.unique(pair[at] * len(words) + codes[at + 2], return_counts=True)
            yield _rows(lang, 3, pc.binary_join_element_wise(both.take(keys // len(words)), words.take(keys % len(words)), " "), n)

    return count
