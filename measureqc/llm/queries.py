"""One function per job over a folder of tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.llm import (
    backoff_model,
    decontamination,
    exact_dedup,
    filter_audit,
    jaccard_join,
    language_id,
    line_dedup,
    phrases,
    pseudonyms,
    quality_rules,
    sentence_pieces,
    suffix_dedup,
    url_rules,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _bucket(buckets: int):
    """A stable split of the documents by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(buckets))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated runs of three or more lines, or of over 50 words."""
    return line_dedup.remove_repeated_runs(_table(spark, folder, "documents"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the newest (largest id) stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), keep="max")


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whole texts with personal data replaced. The key is the session setting
    ``spark.measureqc.pseudonym.key``; set it to a secret of your own."""
    key = spark.conf.get("spark.measureqc.pseudonym.key", "no secret: set a key").encode()
    docs = pseudonyms.pseudonymise(_table(spark, folder, "documents"), key)
    return docs.select("doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), "replaced")


#: verdict, host, path
URL_RULES = """VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(verdict, host, path)"""


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, longest fitting rule and verdict."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    net = language_id.train(language_id.training_sample(docs.where(_bucket(4) != 2)))
    found = docs.select("doc_id", (_bucket(4) == 2).alias("held_out"), language_id.identify(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    docs = decontamination.contained_items(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode("benchmark_items").alias("found")).select("doc_id", "found.*")


def tokenizer_model() -> bytes:
    return sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model = tokenizer_model()
    docs = _table(spark, folder, "documents").select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def cluster_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and component of near copies."""
    return jaccard_join.near_copies(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere. The digest is that of
    the remaining bytes; in ``text`` a character that lost some of its bytes is replaced by U+FFFD."""
    cut = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; a tenth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    scores = backoff_model.katz_scores(docs, _bucket(10) != 0)
    return scores.select("doc_id", (_bucket(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return phrases.strongest_phrases(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document. It is kept if it has 20 words or more, at most 30 % of them in
    repeated runs, and compresses like prose of its length."""
    docs = _table(spark, folder, "documents").select("doc_id", quality_rules.assess(F.col("text")).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("compressible")).alias("kept"), "ratio", "chunks_outside")


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, at each step of all 120 orders. A: under 200 words. B: less than half of
    the words are distinct. C: over 2 % capitals. D: holds markup characters. E: a copy of an earlier document."""
    rows = filter_audit.audited_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    failed = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 2 * F.col("chars"),
        "D": F.col("markup"),
        "E": F.col("copied"),
    }
    return filter_audit.audit_interactions(rows, F.col("source"), failed, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
