"""Turn raw documents into token ids for training, in stages that each write a Parquet table.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and ``<folder>/benchmark.parquet``.
Every stage takes the session, the documents kept so far and the folder, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from measureqc.functions.staging import stage
from measureqc.llm import decontamination, exact_dedup, jaccard_join, language_id, sentence_pieces
from measureqc.llm.queries import tokenizer_model


def _beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` folded into one column ``doc``, so that no name in it clashes with the new ``columns``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[c.alias(name) for name, c in columns.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the identified language into ``lang`` and drop documents in none: null or empty texts and
    those without a letter."""
    net = language_id.train(language_id.training_sample(docs))
    # As an array of one or none the language is identified once, not again for a filter.
    known = F.filter(F.array(language_id.identify(F.col("text"), net)["lang"]), lambda lang: lang != "und")
    found = _beside(docs, found=F.explode(known))
    return found.select(F.col("doc").withField("lang", F.col("found")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text (A-Z compared as a-z): the one with the smallest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).distinct()
    keyed = _beside(docs, id=F.col("doc_id"), text=F.sha2(exact_dedup.normalised(F.col("text")), 256))
    same_row = Window.partitionBy("id", "text").orderBy("text")
    return (
        keyed.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text") == F.col("kept_text")), "left_semi")
        .withColumn("copy", F.row_number().over(same_row)).where("copy = 1").select("doc.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies; rows without an id come last.

    Rows are compared by a number of their own, since several texts may stand under one id or none."""
    rows = stage(_beside(docs, row=F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard_join.near_copies(rows.select("row", "doc.text"), id_col="row").select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.contained_items(_beside(docs, text=F.col("text")), spark.read.parquet(f"{folder}/benchmark.parquet"), out="found")
    return found.where(F.size("found") == 0).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text again."""
    pieces = sentence_pieces.encode_and_compare(F.col("text"), tokenizer_model())
    found = docs.select("doc_id", "lang", "source", pieces.alias("pieces"))
    return found.select("doc_id", "lang", "source", "pieces.ids", F.size("pieces.ids").alias("n_tokens"), "pieces.decodes_to_text")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-copy deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the table of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
