"""Ontology terms from sources that keep synonyms as rows of their own table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.functions.columns import blank_to_null
from measureqc.model import Tables, schema_of
from measureqc.sources.tables import coerce_schema, table_path


class OntologyTerms(NamedTuple):
    terms: DataFrame
    quarantine: DataFrame


def fold_synonyms(terms: DataFrame, synonyms: DataFrame) -> OntologyTerms:
    """Terms in the form of ``ont_terms``, with the names of their ``synonyms`` rows (term_acc,
    synonym_name) as a sorted array, each once and NULL when there is none.

    Accessions and names are kept and compared exactly; NULL and empty names are skipped, and '' is read as NULL in
    the terms' other columns. A ``synonyms`` column of ``terms`` is ignored. Rows of an unknown term come back
    as ``quarantine`` (term_acc, synonym_name, reason 'unknown_term'), repeats included.
    """
    names = synonyms.where(F.col("synonym_name") != "").groupBy("term_acc").agg(
        F.array_sort(F.collect_set("synonym_name")).alias("synonyms"))
    folded = blank_to_null(terms.drop("synonyms").join(names, "term_acc", "left"))
    unknown = synonyms.join(terms.select("term_acc"), "term_acc", "left_anti")
    return OntologyTerms(
        folded.select(*[f.name for f in schema_of("ont_terms").fields]),
        unknown.select("term_acc", "synonym_name", F.lit("unknown_term").alias("reason")))


def load_ontology_terms(spark: SparkSession, source: str) -> OntologyTerms:
    """``fold_synonyms`` over ``<source>/ont_terms.parquet``, which may lack the synonyms, and
    ``<source>/ont_synonyms.parquet``."""
    terms = spark.read.parquet(table_path(source, "ont_terms"))
    if "synonyms" not in [c.lower() for c in terms.columns]:
        terms = terms.withColumn("synonyms", F.lit(None))
    return fold_synonyms(coerce_schema("ont_terms", terms), coerce_schema("ont_synonyms", spark.read.parquet(table_path(source, "ont_synonyms"))))


def with_synonym_rows(t: Tables) -> Tables:
    """The bundle with its terms' synonyms taken from its ``ont_synonyms`` table."""
    return t.replace(ont_terms=fold_synonyms(t.ont_terms, t.ont_synonyms).terms)
