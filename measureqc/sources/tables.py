"""Load the curation tables as DataFrames and check them against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.model import TABLE_DDL, Tables, schema_of


class SchemaMismatch(ValueError):
    """A table's columns or column types differ from its declared schema."""


def _shape(df: DataFrame) -> list[tuple[str, str]]:
    # Nullability is not checked: Parquet writers mark keys NOT NULL or not at will.
    return [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` with lower-case column names if it has exactly the declared columns and
    types of table ``name``; raise ``SchemaMismatch`` otherwise."""
    expected = [(f.name, f.dataType.simpleString()) for f in schema_of(name).fields]
    actual = _shape(df)
    if sorted(actual) != sorted(expected):
        missing = sorted(set(expected) - set(actual))
        extra = sorted(set(actual) - set(expected))
        raise SchemaMismatch(f"table {name}: missing {missing}, unexpected {extra}")
    if df.columns == [n for n, _ in expected]:
        return df
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return renamed.select(*[F.col(f.name) for f in schema_of(name).fields])


def coerce_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of table ``name`` (matched without regard to case) cast to
    the declared types; a missing column raises ``SchemaMismatch``. For sources such as
    databases whose column types differ in kind but not in meaning (NUMBER read as decimal)."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema_of(name).fields if f.name not in by_lower]
    if missing:
        raise SchemaMismatch(f"table {name}: missing {missing}")
    return df.select(*[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


# Paths whose file schema was checked in this application; later loads of the same path read
# with the declared schema and skip the footer-reading job that schema inference costs.
_CHECKED: set[tuple[str, str]] = set()


def load_tables(spark: SparkSession, source: str, validate: bool = True) -> Tables:
    """The twelve curation tables stored as ``<source>/<table>.parquet``, read lazily.

    Reading goes through the Parquet scan, so filters and column pruning of later steps reach
    the files. With ``validate`` each table is checked against its declared schema when first
    used in the application; a mismatch raises ``SchemaMismatch`` instead of silently
    producing wrong joins.
    """

    def read(name: str) -> DataFrame:
        path = table_path(source, name)
        if not validate:
            return spark.read.parquet(path)
        key = (spark.sparkContext.applicationId, path)
        if key in _CHECKED:
            return spark.read.schema(schema_of(name)).parquet(path)
        df = check_schema(name, spark.read.parquet(path))
        _CHECKED.add(key)
        return df

    return Tables(read)


def load_catalog_tables(spark: SparkSession, database: str, validate: bool = True) -> Tables:
    """The same bundle from tables registered in a Spark catalog database."""

    def read(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        return check_schema(name, df) if validate else df

    return Tables(read)


def load_jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                     partitions: dict[str, tuple[str, int, int, int]] | None = None,
                     table_names: dict[str, str] | None = None, validate: bool = True) -> Tables:
    """The bundle read from a database over JDBC.

    ``partitions`` maps a table to (column, lower bound, upper bound, number of partitions)
    so large tables, above all the records, are read by many tasks in parallel ranges of
    their id instead of by one connection. ``table_names`` maps our names to the database's
    when they differ. Columns are cast to the declared types (databases report their own
    numeric types). Filters and projections of later steps are pushed into the database
    queries by the JDBC source.
    """
    props = dict(properties or {})
    ranges = partitions or {}
    names = table_names or {}

    def read(name: str) -> DataFrame:
        source = names.get(name, name)
        if name in ranges:
            column, lower, upper, count = ranges[name]
            df = spark.read.jdbc(url, source, column=column, lowerBound=lower, upperBound=upper,
                                 numPartitions=count, properties=props)
        else:
            df = spark.read.jdbc(url, source, properties=props)
        return coerce_schema(name, df) if validate else df

    return Tables(read)


__all__ = ["coerce_schema", "load_jdbc_tables", "SchemaMismatch", "check_schema", "load_tables", "load_catalog_tables", "table_path", "TABLE_DDL"]
