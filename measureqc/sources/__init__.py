"""Readers: the curation tables from Parquet or a catalog, with schema checks."""

from measureqc.sources.tables import SchemaMismatch, check_schema, load_tables

__all__ = ["SchemaMismatch", "check_schema", "load_tables"]
