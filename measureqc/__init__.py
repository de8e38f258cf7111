"""measureqc: data-quality audits and repairs for curated experimental measurements on Spark.

Every job is a pure function from a bundle of input DataFrames to result DataFrames, so that
Catalyst sees one declarative plan per job. See ``measureqc.model`` for the tables and the
run configuration and ``measureqc.queries`` for one ready-to-run entry point per job.
"""

from measureqc.model import QcConfig, Tables

__all__ = ["QcConfig", "Tables"]
