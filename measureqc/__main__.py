"""Run one job from the command line and write its result.

    python -m measureqc undefined_unit_conversions --source /data/export --output /data/out/undefined
    python -m measureqc --list

The job reads ``<source>/<table>.parquet``; the result is written to ``--output`` as Parquet
(or tab-separated text with ``--format tsv``). Jobs that keep state or write reports put it
under ``spark.checkpoint.dir``, which must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from measureqc import queries
from measureqc.session import configure


def jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "dated_report_frames"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="measureqc", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--source", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}{': ' + doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}")
    if not args.source or not args.output:
        parser.error("--source and --output are required")
    builder = SparkSession.builder.appName(f"measureqc {args.job}").config("spark.ui.enabled", "false")
    spark = configure(builder).getOrCreate()
    result = available[args.job](spark, args.source)
    writer = result.write.mode("error")
    if args.format == "tsv":
        writer.option("sep", "\t").option("header", True).option("nullValue", "").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
