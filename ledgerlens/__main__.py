"""Command line: ``python -m ledgerlens <job> <source_dir> [options]``.

Prints the first rows of the job's result, or writes all of it to ``--output``
as Parquet. For the validation jobs the exit status is 1 when any check fails,
so a scheduler can stop a pipeline on bad data.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.session import configure

VALIDATIONS = ("validate_raw", "validate_analytics")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw exports")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the report, such as start_month=2024-01-01")
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument("--limit", type=int, default=100, help="rows to print")
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or not callable(fn):
        parser.error(f"unknown job {args.job}")
    options = {}
    for option in args.set:
        name, _, value = option.partition("=")
        options[name] = int(value) if value.isdigit() else value
    spark = configure(SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate())
    result = fn(spark, args.source_dir, source_format=args.format, **options)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    else:
        result.show(args.limit, truncate=False)
        more = result.count() - args.limit
        if more > 0:
            print(f"{more} more rows; --output writes them all")
    if args.job in VALIDATIONS:
        failed = result.where(~F.col("passed")).count()
        return 1 if failed else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
