"""Command line: run one job over a folder of stored tables.

    python -m ledgerloom list
    python -m ledgerloom run monthly_sales_trends /data/tables --out /data/reports/monthly --format parquet

Without ``--out`` the result is shown.  The Spark session comes from the
environment (spark-submit or local), so cluster settings stay outside.
"""

from __future__ import annotations

import argparse
import sys

from ledgerloom.plans import jobs, loads


def available() -> dict:
    found = {}
    for module in (jobs, loads):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of stored tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    catalog = available()
    if args.command == "list":
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerloom-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
