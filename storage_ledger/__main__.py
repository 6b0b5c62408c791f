"""Run one job from the command line.

    spark-submit -m storage_ledger daily_cost s3://bucket/tables s3://bucket/reports/daily_cost

or ``python -m storage_ledger`` with a local Spark. The job reads the tables
in the folder, and its result is written as Parquet to a new output folder;
an existing output folder is an error, never overwritten. Without an output
folder the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from storage_ledger.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, member in inspect.getmembers(jobs, inspect.isfunction)
        if member.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storage_ledger", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without output")
    parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet", help="output file format"
    )
    parser.add_argument("--project", help="scope project, for the single-run jobs")
    parser.add_argument("--as-of", dest="as_of", help="window end (ISO time), single-run jobs")
    parser.add_argument("--table-location", help="standing snapshot table to append to")
    parser.add_argument("--table-name", help="catalog name of that table")
    args = parser.parse_args(argv)
    if args.table_name and not args.table_location:
        parser.error("--table-name needs --table-location")
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("project", "as_of", "table_location", "table_name")
        if getattr(args, name) is not None
    }
    missing = [
        name
        for name, parameter in accepted.items()
        if name in ("project", "as_of") and parameter.default is parameter.empty and not options.get(name, "").strip()
    ]
    if missing:
        parser.error(f"{args.job} needs --{' and --'.join(missing).replace('_', '-')}")
    refused = [name for name in options if name not in accepted]
    if refused:
        parser.error(f"{args.job} takes no {', '.join(refused)}")
    spark = SparkSession.builder.appName(f"storage_ledger {args.job}").getOrCreate()
    result = job(spark, args.tables, **options)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        shown = result.persist()
        shown.show(args.rows, truncate=False)
        left = shown.count() - args.rows
        if left > 0:
            print(f"{left} more rows not printed; name an output folder to get all")


if __name__ == "__main__":
    main()
