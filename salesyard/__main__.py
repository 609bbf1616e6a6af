"""Command line: run one warehouse job and store or show its result.

    python -m salesyard sales_by_year /data/bronze --show 20
    spark-submit --py-files salesyard.zip salesyard/__main__.py product_report /data/bronze --output /data/rp

The job names are the functions of :mod:`salesyard.plans.jobs`.  With
``--output`` the result is written as Parquet (replacing what is there);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesyard.plans import jobs


def job_names() -> list[str]:
    """Every runnable job: public functions of ``jobs`` taking ``(spark, base_dir)``."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parses the arguments, runs the job and writes or shows its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="salesyard", description="Run one sales-warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding the bronze Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"salesyard-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
