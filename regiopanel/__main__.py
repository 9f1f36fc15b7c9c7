"""Run one job from the command line and write its result.

    spark-submit --py-files regiopanel.zip regiopanel/__main__.py panel s3a://bucket/study/ s3a://bucket/out/panel

or locally ``python -m regiopanel panel /data/study /data/out/panel``. The job
reads the parquet sources in ``source_dir`` and its result is written as
parquet to ``output`` (which must not exist yet), or CSV with ``--format csv``.
``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from regiopanel.plans import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of ``regiopanel.plans.jobs`` taking (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regiopanel", description="Run a regiopanel job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. panel")
    parser.add_argument("source_dir", nargs="?", help="folder holding the <table>.parquet sources")
    parser.add_argument("output", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.source_dir and args.output):
        parser.error("job, source_dir and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"regiopanel-{args.job}").getOrCreate()
    result = found[args.job](session, args.source_dir)
    if args.format == "csv":
        from regiopanel.sources.csv import write_csv

        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
