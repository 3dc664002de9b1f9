"""Run one batch job over a folder of tables and write its result.

    python -m nightjar <job> <tables_dir> <output> [--format parquet|csv|json]
    python -m nightjar --list

``tables_dir`` holds one ``<table>.parquet`` folder per table; ``output`` is
replaced.  Set ``spark.checkpoint.dir`` (shared storage on a cluster) for jobs
that write intermediate tables.  With ``--s3a`` the session gets S3A settings
from the AWS_* environment variables.
"""

import argparse
import inspect
import os
import sys

from nightjar.plans import lines_jobs, observation_jobs, usage_jobs

MODULES = (observation_jobs, usage_jobs, lines_jobs)


def jobs() -> dict:
    """Batch jobs by name: public functions of (spark, tables_dir) in the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="nightjar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--s3a", action="store_true", help="configure S3A from the environment")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in available:
        parser.error("give a job from --list, a tables folder and an output path")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"nightjar-{args.job}")
    if args.s3a:
        from nightjar.sources.object_store import configure_s3a

        builder = configure_s3a(builder, os.environ)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
