"""Run one job and store its result: ``python -m freshviews JOB BASE_DIR OUT [--format parquet]``.

Under ``spark-submit`` the cluster's session settings apply; jobs that keep
state (stored versions, audit rows, checkpoints) write under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import freshviews.jobs as jobs_pkg


def available_jobs() -> dict:
    """Every public job function, by name."""
    out = {}
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        mod = importlib.import_module(f"freshviews.jobs.{info.name}")
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="freshviews", description="Run a freshviews job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("out", help="where to write the job's result")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"freshviews-{args.job}").getOrCreate()
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
