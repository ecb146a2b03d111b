"""Command-line runner: ``spark-submit ehrspark/__main__.py JOB DATA_DIR [--namespace NS]``.

Runs one study job on an extract folder in the session ``spark-submit``
provides, stores its result as a table named after the job in the given
namespace (a new one by default) and prints the row count. ``--list`` prints
the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from ehrspark.plans import analysis_jobs, ingest_jobs, jobs, studies
from ehrspark.sources.store import TableStore


def available_jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in (jobs, analysis_jobs, ingest_jobs, studies):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if runnable and not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def run(spark: SparkSession, job: str, data_dir: str, namespace: str | None = None) -> tuple[str, int]:
    """Run ``job`` on ``data_dir``, store the result as table ``job``; returns (table, rows)."""
    fn = available_jobs()[job]
    store = TableStore(spark, namespace) if namespace else TableStore.fresh(spark, "run")
    kwargs = {"store": store} if "store" in inspect.signature(fn).parameters else {}
    result: DataFrame = fn(spark, data_dir, **kwargs)
    written = store.write(result, job) if not store.exists(job) else None
    rows = written.table_rows if written else store.rows(job)
    return f"{store.namespace}.{job}", rows


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run an ehrspark study job on an extract folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--namespace", help="catalog namespace for the result table")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(available_jobs())))
        return 0
    if args.job not in available_jobs() or not args.data_dir:
        parser.error("give a job from --list and an extract folder")
    builder = SparkSession.builder.appName(f"ehrspark-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch job needs no web page; a submitter who wants one sets it explicitly.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    table, rows = run(spark, args.job, args.data_dir, args.namespace)
    print(f"{table}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
