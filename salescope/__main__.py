"""Run one job: ``python -m salescope NAME TABLES_DIR [--set KEY=VALUE] [--show N] [--out PATH]``.

The job's result is printed (first N rows) or, with ``--out``, written as
Parquet. ``--set`` gives a parameter of the job, such as ``k=10`` or
``as_of=2014-12-31``, and may be repeated. ``spark.checkpoint.dir`` must name a
folder shared by all executors; pass it with ``--conf`` on spark-submit, or
``--shared`` here.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salescope import jobs
from salescope.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def job_parameters(name: str, settings: list[str]) -> dict[str, int | float | str]:
    """``KEY=VALUE`` settings as arguments of the job, whole and decimal numbers as such."""
    known = list(inspect.signature(getattr(jobs, name)).parameters)[2:]
    parameters = {}
    for setting in settings:
        key, _, text = setting.partition("=")
        if key not in known:
            raise ValueError(f"{name} has no parameter {key!r}; it has: {', '.join(known) or 'none'}")
        for kind in (int, float, str):
            try:
                parameters[key] = kind(text)
                break
            except ValueError:
                continue
    return parameters


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salescope", description="Run a sales analytics job over a folder of tables.")
    parser.add_argument("name", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="a parameter of the job")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--shared", help="spark.checkpoint.dir, when the session has none")
    args = parser.parse_args(argv)
    parameters = job_parameters(args.name, args.set)
    builder = SparkSession.builder.appName(f"salescope-{args.name}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.shared and not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(args.shared)
    result = getattr(jobs, args.name)(spark, args.tables_dir, **parameters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
