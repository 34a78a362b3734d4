"""Run one analysis from the command line.

    python -m reviewlens quality_audit /data/catalogue --show 20
    python -m reviewlens reviewer_profile /data/catalogue --output /data/out/profiles
    python -m reviewlens title_synonyms /data/catalogue --set words=garden,guitar,history
    python -m reviewlens load_review_export /data/exports/reviews.csv

The session comes from ``SparkSession.builder.getOrCreate()``, so the cluster's
Spark defaults (or ``PYSPARK_SUBMIT_ARGS``) apply; without a master a local
session is started. Jobs
that save reports or tables write them under the session's output folder
(see :mod:`reviewlens.session`); ``--output`` also writes the result as parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs


def available_jobs() -> dict:
    """Public entry points of :mod:`reviewlens.jobs` by name: ``(spark, root)``, or ``(spark, export)`` for CSV."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "root"], ["spark", "export"]):
            out[name] = fn
    return out


def job_parameters(job, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of ``job``, by its annotations; commas separate the items of a list."""
    known = {p.name: str(p.annotation) for p in list(inspect.signature(job).parameters.values())[2:]}
    out = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes {sorted(known)}")
        kind = known[name]
        out[name] = (value.split(",") if kind.startswith("list") else int(value) if kind.startswith("int")
                     else float(value) if kind.startswith("float") else value.lower() == "true" if kind == "bool" else value)
    return out


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="reviewlens", description="Run one reviewlens analysis.")
    parser.add_argument("job", choices=sorted(found), help="analysis to run")
    parser.add_argument("root", help="folder holding <table>.parquet inputs, or the CSV export to load")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result as parquet to this path")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the analysis")
    args = parser.parse_args(argv)
    try:
        parameters = job_parameters(found[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))

    builder = SparkSession.builder.appName(f"reviewlens-{args.job}")
    spark = builder.getOrCreate()
    result = found[args.job](spark, args.root, **parameters)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
