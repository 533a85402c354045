"""Command-line runner: run one job over a tables folder and show or save its result.

    python -m tessera list
    python -m tessera run team_record --tables /data/tables
    spark-submit --py-files tessera.zip tessera/cli.py run tx_kpis --tables hdfs:///tables \\
        --save hdfs:///results/tx_kpis --format parquet

Jobs are looked up by name in ``tessera.jobs.*`` and ``tessera.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = [
    "tessera.jobs.matches",
    "tessera.jobs.transactions",
    "tessera.jobs.text",
    "tessera.jobs.collections",
    "tessera.jobs.commerce",
    "tessera.jobs.staff",
    "tessera.streaming.jobs",
]


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules whose first two parameters are
    ``spark`` and ``root``."""
    import importlib

    jobs: dict[str, Callable] = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files or folders")
    run.add_argument("--save", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", help="output format for --save (parquet, csv, json)")
    run.add_argument("--rows", type=int, default=20, help="rows to show when not saving")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; `list` shows the names", file=sys.stderr)
        return 2

    from tessera.session import build_session

    spark = build_session(f"tessera-{args.job}")
    result = jobs[args.job](spark, args.tables)
    if args.save:
        from tessera.sources.sinks import check_disjoint

        check_disjoint(args.save, result)
        result.write.mode("overwrite").format(args.format).save(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
