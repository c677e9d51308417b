"""Command line: run one job over a table folder and write its result as Parquet.

    spark-submit medintake/__main__.py list
    spark-submit medintake/__main__.py run flatten_claim_report --tables /data/tables --out /data/out/flat

``--master`` sets the Spark master (default: whatever ``spark-submit`` or the
environment provides); ``--partitions`` sets ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from medintake.plans import collection, documents, feeds, matrix, orders, pages, prior_auth, reports, staging, text

PLAN_MODULES = [orders, reports, documents, collection, text, matrix, feeds, staging, prior_auth, pages]


def jobs() -> dict[str, object]:
    """Public plan functions whose first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="medintake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--master", default=None)
    run.add_argument("--partitions", type=int, default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    from medintake.session import build_session

    spark = build_session(app_name=f"medintake-{args.job}", master=args.master, shuffle_partitions=args.partitions)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
