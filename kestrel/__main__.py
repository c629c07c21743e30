"""Command line: list the named jobs, or run one and save its result.

    python -m kestrel list
    python -m kestrel run daily_revenue --tables /data/shop --out /data/reports/daily
    python -m kestrel run word_count --tables /data/shop --out /tmp/wc --format csv --param min_count=5

Parameters are passed as ``name=value``; values are read as JSON when they
parse (numbers, booleans, lists) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from kestrel.plans.catalog import JOBS
from kestrel.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--master", default=None)
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).format(args.format).option("header", True).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
