"""Command line: run the re-settlement, or write one query's result.

    python -m resettle run --root IN --store OUT [--owner NRT --from 2021-01-01 --to 2021-06-01
                                                  --pay-date 2022-06-30 --no-reports]
    python -m resettle query NAME --root IN --out PATH

On a cluster: ``spark-submit --py-files resettle.zip resettle/__main__.py run ...``.

``query`` takes any function of ``resettle.jobs`` (every query with its default parameters) and
writes its result as Parquet. The session comes from ``SparkSession.builder.getOrCreate()``, so
cluster settings come from the submit command.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from resettle import jobs
from resettle.params import Scope, Terms
from resettle.plans import run


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="resettle", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="settle every pair, store both summaries and write the reports")
    r.add_argument("--root", required=True, help="folder with the input tables as <name>.parquet")
    r.add_argument("--store", required=True, help="folder for the stored summaries and reports")
    r.add_argument("--owner", default=Scope().owner)
    r.add_argument("--from", dest="window_from", default=str(Scope().window_from))
    r.add_argument("--to", dest="window_to", default=str(Scope().window_to))
    r.add_argument("--pay-date", default=str(Terms().pay_date))
    r.add_argument("--no-reports", action="store_true", help="store the summaries only")
    q = sub.add_parser("query", help="write one query's result (default parameters) as Parquet")
    q.add_argument("name", help="a function of resettle.jobs")
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("resettle").getOrCreate()
    if args.command == "run":
        scope = Scope(args.owner, args.window_from, args.window_to)
        terms = Terms(pay_date=dt.date.fromisoformat(args.pay_date))
        result = run.resettle(spark, args.root, args.store, scope, terms, reports=not args.no_reports)
        print(f"stored {result.totals.count()} summary rows under {args.store}")
        return 0
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_"):
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    fn(spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
