"""Command line: validate the pairs of a planned process and exit non-zero
unless every selected check passed.

    python -m tablerecon validate \\
        --plan recon_plan --process nightly_close --tables /data/ledger \\
        --output /shared/recon/out

Table names resolve to catalog tables first, then to ``<tables>/<name>.parquet``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablerecon.plans.validate import CHECKS, gate, validate_tables
from tablerecon.sources.tables import TableResolver


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablerecon")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="validate every enabled pair of a process")
    v.add_argument("--plan", required=True, help="name of the plan table")
    v.add_argument("--process", required=True, help="process_name to run")
    v.add_argument("--tables", action="append", default=[], help="folder holding <name>.parquet tables (repeatable)")
    v.add_argument("--output", default=None, help="export folder; nothing is written without it")
    v.add_argument("--report", default=None, help="folder to store the full report and the verdict in")
    v.add_argument("--checks", default=",".join(CHECKS), help="checks that must pass (comma separated)")
    v.add_argument("--tolerance", type=float, default=None, help="tolerance of pairs whose plan row names none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tablerecon").getOrCreate()
    resolver = TableResolver(spark, args.tables)
    report = validate_tables(spark, resolver, resolver.read(args.plan), args.process, args.output, default_tolerance=args.tolerance)
    verdicts = gate(report, tuple(c for c in args.checks.split(",") if c), args.process)
    if args.report:
        report.write.mode("overwrite").parquet(f"{args.report}/checks")
        verdicts.write.mode("overwrite").parquet(f"{args.report}/verdict")
    for row in report.toLocalIterator():
        print(*row, sep="\t")
    verdict = verdicts.first()
    print(f"{verdict['process_name']}: {verdict['not_passed']} of {verdict['checks']} checks not passed")
    return 0 if verdict["passed"] else 1


if __name__ == "__main__":
    sys.exit(main())
