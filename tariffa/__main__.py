"""Command line: run a job, or a quality gate that ends with a failure status.

    python -m tariffa run JOB DATA_DIR [--rows N]
    python -m tariffa dq-report DATA_DIR [--categories completeness,range] [--verbose]
    python -m tariffa mart-tests DATA_DIR
    python -m tariffa nightly DATA_DIR [--out FOLDER]

Exit status is 1 when a check or test fails, 2 on a usage error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from .session import configure

    return configure(SparkSession.builder.appName("tariffa").getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tariffa")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    dq = sub.add_parser("dq-report")
    dq.add_argument("data_dir")
    dq.add_argument("--categories", default="")
    dq.add_argument("--verbose", action="store_true")
    mt = sub.add_parser("mart-tests")
    mt.add_argument("data_dir")
    nightly = sub.add_parser("nightly")
    nightly.add_argument("data_dir")
    nightly.add_argument("--out", default=None)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "run":
        from .plans import jobs, loads, refresh
        from .streaming import jobs as stream_jobs

        for module in (jobs, loads, refresh, stream_jobs):
            fn = getattr(module, args.job, None)
            if callable(fn):
                fn(spark, args.data_dir).show(args.rows, truncate=False)
                return 0
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    if args.command == "dq-report":
        from .operators import quality
        from .plans.warehouse import Warehouse

        cats = [c for c in args.categories.split(",") if c] or None
        rows = quality.dq_report(Warehouse(spark, args.data_dir).tables(), cats).collect()
        return 0 if quality.print_check_report(rows, args.verbose) else 1
    if args.command == "mart-tests":
        from .plans import jobs

        rows = jobs.mart_test_suite(spark, args.data_dir).collect()
        return 0 if all(r["passed"] for r in rows) else 1
    if args.command == "nightly":
        from .plans import refresh

        counts, ok = refresh.nightly_refresh(spark, args.data_dir, args.out)
        counts.show(truncate=False)
        return 0 if ok else 1
    return 2


if __name__ == "__main__":
    sys.exit(main())
