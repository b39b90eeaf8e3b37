"""Command-line entry points: fetch raw files, clean a range of months, load the warehouse.

    python -m metermill extract  --raw-root R --first 2024-01 --last 2024-12 --url-template U
    python -m metermill backfill --raw-root R --zones Z.csv --clean-root C --quarantine-root Q \\
                                 --first 2024-01 --last 2024-12 [--resume-token T] [--periods-per-job N]
    python -m metermill load     --clean-root C --first 2024-01 --last 2024-12 --url JDBC --table T \\
                                 [--user U --password-env VAR --driver CLASS] [--resume]

Each command prints a JSON report. Cluster settings come from the Spark
configuration of the environment; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _extract(spark: SparkSession, a: argparse.Namespace) -> dict:
    from .sources import ingest_files, list_landing, pending_files, period_manifest

    manifest = period_manifest(spark, a.first, a.last, a.raw_root, a.url_template, a.name)
    status = ingest_files(pending_files(manifest, list_landing(spark, a.raw_root)), timeout=a.timeout)
    return {"files": [r.asDict() for r in status.collect()]}


def _backfill(spark: SparkSession, a: argparse.Namespace) -> dict:
    from .plans.cleaning import backfill_periods
    from .sources import month_range, scan_csv_dimension, scan_periods

    scan = scan_periods(spark, a.raw_root, a.first, a.last, a.name)
    zones = scan_csv_dimension(spark, a.zones)
    report = backfill_periods(
        scan.trips,
        zones,
        a.clean_root,
        a.quarantine_root,
        periods=month_range(a.first, a.last),
        present=scan.found,
        resume_token=a.resume_token,
        periods_per_job=a.periods_per_job,
    )
    return {
        "run_id": report.run_id,
        "published": report.published,
        "skipped": report.skipped,
        "missing": sorted(set(report.missing) | set(scan.missing)),
        "counts": report.counts,
    }


def _load(spark: SparkSession, a: argparse.Namespace) -> dict:
    from .plans.warehouse import load_warehouse
    from .sources import month_range

    props = {}
    if a.user:
        props["user"] = a.user
    if a.password_env:
        props["password"] = os.environ[a.password_env]
    if a.driver:
        props["driver"] = a.driver
    report = load_warehouse(
        spark, a.clean_root, month_range(a.first, a.last), a.url, a.table, props, skip_loaded=a.resume
    )
    return {"loaded": report.loaded, "already_loaded": report.already_loaded, "without_data": report.without_data}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="metermill", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def months(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--first", required=True, help="first month, yyyy-MM")
        sp.add_argument("--last", required=True, help="last month, yyyy-MM")

    e = sub.add_parser("extract", help="fetch missing monthly raw files into the landing area")
    e.add_argument("--raw-root", required=True)
    e.add_argument("--url-template", required=True, help="may use {yyyy}, {MM} and {period}")
    e.add_argument("--name", default="trips", help="file name prefix: <name>_yyyy-MM.parquet")
    e.add_argument("--timeout", type=float, default=300.0)
    months(e)

    b = sub.add_parser("backfill", help="clean a range of months and publish clean and quarantine data")
    b.add_argument("--raw-root", required=True)
    b.add_argument("--zones", required=True, help="zone lookup CSV with a header")
    b.add_argument("--clean-root", required=True)
    b.add_argument("--quarantine-root", required=True)
    b.add_argument("--name", default="trips")
    b.add_argument("--resume-token")
    b.add_argument("--periods-per-job", type=int)
    months(b)

    ld = sub.add_parser("load", help="append published clean months to a warehouse table")
    ld.add_argument("--clean-root", required=True)
    ld.add_argument("--url", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--user")
    ld.add_argument("--password-env", help="name of the environment variable holding the password")
    ld.add_argument("--driver", help="JDBC driver class")
    ld.add_argument("--resume", action="store_true", help="skip months already in the load log")
    months(ld)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"metermill-{args.command}").getOrCreate()
    run = {"extract": _extract, "backfill": _backfill, "load": _load}[args.command]
    report = run(session, args)
    print(json.dumps(report, default=str, sort_keys=True))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
