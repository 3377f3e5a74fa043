"""Command line: ``python -m stridelake {ingest,process,query} ...``.

- ``ingest``: merge landed listings, detail fetches and FIT downloads (Parquet tables
  in a folder) into the bronze stores below a lakehouse root; prints the three counts.
- ``process``: rebuild the three silver tables from the bronze stores; prints rows per table.
- ``query``: run Spark SQL over the silver tables that hold data.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from stridelake.plans import ingest, lakehouse, nightly, rebuild
from stridelake.session import local_session
from stridelake.sources.storage import data_root, settings_from_environment
from stridelake.sources.tables import read_bronze


def session(master: str, root: str) -> SparkSession:
    """A session for a master; object-store roots take their endpoint from the environment."""
    settings = settings_from_environment(os.environ) if root.startswith("s3a://") else {}
    if master.startswith("local"):
        return local_session(cores=master[len("local[") : -1] or "*", **settings)
    return SparkSession.builder.master(master).appName("stridelake").config(map=settings).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stridelake")
    parser.add_argument("--root", required=True, help="lakehouse root (bronze/ and silver/ below it)")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest_cmd = commands.add_parser("ingest", help="merge landed listings and fetches into bronze")
    ingest_cmd.add_argument("--landed", required=True, help="folder of listing_runs, detail_fetches, fit_fetches")
    ingest_cmd.add_argument("--since", help="first local start day, yyyy-MM-dd")
    ingest_cmd.add_argument("--until", default=dt.date.today().isoformat(), help="last local start day, yyyy-MM-dd; today if absent")
    commands.add_parser("process", help="rebuild the silver tables")
    commands.add_parser("update", help="bring the silver tables up to date with what was ingested since")
    query_cmd = commands.add_parser("query", help="run SQL over the silver tables")
    query_cmd.add_argument("sql")
    args = parser.parse_args(argv)

    root = data_root(args.root)
    spark = session(args.master, root)
    lake = ingest.Lakehouse(spark, root)
    try:
        if args.command == "ingest":
            landed = data_root(args.landed)
            report = ingest.ingest_run(
                lake,
                read_bronze(spark, landed, "listing_runs"),
                read_bronze(spark, landed, "detail_fetches"),
                read_bronze(spark, landed, "fit_fetches"),
                since=args.since,
                until=args.until,
            )
            report.show(truncate=False)
        elif args.command == "process":
            rebuild.rebuild_from_stores(lake, f"{root}/silver").show(truncate=False)
        elif args.command == "update":
            nightly.update_silver(lake, f"{root}/silver").show(truncate=False)
        else:
            lakehouse.query(spark, f"{root}/silver", args.sql).show(truncate=False)
    except Exception as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
