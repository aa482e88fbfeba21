"""Command line: ``spark-submit -m ledgerflow ...`` or ``python -m ledgerflow ...``.

    refresh  LANDING OUTPUT BACKUPS (--store FOLDER | --jdbc-url URL [--jdbc-user U])
             run the daily refresh and publish to the serving tables
    restore  OUTPUT BACKUPS
             bring the layer tables back from the newest sound snapshot
    run      NAME LANDING TARGET
             run one analysis over the landing tables and write it as Parquet
    list     print the analyses ``run`` knows
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import (catalog, categories, classification, cleaning, exports, forecast, history, layers,
                              profiles, quarantine, reports, serving, snapshots)

MODULES = (reports, exports, history, catalog, classification, categories, profiles, cleaning, quarantine, serving,
           snapshots, forecast, layers)
NOT_ANALYSES = {"bronze", "silver", "gold", "gold_folder", "gold_totals_by_export", "sql_of",
                "categorised_silver", "export_dates", "forecast", "merge_serving_totals_rows"}


def analyses() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "run_"))
                    and name not in NOT_ANALYSES and params == ["spark", "root"]):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("landing")
    r.add_argument("output")
    r.add_argument("backups")
    r.add_argument("--store")
    r.add_argument("--jdbc-url")
    r.add_argument("--jdbc-user")
    r.add_argument("--snapshot-id")
    r.add_argument("--csv", metavar="FOLDER", help="read the delivered CSV files there instead of the line tables")
    back = sub.add_parser("restore")
    back.add_argument("output")
    back.add_argument("backups")
    one = sub.add_parser("run")
    one.add_argument("name")
    one.add_argument("landing")
    one.add_argument("target")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(analyses())))
        return 0
    spark = SparkSession.builder.appName(f"ledgerflow {args.command}").getOrCreate()
    if args.command == "run":
        fn = analyses().get(args.name)
        if fn is None:
            parser.error(f"unknown analysis {args.name!r}; see 'ledgerflow list'")
        fn(spark, args.landing).write.mode("errorifexists").parquet(args.target)
        return 0
    if args.command == "restore":
        snapshots.restore_tables(spark, args.output, args.backups).show(truncate=False)
        return 0
    from ledgerflow.plans.refresh import daily_refresh
    from ledgerflow.sources.serving import FolderStore, JdbcStore
    if bool(args.store) == bool(args.jdbc_url):
        parser.error("give exactly one of --store and --jdbc-url")
    if args.store:
        store = FolderStore(spark, args.store)
    else:
        props = {"user": args.jdbc_user or "", "password": os.environ.get("LEDGERFLOW_JDBC_PASSWORD", "")}
        store = JdbcStore(spark, args.jdbc_url, props)
    daily_refresh(spark, args.landing, args.output, args.backups, store, args.snapshot_id,
                  csv_landing=args.csv)
    return 0


if __name__ == "__main__":
    sys.exit(main())
