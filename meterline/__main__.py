"""Command line: run one billing job on a cluster.

    spark-submit --py-files meterline.zip -m meterline process-files \\
        --tables /data/billing/2025-01 --out /data/billing/out/2025-01 --run-date 2025-02-01

    spark-submit ... -m meterline query billable_usage --tables ... --out ...

Jobs write their own tables under ``--out``; ``query`` writes the named
query's result there as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
from functools import cached_property

from pyspark.sql import SparkSession

from meterline.config import RunConfig
from meterline.plans import jobs, queries
from meterline.plans.billing_run import BillingRun

JOBS = {
    "process-files": jobs.process_files_run,
    "publish-contracts": jobs.publish_contracts_run,
    "publish-obligations": jobs.publish_obligations_run,
    "publish-usage-events": jobs.publish_usage_events_run,
    "apply-prepaid": jobs.apply_prepaid_run,
    "prepaid-ledger": jobs.prepaid_ledger_update_run,
    "commit-ledger": jobs.commit_ledger_update_run,
}
RECEIPT_JOBS = {"publish-contracts", "publish-obligations", "publish-usage-events", "apply-prepaid"}


def _config(args: argparse.Namespace) -> RunConfig:
    kwargs = {}
    if args.run_date:
        kwargs["run_date"] = dt.date.fromisoformat(args.run_date)
    if args.support_event_type:
        kwargs["support_event_type"] = args.support_event_type
    if args.now:
        kwargs["now"] = dt.datetime.fromisoformat(args.now)
    for option in ("surcharge_from_roster", "once_per_customer", "per_contract"):
        kwargs[option] = getattr(args, option)
    return RunConfig(**kwargs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterline", description="Monthly usage billing jobs on Spark.")
    parser.add_argument("job", choices=[*JOBS, "delete-events", "query"])
    parser.add_argument("name", nargs="?", help="query name, for the query job")
    parser.add_argument("--tables", required=True, help="folder of the run's input tables (Parquet)")
    parser.add_argument("--out", required=True, help="folder the job writes to")
    parser.add_argument("--run-date", help="run date, YYYY-MM-DD")
    parser.add_argument("--support-event-type", help="event type id of added support terms")
    parser.add_argument("--now", help="timestamp written into ledger rows, YYYY-MM-DDTHH:MM:SS")
    parser.add_argument("--receipts", help="Parquet table of platform receipts, for publish jobs")
    parser.add_argument("--start-date", help="first day of events to retract, for delete-events")
    parser.add_argument("--dry-run", action="store_true", help="list retractions without writing")
    parser.add_argument("--surcharge-from-roster", action="store_true",
                        help="charge roster customers without a support term on their placeholder")
    parser.add_argument("--once-per-customer", action="store_true",
                        help="charge and settle only a customer's first support and prepaid term")
    parser.add_argument("--per-contract", action="store_true",
                        help="rate and attribute by each row's own contract")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meterline-{args.job}").getOrCreate()
    config = _config(args)
    if args.job in JOBS:
        extra = {"receipts_path": args.receipts} if args.job in RECEIPT_JOBS else {}
        JOBS[args.job](spark, args.tables, args.out, config, **extra)
    elif args.job == "delete-events":
        start = dt.date.fromisoformat(args.start_date) if args.start_date else config.run_date
        pages = spark.read.parquet(f"{args.tables.rstrip('/')}/event_pages.parquet")
        jobs.event_deletion_run(spark, pages, args.out, start, args.dry_run)
    else:
        if not args.name or args.name.startswith("_") or not hasattr(queries, args.name):
            parser.error(f"unknown query: {args.name}")
        if config == RunConfig():
            result = getattr(queries, args.name)(spark, args.tables)
        elif isinstance(getattr(BillingRun, args.name, None), cached_property):
            result = getattr(BillingRun.shared(spark, args.tables, config), args.name)
        else:
            parser.error(f"query {args.name} runs with the default run parameters only")
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
