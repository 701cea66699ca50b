"""Jobs that write the run's tables: the monthly run, the publish steps, the
ledger updates and event retraction.

Every job writes whole tables with overwrite, computed deterministically from
its inputs and parameters, so a job stopped midway is simply run again and
replaces its outputs with identical ones. Requests carry stable keys; a job
that finds receipts for them sends only what is still unanswered.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterline.config import RunConfig
from meterline.operators import audit, events, ledgers, publishing
from meterline.plans.billing_run import BillingRun
from meterline.sources.exports import (
    read_terms_export,
    read_usage_export,
    terms_export_frame,
    usage_export_frame,
    write_single_csv,
)


# Independent output tables written at the same time by the monthly run.
PARALLEL_WRITES = 4
# Contracts created by this run sort after every contract already listed.
CREATED_ORD = 2**63 - 1


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet; any other failure is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _read_receipts(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Receipts at ``path``; a path that cannot be read is an error, or answered requests would be sent again."""
    return spark.read.parquet(path) if path else None


# The monthly run ---------------------------------------------------------
def process_files_run(spark: SparkSession, tables_dir: str, out_dir: str,
                      config: RunConfig | None = None) -> DataFrame:
    """Run the month: terms, pruned terms, billable usage, exports and audits.

    Input schemas are checked when the inputs are bound, before anything is
    written. The run's stages are materialised first; the outputs are then
    independent and are written concurrently. Returns the billable usage
    table as written.
    """
    run = BillingRun.shared(spark, tables_dir, config)
    out = out_dir.rstrip("/")
    pruned = run.pruned_terms
    known = run.inputs.contract_records
    if known is None:  # a first run knows no contracts yet: all ids are blank
        known = spark.createDataFrame([], "ord long, contract_id string, customer_id string, name string")
    contract_ids = publishing.attach_contract_ids(pruned, publishing.match_contracts(publishing.contract_plan(pruned), known))
    tables = {
        "rejects/usage": run.usage_rejects,
        "rejects/price_members": audit.ingest_rejects(run.inputs.price_cells),
        "run_terms": run.run_terms,
        "pruned_terms": pruned,
        "billable_usage": run.billable_usage,
        "audit/formula_errors": audit.formula_errors(run.price_rows),
        "audit/unmatched_tenants": audit.unmatched_tenants(run.price_rows, run.usage_preaggregate, run.crosswalk),
        "audit/unmatched_skus": audit.unmatched_skus(run.enriched_price_rows),
        "audit/coverage_gaps": run.coverage_gaps,
        "audit/run_reconciliation": run.run_reconciliation(),
    }
    writes = [lambda path=f"{out}/{name}", df=df: _write(df, path) for name, df in tables.items()]
    writes.append(lambda: write_single_csv(terms_export_frame(pruned, contract_ids), f"{out}/exports/terms_csv"))
    writes.append(lambda: write_single_csv(usage_export_frame(run.billable_usage), f"{out}/exports/usage_csv"))
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    return spark.read.parquet(f"{out}/billable_usage")


def export_terms_csv(spark: SparkSession, tables_dir: str, out_dir: str,
                     config: RunConfig | None = None) -> DataFrame:
    """Write the pruned terms with contract ids as one CSV file; return it read back."""
    run = BillingRun.shared(spark, tables_dir, config)
    path = f"{out_dir.rstrip('/')}/terms_csv"
    contract_ids = _contracts(run, None)[1]
    write_single_csv(terms_export_frame(run.pruned_terms, contract_ids), path)
    return read_terms_export(spark, path)


def export_usage_csv(spark: SparkSession, tables_dir: str, out_dir: str,
                     config: RunConfig | None = None) -> DataFrame:
    """Write billable usage as one six-column CSV file; return it read back."""
    run = BillingRun.shared(spark, tables_dir, config)
    path = f"{out_dir.rstrip('/')}/usage_csv"
    write_single_csv(usage_export_frame(run.billable_usage), path)
    return read_usage_export(spark, path)


# Publishing --------------------------------------------------------------
def _contracts(run: BillingRun, new_contracts: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    known = run.inputs.table("contract_records").select("ord", "contract_id", "customer_id", "name")
    if new_contracts is not None:
        known = known.unionByName(new_contracts.select("ord", "contract_id", "customer_id", "name"))
    matches = publishing.match_contracts(publishing.contract_plan(run.pruned_terms), known)
    return matches, publishing.attach_contract_ids(run.pruned_terms, matches)


def _answered(receipts: DataFrame | None, kind: str) -> DataFrame | None:
    if receipts is None:
        return None
    return (receipts.filter((F.col("kind") == kind) & publishing.succeeded(F.col("status_code")))
            .select("request_key").distinct())


def _pending(requests: DataFrame, key: str, receipts: DataFrame | None, kind: str) -> DataFrame:
    done = _answered(receipts, kind)
    if done is None:
        return requests
    return requests.join(done.withColumnRenamed("request_key", key), key, "left_anti")


def created_contracts(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Contracts the platform created, from successful create receipts."""
    ok = receipts.filter((F.col("kind") == "contract") & publishing.succeeded(F.col("status_code")))
    new_id = F.coalesce(F.get_json_object("body", "$.payload.id"), F.get_json_object("body", "$.id"))
    return (requests.join(ok.select("request_key", new_id.alias("contract_id")).where("contract_id is not null"), "request_key")
            .select(F.lit(CREATED_ORD).alias("ord"), "contract_id", "customer_id", "name").distinct())


def _recorded_contracts(spark: SparkSession, out: str) -> DataFrame | None:
    """Contracts that step 1 recorded in the same output folder, for the steps after it."""
    return _read_existing(spark, f"{out}/contracts_created", "ord long, contract_id string, customer_id string, name string")


def publish_contracts_run(spark: SparkSession, tables_dir: str, out_dir: str,
                          config: RunConfig | None = None, receipts_path: str | None = None) -> DataFrame:
    """Step 1: create requests for missing contracts, and terms with contract ids.

    With receipts, created contracts are recorded and their ids attached;
    requests already answered are left out of the pending table.
    """
    run = BillingRun.shared(spark, tables_dir, config)
    out = out_dir.rstrip("/")
    matches, _ = _contracts(run, None)
    requests = publishing.contract_outbox(matches, run.config)
    _write(requests, f"{out}/outbox/contract")
    receipts = _read_receipts(spark, receipts_path)
    _write(_pending(spark.read.parquet(f"{out}/outbox/contract"), "request_key", receipts, "contract"),
           f"{out}/outbox/contract_pending")
    if receipts is not None:
        _write(created_contracts(spark.read.parquet(f"{out}/outbox/contract"), receipts), f"{out}/contracts_created")
    _write(_contracts(run, _recorded_contracts(spark, out))[1], f"{out}/terms_contract_ids")
    return spark.read.parquet(f"{out}/outbox/contract")


def publish_obligations_run(spark: SparkSession, tables_dir: str, out_dir: str,
                            config: RunConfig | None = None, receipts_path: str | None = None) -> DataFrame:
    """Step 2: one obligation request per pruned term with a contract id.

    Steps 2 to 4 know the contracts that step 1 recorded in the same ``out_dir``.
    """
    run = BillingRun.shared(spark, tables_dir, config)
    out = out_dir.rstrip("/")
    _, contract_ids = _contracts(run, _recorded_contracts(spark, out))
    requests, rejects = publishing.obligation_requests(run.pruned_terms, contract_ids, run.config)
    _write(requests, f"{out}/outbox/obligation")
    _write(rejects, f"{out}/rejects/obligation")
    written = spark.read.parquet(f"{out}/outbox/obligation")
    receipts = _read_receipts(spark, receipts_path)
    _write(_pending(written, "request_key", receipts, "obligation"), f"{out}/outbox/obligation_pending")
    empty = spark.createDataFrame([], publishing.RECEIPT_SCHEMA)
    status = publishing.attach_delivery_status(run.pruned_terms, written,
                                               receipts if receipts is not None else empty)
    _write(status, f"{out}/delivery_status/obligation")
    return written.select("stage", "term_ord", "request_key", "contract_id", "customer_id", "name", "amount")


def publish_usage_events_run(spark: SparkSession, tables_dir: str, out_dir: str,
                             config: RunConfig | None = None, receipts_path: str | None = None) -> DataFrame:
    """Step 3: usage events with stable keys; summary and close actions from receipts."""
    run = BillingRun.shared(spark, tables_dir, config)
    out = out_dir.rstrip("/")
    _write(publishing.usage_event_outbox(run.billable_detail, run.config), f"{out}/outbox/usage_event")
    written = spark.read.parquet(f"{out}/outbox/usage_event")
    receipts = _read_receipts(spark, receipts_path)
    _write(_pending(written, "idempotency_key", receipts, "usage_event"), f"{out}/outbox/usage_event_pending")
    if receipts is not None:
        requests = written.select(F.lit("usage_event").alias("kind"),
                                  F.col("idempotency_key").alias("request_key"))
        _write(publishing.delivery_summary(requests, receipts), f"{out}/delivery_summary/usage_event")
        _, contract_ids = _contracts(run, _recorded_contracts(spark, out))
        no_settlements = spark.createDataFrame([], "request_key string, contract_id string")
        close = publishing.contracts_to_close(run.pruned_terms, contract_ids, written, no_settlements, receipts)
        _write(close.select("contract_id", F.lit("MARK_AS_PROCESSED").alias("action")),
               f"{out}/outbox/contract_close")
    return written


def apply_prepaid_run(spark: SparkSession, tables_dir: str, out_dir: str,
                      config: RunConfig | None = None, receipts_path: str | None = None) -> DataFrame:
    """Step 4: settle prepaid terms at their contract's invoice totals."""
    run = BillingRun.shared(spark, tables_dir, config)
    out = out_dir.rstrip("/")
    totals = publishing.invoice_totals(run.inputs.table("invoice_records"))
    _write(totals, f"{out}/invoice_totals")
    _, contract_ids = _contracts(run, _recorded_contracts(spark, out))
    settlements, rejects = publishing.prepaid_settlement(run.pruned_terms, contract_ids,
                                                         spark.read.parquet(f"{out}/invoice_totals"), run.config)
    _write(settlements, f"{out}/outbox/settlement")
    _write(rejects, f"{out}/rejects/settlement")
    written = spark.read.parquet(f"{out}/outbox/settlement")
    receipts = _read_receipts(spark, receipts_path)
    _write(_pending(written, "request_key", receipts, "settlement"), f"{out}/outbox/settlement_pending")
    if receipts is not None:
        ok = receipts.filter((F.col("kind") == "settlement") & publishing.succeeded(F.col("status_code")))
        closed = written.join(ok.select("request_key"), "request_key").select("contract_id").distinct()
        _write(closed.withColumn("action", F.lit("MARK_AS_PROCESSED")), f"{out}/outbox/settlement_close")
    return written.drop("request_key")


# Ledgers -----------------------------------------------------------------
# A ledger's versions are numbered in the order they were written, whatever run
# dates they post. The highest number is the current ledger.
def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    return _read_existing(spark, root, "ord long, version int, run_date date")


def _write_version(ledger: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Write the next version of a ledger; return it read back."""
    spark = ledger.sparkSession
    known = _versions(spark, root)
    last = known.agg(F.max("version")).first()[0] if known is not None else None
    path = f"{root}/version={(last or 0) + 1}/run_date={run_date.isoformat()}"
    _write(ledger, path)
    return spark.read.parquet(path)


def current_ledger(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of `prepaid_ledger` or `commit_ledger` in ``out_dir``: it holds every posting made so far."""
    versions = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version", "run_date")


def _posted(spark: SparkSession, root: str, run_date: dt.date) -> bool:
    """Whether ``root`` holds a ledger version of a run date."""
    versions = _versions(spark, root)
    return versions is not None and not versions.where(F.col("run_date") == F.lit(run_date)).isEmpty()


def post_prepaid(run: BillingRun, out_dir: str, correct: bool = False) -> DataFrame:
    """Post a run's prepaid amounts and write the ledger's next version; return it.

    The postings of a run date are written before its ledger version. A run
    stopped in between posts again in place of the first attempt; once the
    version exists, its postings stay, unless they are to be corrected. Each
    version is the original ledger plus the postings of all run dates, so runs
    may be posted and corrected in any order.
    """
    ledger, out, date = run.inputs.table("prepaid_ledger"), out_dir.rstrip("/"), run.config.run_date
    spark = ledger.sparkSession
    if correct or not _posted(spark, f"{out}/prepaid_ledger", date):
        _write(ledgers.prepaid_postings(ledger, run.prepaid_by_tenant, run.config).drop("run_date"), f"{out}/prepaid_postings/run_date={date.isoformat()}")
    postings = spark.read.schema(ledgers.PREPAID_POSTINGS).parquet(f"{out}/prepaid_postings")
    return _write_version(ledgers.apply_prepaid_postings(ledger, postings, run.config), f"{out}/prepaid_ledger", date)


def prepaid_ledger_update_run(spark: SparkSession, tables_dir: str, out_dir: str,
                              config: RunConfig | None = None) -> DataFrame:
    """Post the run's prepaid amounts to the prepaid ledger, once per run date."""
    return post_prepaid(BillingRun.shared(spark, tables_dir, config), out_dir).select("ord", "tenant_id", "consumed", "updated")


def prepaid_ledger_correction_run(spark: SparkSession, tables_dir: str, out_dir: str,
                                  config: RunConfig | None = None) -> DataFrame:
    """Replace what the run date posted to the prepaid ledger by what all usage now gives.

    Returns one row per ledger row: ord, tenant_id, posted (before), corrected,
    consumed and changed. Where another tenant now owns an amount, the first
    tenant's posting is taken back.
    """
    run, out = BillingRun.shared(spark, tables_dir, config), out_dir.rstrip("/")
    day = f"run_date={run.config.run_date_text}"
    before = _read_existing(spark, f"{out}/prepaid_postings/{day}", ledgers.PREPAID_POSTINGS)
    before = spark.createDataFrame([], ledgers.PREPAID_POSTINGS) if before is None else before
    _write(before.select("tenant_id", "amount"), f"{out}/corrected_postings/{day}")  # kept, as the postings are overwritten
    ledger = post_prepaid(run, out, correct=True)
    amounts = (spark.read.parquet(f"{out}/corrected_postings/{day}"), spark.read.parquet(f"{out}/prepaid_postings/{day}"))
    return ledgers.posting_changes(ledger, *amounts)


def commit_ledger_update_run(spark: SparkSession, tables_dir: str, out_dir: str,
                             config: RunConfig | None = None) -> DataFrame:
    """Write the run's commit consumption into the run month of the commit ledger.

    Each version is the original ledger with the months of all runs so far, in
    whatever order they ran. Fails, writing nothing, when no ledger row has the
    run month's column.
    """
    return post_commit(BillingRun.shared(spark, tables_dir, config), out_dir).select("ord", "contract_name", "tenant_id", "months", "updated")


def post_commit(run: BillingRun, out_dir: str) -> DataFrame:
    """Post a run's commit consumption and write the ledger's next version; return it."""
    ledger, out, date = run.inputs.table("commit_ledger"), out_dir.rstrip("/"), run.config.run_date
    spark = ledger.sparkSession
    if ledger.filter(ledgers.month_index(F.col("months"), ledgers.month_label(run.config)) > 0).isEmpty():
        raise ValueError(f"commit ledger has no column for the month of {run.config.run_date_text}")
    _write(ledgers.commit_postings(run.commit_consumption, run.config).drop("run_date"), f"{out}/commit_postings/run_date={date.isoformat()}")
    postings = spark.read.schema(ledgers.COMMIT_POSTINGS).parquet(f"{out}/commit_postings")
    return _write_version(ledgers.apply_commit_postings(ledger, postings, run.config), f"{out}/commit_ledger", date)


# Stored events -----------------------------------------------------------
def event_deletion_run(spark: SparkSession, pages: DataFrame, out_dir: str, start_date: dt.date,
                       dry_run: bool = False, receipts_path: str | None = None) -> DataFrame:
    """Retract stored events from ``start_date`` on, by idempotency key.

    Writes the retraction requests, those of them still unanswered, and the
    keyless rejects; unless a dry run, also the remaining events as a new
    version of the stored listing. Keys whose receipts report success are kept
    as tombstones in ``out_dir``: a later start never asks for them again, also
    when it is given no receipts or a listing from before the deletion.
    """
    out = out_dir.rstrip("/")
    listed = events.flatten_event_pages(pages)
    retractions, rejects, remaining = events.retract_events(listed, start_date)
    _write(retractions, f"{out}/outbox/retraction")
    _write(rejects, f"{out}/rejects/retraction")
    requests = spark.read.parquet(f"{out}/outbox/retraction")
    answered = _answered(_read_receipts(spark, receipts_path), "retraction")
    if answered is not None:
        keys = answered.select(F.col("request_key").alias("idempotency_key"))
        requests.select("idempotency_key").join(keys, "idempotency_key").write.mode("append").parquet(f"{out}/tombstones")
    gone = _read_existing(spark, f"{out}/tombstones", "idempotency_key string")
    _write(requests if gone is None else requests.join(gone, "idempotency_key", "left_anti"), f"{out}/outbox/retraction_pending")
    if not dry_run:
        _write(remaining, f"{out}/stored_events/after={start_date.isoformat()}")
    return spark.read.parquet(f"{out}/outbox/retraction")
