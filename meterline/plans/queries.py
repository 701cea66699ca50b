"""Every billing job by name, as a function of (spark, tables_dir) -> DataFrame.

``tables_dir`` is a folder of the run's input tables as Parquet
(``usage_readings.parquet``, ``price_cells.parquet``, ...). The run
parameters are those of :class:`meterline.config.RunConfig`; pass another
config to :class:`meterline.plans.billing_run.BillingRun` for other runs.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.operators import (
    audit,
    contract_links,
    events,
    identity,
    ledgers,
    price_book,
    publishing,
    rating,
    reports,
    rosters,
    terms,
    usage,
    usage_stats,
)
from meterline.plans import jobs
from meterline.plans.billing_run import BillingRun
from meterline.plans.storage import scratch_path
from meterline.sources.tables import read_table

# Landings after this moment (UTC) arrived after the run's cutoff.
LATE_CUTOFF = "2025-02-03T00:00:00Z"
PREVIEW_ROWS = 20
# Largest distance of a price from list price and discount that counts as rounding.
PRICE_ALLOWANCE = 0.005


def _run(spark: SparkSession, tables_dir: str, config: RunConfig | None = None) -> BillingRun:
    return BillingRun.shared(spark, tables_dir, config)


def _written(spark: SparkSession, purpose: str, **tables: DataFrame) -> DataFrame:
    """Write tables side by side in a new folder; return the first one read back."""
    path = scratch_path(spark, purpose)
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/{next(iter(tables))}")


# Price book -------------------------------------------------------------
def tag_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant and contract name of each price-book member, from its file name."""
    return _run(spark, tables_dir).price_tags


def conform_price_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows of accepted members mapped to the eight required fields."""
    return _run(spark, tables_dir).price_rows


def attach_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with the customer owning its tenant."""
    r = _run(spark, tables_dir)
    return price_book.attach_customer(r.price_rows, r.crosswalk).select("ord", "tenant_id", "customer_id")


def attach_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with the event type named like its SKU, ignoring case."""
    r = _run(spark, tables_dir)
    return price_book.attach_event_type(r.price_rows, r.inputs.event_types).select(
        "ord", "sku_name", "event_to_track")


def attach_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with the accounting item named exactly like its SKU."""
    r = _run(spark, tables_dir)
    return price_book.attach_item(r.price_rows, r.inputs.integration_items).select(
        "ord", "sku_name", "integration_item_id")


def format_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing terms of the run period, one per price row."""
    return _run(spark, tables_dir).formatted_terms


def formula_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with spreadsheet formula errors in rates."""
    return audit.formula_errors(_run(spark, tables_dir).price_rows)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives and members that were not loaded, with the reason; written as the reject table."""
    return _written(spark, "ingest-rejects", rejects=audit.ingest_rejects(read_table(spark, tables_dir, "price_cells")))


def unmatched_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-book SKUs missing from the event-type or the item catalog."""
    r = _run(spark, tables_dir)
    enriched = price_book.attach_item(price_book.attach_event_type(r.price_rows, r.inputs.event_types),
                                      r.inputs.integration_items)
    return audit.unmatched_skus(enriched)


def price_book_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, the last accepted price-book member."""
    return audit.price_book_manifest(_run(spark, tables_dir).price_rows)


# Customers --------------------------------------------------------------
def tenant_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claimed tenant with the customer of its last claim."""
    return _run(spark, tables_dir).crosswalk


def primary_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the tenant that entered the crosswalk last."""
    return _run(spark, tables_dir).primary_tenant


def tenant_claim_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants claimed by more than one customer."""
    return identity.tenant_claim_conflicts(read_table(spark, tables_dir, "customer_records"))


# Usage ------------------------------------------------------------------
def choose_contract_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage file, the column that holds its contract reference."""
    return _run(spark, tables_dir).contract_columns


def clean_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows normalised to tenant, SKU and contract keys and a numeric meter; rows without a tenant are written apart."""
    r = _run(spark, tables_dir)
    _written(spark, "usage-rejects", rejects=r.usage_rejects)
    return r.clean_usage


def usage_preaggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage summed once by tenant, tenant name, SKU key and contract key."""
    return _run(spark, tables_dir).usage_preaggregate


def resolve_usage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean usage rows of claimed tenants with their customer."""
    r = _run(spark, tables_dir)
    return usage.resolve_usage_customers(r.clean_usage, r.crosswalk)


def usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's meter per SKU key, contract key and tenant name."""
    return _run(spark, tables_dir).usage_rollup


def invoice_split_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice split key of each tenant's usage names."""
    return _run(spark, tables_dir).invoice_split_keys


def unmatched_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenants of the price book and of usage that no customer claims."""
    r = _run(spark, tables_dir)
    usage_tenants = r.usage_preaggregate.select("tenant_id")
    return audit.unmatched_tenants(r.price_rows, usage_tenants, r.crosswalk)


def repeated_usage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows delivered more than once."""
    return usage.repeated_usage_rows(read_table(spark, tables_dir, "usage_readings"))


def late_usage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage landings after the cutoff, with what they add."""
    return usage.late_usage_files(read_table(spark, tables_dir, "usage_readings"), LATE_CUTOFF)


def sku_tenant_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tenants per SKU key."""
    return usage_stats.sku_tenant_reach(usage.keyed_usage_rows(read_table(spark, tables_dir, "usage_readings")))


def meter_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate meter percentiles per SKU key."""
    return usage_stats.meter_quantiles(usage.keyed_usage_rows(read_table(spark, tables_dir, "usage_readings")))


def linked_contract_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract references grouped by multi-contract keys."""
    r = _run(spark, tables_dir)
    usage_keys = r.usage_preaggregate.select(F.col("contract_key").alias("key"))
    book_keys = r.price_tags.select(F.upper("contract_name").alias("key"))
    return contract_links.linked_contract_groups(usage_keys.unionByName(book_keys))


# Rosters ----------------------------------------------------------------
def clean_support_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support roster: tenant, fraction and ambiguity flag."""
    return rosters.clean_support_roster(read_table(spark, tables_dir, "support_roster"))


def clean_prepaid_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prepaid tenants in first-seen order."""
    return rosters.clean_prepaid_roster(read_table(spark, tables_dir, "prepaid_roster"))


# Terms ------------------------------------------------------------------
def terms_with_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-book terms whose tenant, SKU and contract occur in usage."""
    return _run(spark, tables_dir).terms_with_usage


def add_support_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enterprise Support placeholder terms added for roster tenants."""
    return _run(spark, tables_dir).support_terms


def add_prepaid_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepaid terms added for prepaid tenants."""
    return _run(spark, tables_dir).prepaid_terms


def classify_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of each run term."""
    return _run(spark, tables_dir).classified_terms.select("stage", "term_ord", "kind")


def split_prepaid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run term is prepaid by the case-insensitive test."""
    return terms.split_prepaid(_run(spark, tables_dir).run_terms)


def coerce_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run terms prepared for delivery."""
    return terms.coerce_terms(_run(spark, tables_dir).run_terms)


def prune_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run terms that are special or used by billable usage."""
    return _run(spark, tables_dir).pruned_terms


def run_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n pruned terms and the count of all of them."""
    pruned = _run(spark, tables_dir).pruned_terms.select("stage", "term_ord", "customer_id", "name", "amount_1")
    return audit.preview(pruned, ["stage", "term_ord"], n)


# Rating -----------------------------------------------------------------
def metered_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage groups billed by a metered term."""
    return _run(spark, tables_dir).metered_usage


def rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered rows priced at the customer's first rate."""
    return _run(spark, tables_dir).rated_usage


def contract_split_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split key of each customer contract."""
    return _run(spark, tables_dir).contract_split_keys


def support_surcharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support surcharge per support term."""
    return _run(spark, tables_dir).support_surcharge.drop("contract_key")


def prepaid_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepaid drawdown per prepaid term."""
    return _run(spark, tables_dir).prepaid_drawdown.drop("contract_key")


def billable_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All billable usage of the run."""
    return _run(spark, tables_dir).billable_usage


def customer_charge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: metered charges, support surcharge and prepaid drawdown."""
    return _run(spark, tables_dir).customer_charge_totals


def invoice_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice of the run per customer and split key: lines, charges, credits, total."""
    r = _run(spark, tables_dir)
    return rating.invoice_preview(r.billable_detail, r.first_rates)


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms without usage and usage without a metered term."""
    return _run(spark, tables_dir).coverage_gaps


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the run."""
    return _run(spark, tables_dir).run_reconciliation()


# Contracts, requests and settlements -----------------------------------
def contract_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One planned contract per customer."""
    return publishing.contract_plan(_run(spark, tables_dir).pruned_terms)


def match_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing platform contracts for each planned one."""
    return _run(spark, tables_dir).contract_matches


def attach_contract_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pruned term with its customer's contract id."""
    return _run(spark, tables_dir).contract_ids


def contract_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create requests for contracts that do not exist yet, as written."""
    r = _run(spark, tables_dir)
    return _written(spark, "contract-outbox", requests=publishing.contract_outbox(r.contract_matches, r.config))


def obligation_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One obligation request per pruned term with a contract id, as written; the other terms are written as rejects."""
    r = _run(spark, tables_dir)
    requests, rejects = publishing.obligation_requests(r.pruned_terms, r.contract_ids, r.config)
    return _written(spark, "obligation-outbox", requests=requests, rejects=rejects)


def usage_event_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-prepaid billable usage as keyed usage events, as written."""
    r = _run(spark, tables_dir)
    return _written(spark, "usage-event-outbox", requests=publishing.usage_event_outbox(r.billable_detail, r.config))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total of invoices per customer contract."""
    return publishing.invoice_totals(read_table(spark, tables_dir, "invoice_records"))


def _settlements(r: BillingRun) -> tuple[DataFrame, DataFrame]:
    totals = publishing.invoice_totals(r.inputs.table("invoice_records"))
    return publishing.prepaid_settlement(r.pruned_terms, r.contract_ids, totals, r.config)


def prepaid_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One settlement event per prepaid term, as written; terms that cannot be settled are written as rejects."""
    events_, rejects = _settlements(_run(spark, tables_dir))
    return _written(spark, "prepaid-settlement", events=events_, rejects=rejects).drop("request_key")


def settlement_vs_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed prepaid drawdown against the settlement amount sent, per term."""
    r = _run(spark, tables_dir)
    draw = r.prepaid_drawdown.select("stage", "term_ord", F.col("customer_id").alias("d_customer"),
                                     F.col("value").cast("decimal(20,2)").alias("drawdown"))
    sent = _settlements(r)[0].select("stage", "term_ord", F.col("customer_id").alias("s_customer"),
                                     F.col("value").alias("settlement"))
    joined = draw.join(sent, ["stage", "term_ord"], "full")
    return joined.select("stage", "term_ord", F.coalesce("d_customer", "s_customer").alias("customer_id"),
                         "drawdown", "settlement",
                         (F.col("settlement") - F.col("drawdown")).cast("decimal(21,2)").alias("difference"))


# Ledgers ----------------------------------------------------------------
def prepaid_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepaid amount of the run per tenant."""
    return _run(spark, tables_dir).prepaid_by_tenant


def commit_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed-spend consumption per tenant and contract name."""
    return _run(spark, tables_dir).commit_consumption


def commit_consumption_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit consumption rated and attributed by each row's own contract."""
    r = _run(spark, tables_dir)
    return ledgers.commit_consumption_per_contract(r.metered_usage, r.support_surcharge, r.classified_terms)


def merge_prepaid_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepaid ledger with the run's amounts added, as a new version; the postings are written beside it."""
    return jobs.post_prepaid(_run(spark, tables_dir), scratch_path(spark, "prepaid-ledger"))


def merge_commit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit ledger with the run month's cells written, as a new version."""
    return jobs.post_commit(_run(spark, tables_dir), scratch_path(spark, "commit-ledger"))


# Stored events ----------------------------------------------------------
def flatten_event_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event listed in the platform's event pages."""
    return events.flatten_event_pages(read_table(spark, tables_dir, "event_pages"))


def retract_events(spark: SparkSession, tables_dir: str, start_date: dt.date | None = None, dry_run: bool = False) -> DataFrame:
    """Stored events from the start date on, to retract by idempotency key.

    Events without a key are written as rejects and, unless it is a dry run, the
    remaining events as a new version of the listing.
    """
    return event_deletion_run(spark, tables_dir, start_date, dry_run)


def stored_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per customer, event type and day."""
    listed = events.flatten_event_pages(read_table(spark, tables_dir, "event_pages"))
    return events.stored_event_totals(listed)


def platform_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox events against events already stored for the run date."""
    r = _run(spark, tables_dir)
    outbox = publishing.usage_event_outbox(r.billable_detail, r.config)
    totals = events.stored_event_totals(events.flatten_event_pages(r.inputs.table("event_pages")))
    return events.platform_reconciliation(outbox, totals, r.config.run_date)


# Jobs that write tables ---------------------------------------------------
# Each writes under a new folder in the session's shared checkpoint folder and
# returns what it wrote, read back.
def process_files_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly run; returns the billable usage it wrote."""
    return jobs.process_files_run(spark, tables_dir, scratch_path(spark, "process-files"))


def export_terms_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms upload CSV, read back as text."""
    return jobs.export_terms_csv(spark, tables_dir, scratch_path(spark, "terms-export"))


def export_usage_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage upload CSV, read back."""
    return jobs.export_usage_csv(spark, tables_dir, scratch_path(spark, "usage-export"))


def publish_contracts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish step 1: contract create requests."""
    return jobs.publish_contracts_run(spark, tables_dir, scratch_path(spark, "publish-contracts"))


def publish_obligations_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish step 2: obligation requests."""
    return jobs.publish_obligations_run(spark, tables_dir, scratch_path(spark, "publish-obligations"))


def publish_usage_events_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish step 3: usage event requests."""
    return jobs.publish_usage_events_run(spark, tables_dir, scratch_path(spark, "publish-usage-events"))


def apply_prepaid_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish step 4: prepaid settlement events."""
    return jobs.apply_prepaid_run(spark, tables_dir, scratch_path(spark, "apply-prepaid"))


def prepaid_ledger_update_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepaid ledger's new version after posting the run."""
    return jobs.prepaid_ledger_update_run(spark, tables_dir, scratch_path(spark, "prepaid-ledger"))


def commit_ledger_update_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit ledger's new version for the run month."""
    return jobs.commit_ledger_update_run(spark, tables_dir, scratch_path(spark, "commit-ledger"))


def event_deletion_run(spark: SparkSession, tables_dir: str, start_date: dt.date | None = None,
                       dry_run: bool = False) -> DataFrame:
    """Retract stored events from the start date (default: the run date) on."""
    return jobs.event_deletion_run(spark, read_table(spark, tables_dir, "event_pages"),
                                   scratch_path(spark, "event-deletion"),
                                   start_date or RunConfig().run_date, dry_run)


# Reports ------------------------------------------------------------------
def usage_row_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage row with its charge, or the reason why it costs nothing."""
    r = _run(spark, tables_dir)
    return reports.usage_row_charges(r.inputs.usage_readings, r.usage_preaggregate, r.crosswalk, r.metered_usage, r.first_rates)


def unbilled_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that nobody is billed for, why, and what it would be worth."""
    r = _run(spark, tables_dir)
    return reports.unbilled_revenue(r.usage_preaggregate, r.tenant_owners, r.metered_usage, r.formatted_terms)


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs that a customer's contracts price differently."""
    r = _run(spark, tables_dir)
    return reports.rate_conflicts(r.metered_usage, r.first_rates, r.classified_terms)


def price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices used that do not follow from list price and discount; those that cannot be checked are written apart."""
    r = _run(spark, tables_dir)
    wrong, unchecked = reports.price_audit(r.classified_terms, r.price_rows, r.metered_usage, PRICE_ALLOWANCE)
    return _written(spark, "price-audit", wrong=wrong, unchecked=unchecked)


def publish_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage events that do not have exactly one price."""
    r = _run(spark, tables_dir)
    return reports.publish_check(publishing.usage_event_outbox(r.billable_detail, r.config), r.pruned_terms)


def duplicate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts that exist twice on the platform, and which can go."""
    totals = publishing.invoice_totals(read_table(spark, tables_dir, "invoice_records"))
    return reports.duplicate_contracts(read_table(spark, tables_dir, "contract_records"), totals)


def prepaid_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining prepaid balance of each ledger row once this run is posted."""
    r = _run(spark, tables_dir)
    return reports.prepaid_balances(ledgers.merge_prepaid_ledger(r.inputs.table("prepaid_ledger"), r.prepaid_by_tenant, r.config))


def commit_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's consumption of this run beside the month before."""
    r = _run(spark, tables_dir)
    before = F.date_format(F.add_months(F.lit(r.config.run_date), -1), ledgers.MONTH_FORMAT)
    return reports.commit_month_change(r.commit_consumption, r.inputs.table("commit_ledger"), before)


def support_surcharge_from_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support surcharge that also charges roster customers without a price-book support term."""
    return _run(spark, tables_dir, RunConfig(surcharge_from_roster=True)).support_surcharge.drop("contract_key")


def prepaid_drawdown_once_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepaid drawdown on each customer's first prepaid term only; its settlements are written beside it."""
    r = _run(spark, tables_dir)
    once = dataclasses.replace(r.config, once_per_customer=True)
    totals = publishing.invoice_totals(r.inputs.table("invoice_records"))
    events_, rejects = publishing.prepaid_settlement(r.pruned_terms, r.contract_ids, totals, once)
    drawdown = rating.first_term_per_customer(r.prepaid_drawdown).select(*(c for c in r.prepaid_drawdown.columns if c != "contract_key"))
    return _written(spark, "prepaid-once", drawdown=drawdown, settlements=events_, rejects=rejects)
