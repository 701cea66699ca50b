"""Publishing to the billing platform as outbox tables of keyed requests.

Nothing is sent from inside a task. Each step writes requests with stable keys;
the platform's answers come back as a receipts table
``(kind, request_key, status_code, body)``, and later steps read it. A rerun
recomputes the same keys, so requests already answered are never sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions.numbers import MONEY_TYPE
from meterline.operators.terms import coerce_terms, is_prepaid_name, term_order

# Answers of the billing platform, one per request.
RECEIPT_SCHEMA = "kind string, request_key string, status_code int, body string"


def request_key(kind: str, config: RunConfig, *cols: Column | str) -> Column:
    """Stable request key: SHA-256 of the kind, run date and the row's grain."""
    parts = F.struct(F.lit(kind).alias("kind"), F.lit(config.run_date_text).alias("run_date"),
                     *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.sha2(F.to_json(parts), 256)


def contract_plan(pruned: DataFrame) -> DataFrame:
    """One planned contract per customer, named ``<tenant>_<invoice date>`` from its first term."""
    first = (pruned.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
             .groupBy("customer_id")
             .agg(F.min_by(F.struct("tenant_id", "invoice_date"), term_order()).alias("first")))
    tenant = F.coalesce(F.col("first.tenant_id"), F.lit(""))
    day = F.coalesce(F.date_format("first.invoice_date", "yyyy-MM-dd"), F.lit(""))
    name = (F.when((tenant == "") & (day == ""), F.concat(F.lit("Contract for Customer "), F.col("customer_id")))
            .otherwise(F.concat(tenant, F.lit("_"), day)))
    return first.select("customer_id", name.alias("name"))


def match_contracts(plan: DataFrame, contracts: DataFrame) -> DataFrame:
    """Existing platform contracts with the same customer and exact name, in ord order."""
    existing = (contracts.groupBy("customer_id", "name")
                .agg(F.sort_array(F.collect_list(F.struct("ord", "contract_id"))).alias("found")))
    joined = plan.join(existing, ["customer_id", "name"], "left")
    ids = F.coalesce(F.transform("found", lambda x: x["contract_id"]), F.array().cast("array<string>"))
    return joined.select("customer_id", "name", ids.alias("existing_ids"),
                         (F.size(ids) == 0).alias("need_to_create"))


def attach_contract_ids(pruned: DataFrame, matches: DataFrame) -> DataFrame:
    """Each pruned term with its customer's first existing contract id, else ''."""
    first_id = matches.select("customer_id", F.try_element_at("existing_ids", F.lit(1)).alias("found_id"))
    return (pruned.join(first_id, "customer_id", "left")
            .select("stage", "term_ord", "customer_id",
                    F.coalesce("found_id", F.lit("")).alias("contract_id")))


def contract_outbox(matches: DataFrame, config: RunConfig) -> DataFrame:
    """Create requests for planned contracts that do not exist yet."""
    return (matches.filter("need_to_create")
            .select(request_key("contract", config, "customer_id", "name").alias("request_key"),
                    "customer_id", "name", F.lit(False).alias("should_process")))


def obligation_requests(pruned: DataFrame, contract_ids: DataFrame,
                        config: RunConfig) -> tuple[DataFrame, DataFrame]:
    """One obligation request per pruned term with a contract id, and the rejects."""
    coerced = coerce_terms(pruned).drop("customer_id").join(contract_ids, ["stage", "term_ord"])
    has_contract = F.col("contract_id") != ""
    item = F.trim(F.col("integration_item_id"))
    fields = coerced.filter(has_contract).select(
        "stage", "term_ord",
        request_key("obligation", config, "stage", "term_ord", "customer_id", "contract_id").alias("request_key"),
        "contract_id", "customer_id", "name", "start_date", "service_start", "service_end", "duration",
        "net_payment_terms", F.col("event_to_track").alias("event_type_id"),
        F.when(item != "", item).alias("item_id"), "amount",
    )
    schedule = F.struct(
        F.col("name").alias("name"), F.lit("").alias("description"),
        F.col("start_date").alias("startDate"), F.col("duration").alias("duration"),
        F.lit("ARREARS").alias("invoiceDateStrategy"), F.lit(True).alias("isRecurring"),
        F.lit("MONTH").alias("interval"), F.lit(1).alias("intervalFrequency"),
        F.col("net_payment_terms").alias("netPaymentTerms"), F.lit(1).alias("quantity"),
        F.lit("UNIT").alias("billingType"), F.lit("SIMPLE").alias("pricingType"),
        F.col("event_type_id").alias("eventTypeId"), F.lit("INVOICE").alias("invoiceType"),
        F.array(F.struct(F.lit(1).alias("tier"), F.col("amount").alias("amount"),
                         F.lit("PER_ITEM").alias("amountType"), F.lit(0).alias("tierMinimum"))).alias("pricing"),
        F.col("item_id").alias("itemId"),
    )
    body = F.to_json(F.struct(F.col("contract_id").alias("contractId"),
                              F.col("customer_id").alias("customerId"),
                              F.col("service_start").alias("serviceStartDate"),
                              F.col("service_end").alias("serviceEndDate"),
                              schedule.alias("billingSchedule")))
    requests = fields.withColumn("body", body)
    rejects = coerced.filter(~has_contract).select("stage", "term_ord", "customer_id", "name",
                                                   F.lit("no contract id").alias("reason"))
    return requests, rejects


def usage_event_outbox(detail: DataFrame, config: RunConfig) -> DataFrame:
    """Non-prepaid billable rows as usage events keyed by their full grain."""
    events = detail.filter(~F.coalesce(F.lower("event_type_name").contains("prepaid"), F.lit(False)))
    return events.select(
        request_key("usage_event", config, "kind", "customer_id", "sku_key", "contract_key",
                    "tenant_name", "stage", "term_ord").alias("idempotency_key"),
        "customer_id", "event_type_id", F.lit(config.event_datetime).alias("datetime"),
        F.coalesce("value", F.lit(0)).cast("decimal(20,6)").alias("value"),
        F.lit("").alias("differentiator"), F.col("invoice").alias("invoice_split_key"),
    )


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Count and total of each customer contract's invoices; identical rows count once."""
    return (invoices.distinct().groupBy("customer_id", "contract_id")
            .agg(F.count("*").alias("n"),
                 F.sum(F.coalesce("total", F.lit(0))).cast(MONEY_TYPE).alias("total")))


def prepaid_settlement(pruned: DataFrame, contract_ids: DataFrame, totals: DataFrame,
                       config: RunConfig) -> tuple[DataFrame, DataFrame]:
    """One settlement event per prepaid term at its contract's invoice total, and rejects."""
    candidates = (pruned.filter(is_prepaid_name(F.col("name")))
                  .drop("customer_id")
                  .join(contract_ids, ["stage", "term_ord"]))

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    missing = blank("customer_id") | blank("contract_id") | blank("event_to_track")
    if config.once_per_customer:
        first = candidates.groupBy("customer_id").agg(F.min(term_order()).alias("first"))
        candidates = (candidates.join(first, "customer_id")
                      .filter((F.col("stage") == F.col("first.stage")) & (F.col("term_ord") == F.col("first.term_ord")))
                      .drop("first"))
    valid = candidates.filter(~missing)
    settled = (valid
               .join(totals.select("customer_id", "contract_id", "total"),
                     ["customer_id", "contract_id"], "left"))
    events = settled.select(
        "stage", "term_ord",
        request_key("settlement", config, "stage", "term_ord", "customer_id", "contract_id").alias("request_key"),
        "customer_id", "contract_id", F.col("event_to_track").alias("event_type_id"),
        F.lit(config.event_datetime).alias("datetime"),
        F.coalesce("total", F.lit(0)).cast(MONEY_TYPE).alias("value"),
        F.lit("").alias("invoice_split_key"),
    )
    rejects = candidates.filter(missing).select("stage", "term_ord", "customer_id", "contract_id",
                                                "event_to_track", F.lit("missing field").alias("reason"))
    return events, rejects


def succeeded(status: Column) -> Column:
    return status.isin(200, 201)


def attach_delivery_status(pruned: DataFrame, requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per pruned term: SUCCESS, FAILED, NOT_SENT (rejected) or PENDING (no receipt yet); any success of a retried request wins."""
    answers = (receipts.filter(F.col("kind") == "obligation")
               .groupBy("request_key").agg(F.max_by(F.struct("status_code", "body"), F.struct(succeeded(F.col("status_code")), "status_code")).alias("r")))
    sent = requests.select("stage", "term_ord", "request_key").join(answers, "request_key", "left")
    joined = pruned.select("stage", "term_ord").join(sent, ["stage", "term_ord"], "left")
    code = F.col("r.status_code")
    body = F.col("r.body")
    status = (F.when(F.col("request_key").isNull(), F.lit("NOT_SENT"))
              .when(code.isNull(), F.lit("PENDING"))
              .when(succeeded(code), F.lit("SUCCESS"))
              .otherwise(F.lit("FAILED")))
    term_id = F.when(succeeded(code), F.coalesce(F.get_json_object(body, "$.payload.id"),
                                                 F.get_json_object(body, "$.id")))
    error = F.when(~succeeded(code), F.coalesce(F.get_json_object(body, "$.message"),
                                                F.get_json_object(body, "$.error"),
                                                F.get_json_object(body, "$.errors")))
    return joined.select("stage", "term_ord", status.alias("push_status"),
                         F.coalesce(error, F.lit("")).alias("push_error"),
                         F.coalesce(term_id, F.lit("")).alias("billing_term_id"))


def delivery_summary(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per request kind: total, succeeded, failed and the outcome all/partial/none.

    ``requests`` holds (kind, request_key). A request without a receipt counts
    as failed: it has not been delivered. Any success of a retried request wins.
    """
    codes = receipts.groupBy("kind", "request_key").agg(F.max(succeeded(F.col("status_code"))).alias("delivered"))
    joined = requests.select("kind", "request_key").join(codes, ["kind", "request_key"], "left")
    ok = F.coalesce("delivered", F.lit(False))
    counts = joined.groupBy("kind").agg(F.count("*").alias("total"), F.count_if(ok).alias("succeeded"))
    failed = F.col("total") - F.col("succeeded")
    outcome = (F.when(failed == 0, F.lit("all")).when(F.col("succeeded") == 0, F.lit("none"))
               .otherwise(F.lit("partial")))
    return counts.select("kind", "total", "succeeded", failed.alias("failed"), outcome.alias("outcome"))


def contracts_to_close(pruned: DataFrame, contract_ids: DataFrame, usage_events: DataFrame,
                       settlements: DataFrame, receipts: DataFrame) -> DataFrame:
    """Contracts to mark processed.

    Every non-empty contract id of non-prepaid pruned terms, but only when no
    usage event failed; plus, always, each contract whose settlement succeeded.
    """
    delivered = receipts.filter((F.col("kind") == "usage_event") & succeeded(F.col("status_code"))).select(
        F.col("request_key").alias("idempotency_key"))
    failed_events = usage_events.select("idempotency_key").join(delivered, "idempotency_key", "left_anti")
    used = (pruned.filter(~is_prepaid_name(F.col("name"))).select("stage", "term_ord")
            .join(contract_ids, ["stage", "term_ord"])
            .filter(F.col("contract_id") != "")
            .filter(~failed_events.exists())
            .select("contract_id"))
    settled_codes = receipts.filter(F.col("kind") == "settlement").select("request_key", "status_code")
    settled = (settlements.join(settled_codes, "request_key")
               .filter(succeeded(F.col("status_code")))
               .filter(F.col("contract_id") != "")
               .select("contract_id"))
    return used.unionByName(settled).distinct()
