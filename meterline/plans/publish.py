"""Publish a whole run: contracts, obligations, usage events and prepaid settlements.

Every request has a stable key and every answer is kept in a request log, one
folder per attempt. A request that was ever answered with success is delivered
and never sent again, however often the job is stopped and started anew. What
failed on the platform's side is sent again; what the platform refused is tried
once per start, since only a change over there can help.

How requests reach the platform is up to the caller: `send` takes a DataFrame of
requests (kind, request_key, customer_id, reference, body, attempt) and returns
their answers as (request_key, status_code, body).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions.numbers import MONEY_TYPE
from meterline.operators import publishing
from meterline.plans.billing_run import BillingRun
from meterline.plans.jobs import _contracts, _read_existing, _write, created_contracts
from meterline.sources.exports import DELIVERED_TERMS_COLUMNS, read_delivered_terms_export, terms_export_frame, write_single_csv

Send = Callable[[DataFrame], DataFrame]

#: Times a request is sent per start while the platform fails to take it.
ATTEMPTS = 5
REQUEST_COLUMNS = ("kind", "request_key", "customer_id", "reference", "body")
ANSWERS = "request_key string, status_code int, body string, attempt int"


def answers(spark: SparkSession, log_dir: str, kind: str) -> DataFrame:
    """All answers so far to the requests of a kind: kind, request_key, status_code, body and attempt."""
    logged = _read_existing(spark, f"{log_dir}/{kind}/answers", ANSWERS)
    logged = spark.createDataFrame([], ANSWERS) if logged is None else logged
    return logged.withColumn("kind", F.lit(kind))


def deliver(requests: DataFrame, kind: str, log_dir: str, send: Send, attempts: int = ATTEMPTS) -> DataFrame:
    """Send the requests of a kind that are not delivered yet, and log every answer; return all answers."""
    spark, log = requests.sparkSession, f"{log_dir}/{kind}"
    _write(requests.withColumn("kind", F.lit(kind)).select(*REQUEST_COLUMNS), f"{log}/requests")
    for number in range(attempts):
        known = answers(spark, log_dir, kind)
        ok = publishing.succeeded(F.col("status_code"))
        # A first attempt takes all that is undelivered; later ones leave out what this start has seen refused.
        done = known.where(ok if not number else ok | F.col("status_code").between(400, 499))
        waiting = spark.read.parquet(f"{log}/requests").join(done.select("request_key").distinct(), "request_key", "left_anti")
        attempt = (known.agg(F.max("attempt")).first()[0] or 0) + 1
        _write(waiting.withColumn("attempt", F.lit(attempt)), f"{log}/sent/attempt={attempt}")
        sent = spark.read.parquet(f"{log}/sent/attempt={attempt}").withColumn("attempt", F.lit(attempt))
        if sent.isEmpty():
            break
        _write(send(sent).select("request_key", "status_code", "body"), f"{log}/answers/attempt={attempt}")
    return answers(spark, log_dir, kind)


def _requests(rows: DataFrame, reference, **fields: str) -> DataFrame:
    body = F.to_json(F.struct(*(F.col(column).alias(name) for name, column in fields.items())))
    return rows.select("request_key", "customer_id", reference.alias("reference"), body.alias("body"))


def publish_run(spark: SparkSession, tables_dir: str, out_dir: str, send: Send, config: RunConfig | None = None) -> DataFrame:
    """Publish the run of `tables_dir`, or go on where an earlier start with the same `out_dir` stopped.

    Contracts come first: their ids, existing or new, serve every later step.
    Writes the request log, new contracts, rejected terms with their reason,
    each term's delivery status and the contracts to close. Returns one row per
    planned contract: customer_id, contract_id (null if refused), obligations and
    usage_events (delivered), settlements, settled (their value) and closed.
    """
    run, out = BillingRun.shared(spark, tables_dir, config), out_dir.rstrip("/")
    log, pruned, term = f"{out}/log", run.pruned_terms, F.concat_ws("-", "stage", "term_ord")
    no_reference = F.lit("")

    missing = publishing.contract_outbox(_contracts(run, None)[0], run.config)
    created = deliver(_requests(missing, no_reference, name="name", customerId="customer_id", shouldProcess="should_process"), "contract", log, send)
    _write(created_contracts(missing, created), f"{out}/contracts_created")
    matches, contract_ids = _contracts(run, spark.read.parquet(f"{out}/contracts_created"))
    _write(contract_ids, f"{out}/terms_contract_ids")
    contract_ids = spark.read.parquet(f"{out}/terms_contract_ids")

    obligations, unbound = publishing.obligation_requests(pruned, contract_ids, run.config)
    _write(unbound, f"{out}/rejects/obligation")
    billed = deliver(obligations.select("request_key", "customer_id", term.alias("reference"), "body"), "obligation", log, send)
    _write(publishing.attach_delivery_status(pruned, obligations, billed), f"{out}/delivery_status")

    events = publishing.usage_event_outbox(run.billable_detail, run.config)
    event = {"customerId": "customer_id", "eventTypeId": "event_type_id", "datetime": "datetime", "value": "value", "invoiceSplitKey": "invoice_split_key"}
    used = deliver(_requests(events.withColumn("request_key", F.col("idempotency_key")), no_reference, idempotencyKey="idempotency_key", differentiator="differentiator", **event),
                   "usage_event", log, send)

    totals = publishing.invoice_totals(run.inputs.table("invoice_records"))
    settlements, unsettled = publishing.prepaid_settlement(pruned, contract_ids, totals, run.config)
    _write(unsettled, f"{out}/rejects/settlement")
    settled = deliver(_requests(settlements, term, idempotencyKey="request_key", **event), "settlement", log, send)

    close = publishing.contracts_to_close(pruned, contract_ids, events, settlements, used.unionByName(settled))
    _write(close.withColumn("action", F.lit("MARK_AS_PROCESSED")), f"{out}/outbox/contract_close")

    def delivered(kind: str, known: DataFrame, name: str) -> DataFrame:
        keys = known.where(publishing.succeeded(F.col("status_code"))).select("request_key").distinct()
        return spark.read.parquet(f"{log}/{kind}/requests").join(keys, "request_key", "left_semi").groupBy("customer_id").agg(F.count("*").alias(name))

    rows = matches.select("customer_id", F.try_element_at("existing_ids", F.lit(1)).alias("contract_id"))
    for counts in (delivered("obligation", billed, "obligations"), delivered("usage_event", used, "usage_events"),
                   settlements.groupBy("customer_id").agg(F.count("*").alias("settlements"), F.sum("value").alias("settled"))):
        rows = rows.join(counts, "customer_id", "left")
    closed = spark.read.parquet(f"{out}/outbox/contract_close").select("contract_id", F.lit(True).alias("closed"))
    return rows.join(closed, "contract_id", "left").select(
        "customer_id", "contract_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("obligations", "usage_events", "settlements")),
        F.coalesce("settled", F.lit(0)).cast(MONEY_TYPE).alias("settled"), F.coalesce("closed", F.lit(False)).alias("closed"))


def export_delivered_terms(spark: SparkSession, tables_dir: str, out_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Write the terms of a published run as one CSV file, with contract ids and each term's delivery status; return it read back.

    `out_dir` is the folder that the run was published to.
    """
    pruned, out = BillingRun.shared(spark, tables_dir, config).pruned_terms, out_dir.rstrip("/")
    status = spark.read.parquet(f"{out}/delivery_status")
    terms = terms_export_frame(pruned, spark.read.parquet(f"{out}/terms_contract_ids"), status)
    write_single_csv(terms.select(*DELIVERED_TERMS_COLUMNS), f"{out}/exports/delivered_terms_csv")
    return read_delivered_terms_export(spark, f"{out}/exports/delivered_terms_csv")
