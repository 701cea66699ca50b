"""Jobs that write tables: reruns, resumes after receipts, and ledger versions.

The inputs are the hand-traced month written as Parquet tables; all names and
ids are made up for the test.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterline.plans import jobs
from tests.golden import CONFIG, golden_inputs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-tables"))
    inputs = golden_inputs(spark)
    for name, df in vars(inputs).items():
        if df is not None:
            df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    pages = spark.createDataFrame(
        [(0, dt.datetime(2025, 2, 2), '{"events":[{"idempotencyKey":"k1","datetime":"2025-02-01"},'
                                      '{"datetime":"2025-02-03"},{"idempotencyKey":"k0","date":"2025-01-20"}]}')],
        "page_no bigint, fetched_at timestamp, body string")
    pages.write.mode("overwrite").parquet(os.path.join(folder, "event_pages.parquet"))
    return folder


def test_process_files_run_writes_every_output(spark, tables, scratch):
    billable = jobs.process_files_run(spark, tables, scratch, CONFIG)
    assert billable.count() == 7
    for name in ["run_terms", "pruned_terms", "billable_usage", "rejects/usage", "rejects/price_members",
                 "audit/formula_errors", "audit/unmatched_tenants", "audit/unmatched_skus", "audit/coverage_gaps",
                 "audit/run_reconciliation", "exports/terms_csv", "exports/usage_csv"]:
        assert os.path.isdir(os.path.join(scratch, name)), name
    first = sorted(tuple(r) for r in billable.collect())
    again = jobs.process_files_run(spark, tables, scratch, CONFIG)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_contract_publish_resumes_without_resending(spark, tables, scratch):
    requests = jobs.publish_contracts_run(spark, tables, scratch, CONFIG).collect()
    assert sorted(r.name for r in requests) == ["40_2025-02-01", "51_2025-02-01"]
    assert spark.read.parquet(f"{scratch}/outbox/contract_pending").count() == 2
    cA = [r for r in requests if r.customer_id == "cA"][0]
    receipts = spark.createDataFrame([("contract", cA.request_key, 201, '{"payload":{"id":"ctr-A"}}')],
                                     "kind string, request_key string, status_code int, body string")
    receipts.write.parquet(f"{scratch}/receipts")
    again = jobs.publish_contracts_run(spark, tables, scratch, CONFIG, receipts_path=f"{scratch}/receipts")
    assert sorted(r.request_key for r in again.collect()) == sorted(r.request_key for r in requests)
    pending = [r.customer_id for r in spark.read.parquet(f"{scratch}/outbox/contract_pending").collect()]
    assert pending == ["cB"]
    ids = {r.customer_id: r.contract_id for r in spark.read.parquet(f"{scratch}/terms_contract_ids").collect()}
    assert ids == {"cA": "ctr-A", "cB": ""}


def test_prepaid_ledger_posts_once_per_run_date(spark, tables, scratch):
    first = {r.tenant_id: (r.consumed, r.updated) for r in jobs.prepaid_ledger_update_run(
        spark, tables, scratch, CONFIG).collect()}
    assert first == {"40": ("1226.88", True)}
    second = {r.tenant_id: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, CONFIG).collect()}
    assert second == {"40": "1226.88"}
    postings = spark.read.parquet(f"{scratch}/prepaid_postings").collect()
    assert [(p.tenant_id, p.amount) for p in postings] == [("40", Decimal("226.88"))]
    march = dataclasses.replace(CONFIG, run_date=dt.date(2025, 3, 1))
    third = {r.tenant_id: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, march).collect()}
    assert third == {"40": "1453.76"}


def test_prepaid_postings_add_up_in_any_order_and_after_a_stop(spark, tables, scratch, monkeypatch):
    def post(month):
        config = dataclasses.replace(CONFIG, run_date=dt.date(2025, month, 1))
        return {r.tenant_id: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, config).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    post(2)
    with monkeypatch.context() as stopped:  # the postings are written, the ledger version is not
        stopped.setattr(jobs.ledgers, "apply_prepaid_postings", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            post(1)
    assert post(1) == {"40": "1453.76"}
    assert post(3) == {"40": "1680.64"}
    assert post(3) == {"40": "1680.64"}


def test_commit_months_posted_late_stay_in_later_versions(spark, scratch):
    cells = [("Jan-2025", ""), ("Feb-2025", "1.00"), ("feb-2025 ", "kept")]
    ledger = spark.createDataFrame([(0, "c", " 40", cells, "before"), (1, "c", "41", cells, "before")],
                                   "ord long, contract_name string, tenant_id string, months array<struct<header:string,value:string>>, last_updated string")
    postings = None
    for month, amount in ((2, "20"), (1, "10")):
        config = dataclasses.replace(CONFIG, run_date=dt.date(2025, month, 1))
        amounts = spark.createDataFrame([("40", "c", Decimal(amount))], "tenant_id string, contract_name string, amount decimal(38,10)")
        new = jobs.ledgers.commit_postings(amounts, config)
        postings = new if postings is None else postings.union(new)
    rows = {r.ord: r for r in jobs.ledgers.apply_commit_postings(ledger, postings, config).collect()}
    assert [m.value for m in rows[0].months] == ["10.00", "20.00", "kept"] and rows[0].updated
    assert [m.value for m in rows[1].months] == ["", "1.00", "kept"] and not rows[1].updated and rows[1].last_updated == "before"


def test_contracts_created_in_step_one_reach_the_later_steps(spark, tables, scratch):
    """Receipts and ids are made up for the test; a failed first attempt of each request does not count."""
    def answer(name, key, kind):
        sent = spark.read.parquet(f"{scratch}/outbox/{name}").select(F.lit(kind).alias("kind"), F.col(key).alias("request_key"))
        failed = sent.select("kind", "request_key", F.lit(500).alias("status_code"), F.lit("{}").alias("body"))
        done = sent.select("kind", "request_key", F.lit(201), F.concat(F.lit('{"id":"'), F.substring("request_key", 1, 8), F.lit('"}')))
        failed.union(done).write.parquet(f"{scratch}/receipts/{name}")
        return f"{scratch}/receipts/{name}"

    jobs.publish_contracts_run(spark, tables, scratch, CONFIG)
    jobs.publish_contracts_run(spark, tables, scratch, CONFIG, receipts_path=answer("contract", "request_key", "contract"))
    created = {r.contract_id for r in spark.read.parquet(f"{scratch}/contracts_created").collect()}
    assert len(created) == 2

    assert {r.contract_id for r in jobs.publish_obligations_run(spark, tables, scratch, CONFIG).collect()} == created
    assert spark.read.parquet(f"{scratch}/rejects/obligation").isEmpty()
    jobs.publish_obligations_run(spark, tables, scratch, CONFIG, receipts_path=answer("obligation", "request_key", "obligation"))
    assert spark.read.parquet(f"{scratch}/outbox/obligation_pending").isEmpty()
    assert {r.push_status for r in spark.read.parquet(f"{scratch}/delivery_status/obligation").collect()} == {"SUCCESS"}

    jobs.publish_usage_events_run(spark, tables, scratch, CONFIG)
    jobs.publish_usage_events_run(spark, tables, scratch, CONFIG, receipts_path=answer("usage_event", "idempotency_key", "usage_event"))
    assert [r.outcome for r in spark.read.parquet(f"{scratch}/delivery_summary/usage_event").collect()] == ["all"]
    assert {r.contract_id for r in spark.read.parquet(f"{scratch}/outbox/contract_close").collect()} == created

    settled = {r.contract_id for r in jobs.apply_prepaid_run(spark, tables, scratch, CONFIG).collect()}
    assert settled and settled <= created
    jobs.apply_prepaid_run(spark, tables, scratch, CONFIG, receipts_path=answer("settlement", "request_key", "settlement"))
    assert {r.contract_id for r in spark.read.parquet(f"{scratch}/outbox/settlement_close").collect()} == settled


def test_unreadable_receipts_are_an_error(spark, tables, scratch):
    with pytest.raises(AnalysisException):
        jobs.publish_contracts_run(spark, tables, scratch, CONFIG, receipts_path=f"{scratch}/none")


def test_commit_ledger_fails_without_month_and_writes_nothing(spark, tables, scratch):
    ledger = jobs.commit_ledger_update_run(spark, tables, scratch, CONFIG)
    assert {r.tenant_id: r.updated for r in ledger.collect()} == {"40": True, "52": False}
    april = dataclasses.replace(CONFIG, run_date=dt.date(2025, 4, 1))
    with pytest.raises(ValueError, match="no column"):
        jobs.commit_ledger_update_run(spark, tables, scratch, april)
    versions = spark.read.parquet(f"{scratch}/commit_ledger").select("run_date").distinct().collect()
    assert [str(v.run_date) for v in versions] == ["2025-02-01"]


def test_event_deletion_dry_run_writes_no_new_version(spark, tables, scratch):
    start = dt.date(2025, 2, 1)
    pages = spark.read.parquet(f"{tables}/event_pages.parquet")
    dry = jobs.event_deletion_run(spark, pages, scratch, start, dry_run=True)
    assert [(r.idempotency_key, r.events) for r in dry.collect()] == [("k1", 1)]
    assert not os.path.exists(os.path.join(scratch, "stored_events"))
    assert spark.read.parquet(f"{scratch}/rejects/retraction").count() == 1
    jobs.event_deletion_run(spark, pages, scratch, start)
    remaining = spark.read.parquet(f"{scratch}/stored_events/after=2025-02-01")
    assert sorted(str(r.idempotency_key) for r in remaining.collect()) == ["None", "k0"]
    assert remaining.filter(F.col("idempotency_key") == "k1").count() == 0


def test_command_line_runs_a_query_and_a_job(spark, tables, scratch):
    from meterline.__main__ import main

    main(["query", "invoice_preview", "--tables", tables, "--out", f"{scratch}/preview"])
    assert spark.read.parquet(f"{scratch}/preview").count() == 4
    main(["query", "billable_usage", "--tables", tables, "--out", f"{scratch}/options", "--per-contract",
          "--support-event-type", "eS"])
    prepaid = {r.customer_id: r.value for r in spark.read.parquet(f"{scratch}/options")
               .filter("event_type_name = 'Prepaid'").collect()}
    assert prepaid["cB"] == Decimal("180.00")
    main(["prepaid-ledger", "--tables", tables, "--out", scratch, "--support-event-type", "eS",
          "--now", "2025-02-02T09:30:00"])
    row = spark.read.parquet(f"{scratch}/prepaid_ledger").collect()[0]
    assert (row.consumed, row.last_updated) == ("1226.88", "2025-02-02 09:30:00")


def test_current_ledger_holds_a_month_posted_late(spark, tables, scratch):
    march = dataclasses.replace(CONFIG, run_date=dt.date(2025, 3, 1))
    once = {r.ord: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, march).collect()}
    late = {r.ord: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, CONFIG).collect()}
    assert {r.ord: r.consumed for r in jobs.current_ledger(spark, scratch, "prepaid_ledger").collect()} == late != once


def test_correcting_a_posting_replaces_it(spark, tables, scratch):
    posted = {r.ord: r.consumed for r in jobs.prepaid_ledger_update_run(spark, tables, scratch, CONFIG).collect()}
    # A posting made up for the test: what an earlier run, with less usage, gave tenant 40, and one that another tenant now owns.
    wrong = spark.createDataFrame([("40", Decimal("1.50"), "then"), ("52", Decimal("3.00"), "then")], "tenant_id string, amount decimal(20,2), posted_at string")
    wrong.write.mode("overwrite").parquet(f"{scratch}/prepaid_postings/run_date={CONFIG.run_date_text}")
    for changed in (True, False):
        rows = jobs.prepaid_ledger_correction_run(spark, tables, scratch, CONFIG).collect()
        assert any(r.changed for r in rows) == changed
        assert {r.ord: r.consumed for r in rows} == {at: Decimal(text.replace("$", "").replace(",", "") or 0) for at, text in posted.items()}


def test_retracted_events_are_not_asked_for_again(spark, tables, scratch):
    pages = spark.createDataFrame([(1, dt.datetime(2025, 2, 2), '[{"idempotencyKey":"a","datetime":"2025-02-01"},{"idempotencyKey":"b","datetime":"2025-02-01"}]')],
                                  "page_no long, fetched_at timestamp, body string")
    start = dt.date(2025, 2, 1)
    spark.createDataFrame([("retraction", "a", 200, ""), ("retraction", "b", 500, "")], "kind string, request_key string, status_code int, body string").write.parquet(f"{scratch}/receipts")
    for receipts in (f"{scratch}/receipts", None):
        assert jobs.event_deletion_run(spark, pages, f"{scratch}/out", start, receipts_path=receipts).count() == 2
        assert [r.idempotency_key for r in spark.read.parquet(f"{scratch}/out/outbox/retraction_pending").collect()] == ["b"]
