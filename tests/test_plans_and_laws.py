"""Plan shape and invariants over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.operators import reports, usage
from meterline.plans import queries
from meterline.plans.billing_run import BillingRun


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preaggregate_reads_rows_once_and_choice_columns_only(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/usage_readings.parquet")
    plan = _plan(usage.usage_preaggregate(raw))
    assert plan.count("FileScan parquet") == 2
    assert plan.count("ReadSchema: struct<file_name:string,contract:string,sfdc_ref:string>") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_usage_is_combined_by_key_before_its_only_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/usage_readings.parquet")
    plan = _plan(usage.usage_preaggregate(raw))
    assert plan.count("Exchange hashpartitioning(") == 2  # one is that of the files' contract columns
    assert "SortMergeJoin" not in plan


def test_row_charges_shuffle_rows_once(spark, sf001):
    run = BillingRun.from_dir(spark, sf001)
    args = run.inputs.usage_readings, run.usage_preaggregate, run.crosswalk, run.metered_usage, run.first_rates
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = _plan(reports.usage_row_charges(*args))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum("Exchange hashpartitioning(" in line and "file_name" in line for line in plan.splitlines()) == 1  # the files' contract columns
    assert sum("Exchange hashpartitioning(tenant_id" in line for line in plan.splitlines()) == 4  # rows, their charges, groups and customers: each once


def test_coverage_gaps_read_matched_usage_without_shuffling_it(spark, sf001):
    run = BillingRun.from_dir(spark, sf001)
    run.matched_usage, run.terms_with_usage  # written once, for billing and for this report
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = _plan(run.coverage_gaps)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(shuffles) == 2 and all("hashpartitioning(stage" in line for line in shuffles)  # terms only


def test_unbilled_revenue_shuffles_usage_once_by_contract(spark, sf001):
    run = BillingRun.from_dir(spark, sf001)
    args = run.usage_preaggregate, run.tenant_owners, run.metered_usage, run.formatted_terms
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = _plan(reports.unbilled_revenue(*args))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum("Exchange hashpartitioning(" in line and "contract_key" in line for line in plan.splitlines()) == 2  # usage, and the billed groups


def test_only_repeated_rows_are_shuffled_with_their_texts(spark, sf001):
    plan = _plan(usage.repeated_usage_rows(spark.read.parquet(f"{sf001}/usage_readings.parquet")))
    assert plan.count("Exchange hashpartitioning(") == 1 and "LeftSemi" in plan and "SortMergeJoin" not in plan


def test_billing_plans_have_no_python_or_cross_joins(spark, sf001):
    run = BillingRun.from_dir(spark, sf001, materialize=False)
    for df in [run.usage_rollup, run.terms_with_usage, run.metered_usage]:
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = queries.late_usage_files(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string,landed_at:timestamp,tenant_id:string,meter:string>" in plan
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at" in plan


def test_meter_and_rows_are_conserved(spark, sf001):
    pre = queries.usage_preaggregate(spark, sf001).agg(F.sum("meter"), F.sum("rows")).collect()[0]
    clean = queries.clean_usage(spark, sf001).agg(F.sum("meter"), F.count("*")).collect()[0]
    assert tuple(pre) == tuple(clean)
    raw = spark.read.parquet(f"{sf001}/usage_readings.parquet").count()
    rejected = usage.usage_rejects(spark.read.parquet(f"{sf001}/usage_readings.parquet")).count()
    assert clean[1] + rejected == raw


def test_rollup_accounts_for_every_resolved_row(spark, sf001):
    rollup = queries.usage_rollup(spark, sf001).agg(F.sum("rows")).collect()[0][0]
    resolved = queries.resolve_usage_customers(spark, sf001).count()
    assert rollup == resolved


def test_results_ignore_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/usage_readings.parquet")
    a = usage.usage_preaggregate(raw)
    b = usage.usage_preaggregate(raw.repartition(13, "tenant_name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lookups_never_add_rows(spark, sf001):
    n = queries.conform_price_book(spark, sf001).count()
    for name in ["attach_customer", "attach_event_type", "attach_item", "format_terms"]:
        assert getattr(queries, name)(spark, sf001).count() == n


def test_reconciliation_laws(spark, sf001):
    m = {r.metric: r.value for r in queries.run_reconciliation(spark, sf001).collect()}
    assert m["usage_rows"] == m["usage_no_tenant"] + m["usage_unclaimed"] + m["usage_resolved"]
    assert m["rollup_groups"] == m["groups_billed"] + m["groups_unbilled"]
    assert m["price_rows"] == m["terms_with_usage"] + m["terms_without_usage"]


def test_event_keys_unique_and_stable(spark, sf001):
    first = queries.usage_event_outbox(spark, sf001).select("idempotency_key")
    assert first.distinct().count() == first.count()
    again = BillingRun.from_dir(spark, sf001)
    from meterline.operators.publishing import usage_event_outbox
    second = usage_event_outbox(again.billable_detail, again.config).select("idempotency_key")
    assert first.exceptAll(second).count() == 0


def test_billable_rows_equal_their_parts(spark, sf001):
    n = queries.billable_usage(spark, sf001).count()
    parts = sum(getattr(queries, q)(spark, sf001).count()
                for q in ["metered_usage", "support_surcharge", "prepaid_drawdown"])
    assert n == parts


@pytest.mark.parametrize("name", ["sku_tenant_reach_approx", "meter_quantiles_approx"])
def test_sketches_within_tolerance(spark, sf001, name):
    clean = queries.clean_usage(spark, sf001)
    if name == "sku_tenant_reach_approx":
        exact = {r.sku_key: r.n for r in clean.groupBy("sku_key").agg(F.count_distinct("tenant_id").alias("n")).collect()}
        for r in queries.sku_tenant_reach_approx(spark, sf001).collect():
            n = exact.get(r.sku_key, 0)
            if r.sku_key is None:
                continue
            assert r.tenants_est == n if n <= 100 else abs(r.tenants_est - n) <= 0.1 * n
    else:
        got = {r.sku_key: r for r in queries.meter_quantiles_approx(spark, sf001).collect()}
        rows = clean.filter(F.col("sku_key").isNotNull()).select("sku_key", F.col("meter").cast("double")).collect()
        by_sku = {}
        for r in rows:
            by_sku.setdefault(r.sku_key, []).append(r.meter)
        for sku, values in list(by_sku.items())[:50]:
            values.sort()
            n = len(values)
            tol = max(1, int(0.01 * n))
            for q, v in [(0.5, got[sku].p50), (0.9, got[sku].p90), (0.99, got[sku].p99)]:
                rank = min(n - 1, max(0, int(q * n + 0.5) - 1))
                lo, hi = values[max(0, rank - tol - 1)], values[min(n - 1, rank + tol + 1)]
                assert lo <= v <= hi, (sku, q)


def test_event_stream_restart_counts_each_page_once(spark, sf001, scratch):
    from meterline.operators.events import current_stored_events as batch_current, flatten_event_pages
    from meterline.streaming.stored_event_stream import current_stored_events, start_stored_event_stream

    pages = spark.read.parquet(f"{sf001}/event_pages.parquet")
    landing = os.path.join(scratch, "landing")
    cut = pages.select(F.percentile_approx("page_no", 0.5)).collect()[0][0]
    pages.filter(F.col("page_no") <= cut).write.parquet(f"{landing}/first")
    args = (spark, f"{landing}/*", f"{scratch}/checkpoint", f"{scratch}/out")
    start_stored_event_stream(*args, files_per_batch=1).awaitTermination()
    # The second landing repeats some pages of the first, as a page fetched twice would.
    pages.filter(F.col("page_no") >= cut - 2).write.parquet(f"{landing}/second")
    start_stored_event_stream(*args, files_per_batch=1).awaitTermination()
    got = current_stored_events(spark, f"{scratch}/out")
    expected = batch_current(flatten_event_pages(pages))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
