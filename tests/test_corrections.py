"""Corrections after billing and publishing, checked by what they promise: once applied, nothing is left to correct."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.operators import corrections
from meterline.operators.events import flatten_event_pages
from meterline.operators.usage import usage_preaggregate
from meterline.plans.billing_run import BillingRun
from meterline.plans.queries import billable_usage
from meterline.sources.tables import BillingInputs

CUTOFF = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
EVENT = "idempotency_key string, customer_id string, event_type_id string, invoice_split_key string, value decimal(20,6)"


def _sums(rows) -> dict:
    sums = Counter()
    for r in rows:
        sums[(r.customer_id, r.event_type_id, r.event_type_name)] += r.value
    return sums


def test_usage_of_both_sides_is_combined_together(spark, sf0001):
    # Usage rows made up for the test: late rows change the contract column of file `a`, and file `c` is late as a whole.
    rows = [("a", 1, "7", "n", "Sku", "1", None, "R1"), ("a", 1, "7", "n", "sku", "2", "", "r1"), ("a", 5, "7", "n", "sku", "4", "C1", "R1"), ("b", 1, "7.0", None, None, "x", "C1", None),
            ("b", 1, None, "n", "sku", "8", "C1", None), ("b", 1, "8", "n", "sku", None, None, None), ("c", 5, "8", "n", "sku", "16", None, "R2"), ("c", 5, "8", "n", "sku", "32", "", None)]
    usage = spark.createDataFrame([(i, file, dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc), *rest) for i, (file, day, *rest) in enumerate(rows)],
                                  "ord long, file_name string, landed_at timestamp, tenant_id string, tenant_name string, sku_name string, meter string, contract string, sfdc_ref string")
    inputs = dataclasses.replace(BillingInputs.from_dir(spark, sf0001), usage_readings=usage)
    run = BillingRun(inputs)
    earlier = run.as_of(CUTOFF)
    for side, landed in ((run, usage), (earlier, usage.where("day(landed_at) < 3"))):
        alone = usage_preaggregate(landed)
        assert side.usage_preaggregate.dtypes == alone.dtypes
        assert Counter(side.usage_preaggregate.collect()) == Counter(alone.collect())
    assert set(earlier.usage_preaggregate.inputFiles()) == set(run.usage_preaggregate.inputFiles())


def test_alike_events_are_matched_by_number(spark):
    # Events made up for the test: alike ones under other keys, nulls, and a wanted key that is stored with another value.
    def rows(*events):
        return spark.createDataFrame([(key, customer, kind, split, Decimal(value)) for key, customer, kind, split, value in events], EVENT)

    wanted = rows(*((f"w{i}", "a", "t", "", 1) for i in range(3)), ("x", "b", "t", None, 7), ("n", None, None, "1", 2), ("k", "c", "t", "", 5))
    stored = rows(("s0", "a", "t", None, 1), ("x", "b", "t", "", 8), ("m", None, None, "1", 2), *((f"d{i}", "c", "t", "", 5) for i in range(200)))
    differences = corrections.event_differences(wanted, stored)
    assert {tuple(r) for r in differences.collect()} == {
        ("a", "t", "", Decimal(1), "send", 2), ("b", "t", "", Decimal(7), "send", 1), ("b", "t", "", Decimal(8), "retract", 1), ("c", "t", "", Decimal(5), "retract", 199)}
    gone = {r.idempotency_key for r in corrections.events_to_retract(stored, differences).collect()}
    sent = corrections.events_to_send(wanted, stored, differences, RunConfig()).select("idempotency_key", "customer_id", "event_type_id", "invoice_split_key", "value").collect()
    assert len(gone) == 200 and "x" in gone and len(sent) == 3
    assert not {r.idempotency_key for r in sent} & {r.idempotency_key for r in stored.collect()}
    after = [r for r in stored.collect() if r.idempotency_key not in gone] + sent
    assert corrections.event_differences(wanted, spark.createDataFrame(after, EVENT)).count() == 0


def test_only_repeated_pages_and_each_event_once_are_shuffled(spark, sf0001):
    pages = flatten_event_pages(spark.read.parquet(f"{sf0001}/event_pages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "body" in line for line in pages.splitlines()) == 1
    assert "LeftSemi" in pages and "LeftAnti" in pages and "SortMergeJoin" not in pages
    # Events made up for the test.
    stored = spark.range(1000).selectExpr("string(id) as idempotency_key", "'a' as customer_id", "'t' as event_type_id", "'' as invoice_split_key", "decimal(id % 10) as value")
    differences = corrections.event_differences(stored.limit(0), stored)
    plan = corrections.events_to_retract(stored, differences.withColumn("events", F.lit(7)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2
