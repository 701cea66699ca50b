"""The hand-traced month end to end: terms, billable usage, reports and ledgers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from meterline.operators import audit, ledgers, publishing
from meterline.plans.billing_run import BillingRun
from tests.golden import CONFIG, EXPECTED_BILLABLE, EXPECTED_TERMS, golden_inputs


@pytest.fixture(scope="module")
def run(spark):
    return BillingRun(golden_inputs(spark), CONFIG)


def _billable(df):
    return {(r.customer_id, r.event_type_id, r.event_type_name, r.value.normalize(), r.invoice)
            for r in df.collect()}


def test_billable_usage(run):
    rows = run.billable_usage.collect()
    assert len(rows) == len(EXPECTED_BILLABLE)
    expected = {(c, e, n, v.normalize(), i) for c, e, n, v, i in EXPECTED_BILLABLE}
    assert _billable(run.billable_usage) == expected
    assert {r.datetime.isoformat() for r in rows} == {"2025-02-01"}
    assert {r.differentiator for r in rows} == {""}


def test_pruned_terms(run):
    got = {(r.customer_id, r.tenant_id, r.name, r.amount_1, r.contract_name, r.net_payment_terms)
           for r in run.pruned_terms.collect()}
    assert got == EXPECTED_TERMS
    assert run.pruned_terms.count() == len(EXPECTED_TERMS)


def test_only_compute_terms_get_an_item(run):
    items = {r.name: r.integration_item_id for r in run.pruned_terms.filter("stage = 0").collect()}
    assert items == {"Compute": "iC", "Egress": "", "Enterprise Support": ""}


def test_contract_plan(run):
    plan = {r.customer_id: r.name for r in publishing.contract_plan(run.pruned_terms).collect()}
    assert plan == {"cA": "40_2025-02-01", "cB": "51_2025-02-01"}


def test_usage_events_before_settlement(run):
    events = publishing.usage_event_outbox(run.billable_detail, run.config).collect()
    assert len(events) == 5
    assert len({e.idempotency_key for e in events}) == 5
    assert {e.datetime for e in events} == {"2025-02-01T07:00:00Z"}


def test_prepaid_by_tenant_and_ledger(run):
    amounts = ledgers.prepaid_by_tenant(run.billable_usage, run.pruned_terms)
    assert {r.tenant_id: r.amount for r in amounts.collect()} == {"40": Decimal("226.88"), "51": Decimal("165.00")}
    merged = ledgers.merge_prepaid_ledger(run.inputs.prepaid_ledger, amounts, run.config).collect()
    assert [(r.tenant_id, r.consumed, r.updated, r.last_updated) for r in merged] == [
        ("40", "1226.88", True, "2025-02-02 09:30:00")]


def test_prepaid_ledger_applied_once(run, spark):
    amounts = ledgers.prepaid_by_tenant(run.billable_usage, run.pruned_terms)
    postings = ledgers.prepaid_postings(run.inputs.prepaid_ledger, amounts, run.config)
    again = ledgers.merge_prepaid_ledger(run.inputs.prepaid_ledger, amounts, run.config, already_posted=postings)
    assert [(r.consumed, r.updated) for r in again.collect()] == [("$1,000.00", False)]


def test_commit_consumption_and_ledger(run):
    amounts = ledgers.commit_consumption(run.billable_usage, run.pruned_terms)
    got = {(r.tenant_id, r.contract_name): r.amount for r in amounts.collect()}
    assert got == {("40", "SFDC#001"): Decimal("226.88"), ("51", "SFDC#002+SFDC#003"): Decimal("330")}
    merged = {r.tenant_id: r for r in ledgers.merge_commit_ledger(run.inputs.commit_ledger, amounts,
                                                                  run.config).collect()}
    assert [m.value for m in merged["40"].months] == ["4", "226.88"]
    assert merged["40"].updated and not merged["52"].updated
    assert [m.value for m in merged["52"].months] == ["6", "7"]


def test_commit_consumption_per_contract(run):
    amounts = ledgers.commit_consumption_per_contract(run.metered_usage, run.support_surcharge,
                                                      run.classified_terms)
    got = {(r.tenant_id, r.contract_name): r.amount for r in amounts.collect()}
    assert got[("51", "SFDC#002+SFDC#003")] == Decimal("150")
    assert got[("52", "SFDC#004")] == Decimal("30")


def test_unmatched_tenants_and_gaps(run):
    unmatched = {(r.input, r.tenant_id) for r in
                 audit.unmatched_tenants(run.price_rows, run.usage_preaggregate, run.crosswalk).collect()}
    assert unmatched == {("usage", "99")}
    gaps = run.coverage_gaps.collect()
    assert {r.sku for r in gaps if r.gap == "term_without_usage"} == {"Idle"}
    assert {r.sku for r in gaps if r.gap == "usage_without_term"} == {"unknown", "enterprise support"}


def test_ingest_rejects_notes_only(run):
    rejects = audit.ingest_rejects(run.inputs.price_cells).collect()
    assert [(r.member, r.reason) for r in rejects] == [("notes.csv", "no_tenant")]


def test_second_prepaid_tenant_doubles(spark):
    run = BillingRun(golden_inputs(spark, prepaid_tenants=("40", "51", "52")), CONFIG)
    prepaid = [r.value for r in run.billable_usage.filter("event_type_name = 'Prepaid' AND customer_id = 'cB'")
               .collect()]
    assert sorted(prepaid) == [Decimal("165.00"), Decimal("165.00")]
    amounts = {r.tenant_id: r.amount for r in
               ledgers.prepaid_by_tenant(run.billable_usage, run.pruned_terms).collect()}
    assert amounts["52"] == Decimal("330.00")


def test_invoice_preview_nets_prepaid_customers_to_zero(run):
    from meterline.operators.rating import invoice_preview

    got = {(r.customer_id, r.invoice): (r.lines, r.charges, r.credits, r.total)
           for r in invoice_preview(run.billable_usage, run.first_rates).collect()}
    assert got == {
        ("cA", ""): (3, Decimal("205.88"), Decimal("-226.88"), Decimal("-21.00")),
        ("cA", "1"): (1, Decimal("21.00"), Decimal("0.00"), Decimal("21.00")),
        ("cB", "1"): (2, Decimal("150.00"), Decimal("-165.00"), Decimal("-15.00")),
        ("cB", ""): (1, Decimal("15.00"), Decimal("0.00"), Decimal("15.00")),
    }


def test_option_surcharge_from_roster(spark):
    import dataclasses

    config = dataclasses.replace(CONFIG, surcharge_from_roster=True)
    run = BillingRun(golden_inputs(spark), config)
    charges = {(r.customer_id, r.event_type_name): r.value for r in run.billable_usage.collect()
               if r.event_type_name in ("Enterprise Support", "Prepaid")}
    # cB has no price-book support term: its placeholder charges 5% of 165.00.
    assert charges[("cB", "Enterprise Support")] == Decimal("8.25")
    assert charges[("cA", "Enterprise Support")] == Decimal("20.63")
    assert charges[("cB", "Prepaid")] == Decimal("173.25")


def test_option_once_per_customer(spark):
    import dataclasses

    config = dataclasses.replace(CONFIG, once_per_customer=True)
    run = BillingRun(golden_inputs(spark, prepaid_tenants=("40", "51", "52")), config)
    prepaid = [r.value for r in run.billable_usage.filter("event_type_name = 'Prepaid' AND customer_id = 'cB'")
               .collect()]
    assert prepaid == [Decimal("165.00")]
    amounts = {r.tenant_id: r.amount for r in run.prepaid_by_tenant.collect()}
    assert amounts["52"] == Decimal("165.00")


def test_option_per_contract(spark):
    import dataclasses

    config = dataclasses.replace(CONFIG, per_contract=True)
    run = BillingRun(golden_inputs(spark), config)
    rated = {(r.contract_key, r.tenant_name): r.amount for r in run.rated_usage.filter("customer_id = 'cB'").collect()}
    assert rated == {("SFDC#002+SFDC#003", "Beta East"): Decimal("150"), ("SFDC#004", "Beta West"): Decimal("30")}
    prepaid = {r.customer_id: r.value for r in run.billable_usage.filter("event_type_name = 'Prepaid'").collect()}
    assert prepaid["cB"] == Decimal("180.00")
    commit = {(r.tenant_id, r.contract_name): r.amount for r in run.commit_consumption.collect()}
    assert commit[("51", "SFDC#002+SFDC#003")] == Decimal("150")
    assert commit[("52", "SFDC#004")] == Decimal("30")
