"""Reports against plain versions over the run's own tables, and the tables that queries write beside their result."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from meterline.plans import queries
from meterline.plans.billing_run import BillingRun


@pytest.fixture(scope="module")
def run(spark, sf001):
    return BillingRun.shared(spark, sf001)


def _number(text: str | None, drop: str = "$,") -> Decimal | None:
    try:
        value = Decimal((text or "").translate({ord(c): None for c in drop}).strip())
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def _cents(value: Decimal | None) -> Decimal | None:
    return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_every_usage_row_has_one_charge(spark, sf001, run):
    rows = queries.usage_row_charges(spark, sf001).collect()
    assert sorted(r.ord for r in rows) == sorted(r.ord for r in run.inputs.usage_readings.select("ord").collect())
    assert {r.outcome for r in rows} == {"no_tenant", "unclaimed", "no_term", "no_meter", "billed"}
    sums = Counter()
    for r in rows:
        sums[(r.customer_id, r.event_type_name)] += r.amount
        assert (r.rate is None) == (r.outcome in ("no_tenant", "unclaimed", "no_term"))
    names = {(r.customer_id, r.sku_key, r.contract_key, r.tenant_name): r.event_type_name for r in run.metered_usage.collect()}
    charged = Counter()
    for r in run.rated_usage.collect():
        charged[(r.customer_id, names[(r.customer_id, r.sku_key, r.contract_key, r.tenant_name)])] += r.amount
    assert {k: v for k, v in sums.items() if v} == {k: v for k, v in charged.items() if v}


def test_unbilled_and_billed_usage_are_all_usage(spark, sf001, run):
    rows = queries.unbilled_revenue(spark, sf001).collect()
    charges = Counter(r.outcome for r in queries.usage_row_charges(spark, sf001).select("outcome").collect())
    assert sum(r.rows for r in rows if r.reason == "unclaimed") == charges["unclaimed"]
    assert sum(r.rows for r in rows if r.reason != "unclaimed") == charges["no_term"]
    prices = defaultdict(dict)
    for t in run.formatted_terms.orderBy("term_ord").collect():
        if t.name and "Enterprise Support" not in t.name and "Prepaid" not in t.name:
            for owner in {("customer", t.customer_id), ("tenant", t.tenant_id)}:
                prices[owner].setdefault(t.name.lower(), _number(t.amount_1, "") or Decimal(0))
    for r in rows:
        rate = prices[("customer", r.customer_id) if r.customer_id else ("tenant", r.tenant_id)].get(r.sku_key)
        assert r.rate == rate and r.value == r.meter * (rate or 0)
        assert r.reason == ("unclaimed" if not r.customer_id else "no_price" if rate is None else "no_match")


def test_rate_conflicts(spark, sf001, run):
    own = {}
    for t in run.classified_terms.orderBy("stage", "term_ord").collect():
        if t.kind == "metered":
            own.setdefault((t.customer_id, t.name, t.contract_key), _number(t.amount_1, "") or Decimal(0))
    rates = {(r.customer_id, r.sku_key, r.contract_key, r.tenant_name): r.rate for r in run.rated_usage.collect()}
    sums = defaultdict(lambda: [set(), Decimal(0), Decimal(0), False])
    for m in run.metered_usage.collect():
        rate, right = rates[(m.customer_id, m.sku_key, m.contract_key, m.tenant_name)], own.get((m.customer_id, m.event_type_name, m.contract_key), Decimal(0))
        s = sums[(m.customer_id, m.event_type_name)]
        s[0].add(m.contract_key)
        s[1:] = s[1] + m.value * rate, s[2] + m.value * right, s[3] or rate != right
    expected = {(*k, len(s[0]), s[1], s[2], s[1] - s[2]) for k, s in sums.items() if s[3]}
    assert expected and {tuple(r) for r in queries.rate_conflicts(spark, sf001).collect()} == expected


def test_price_audit(spark, sf001, run):
    used, first = Counter(), {}
    for m in run.metered_usage.collect():
        used[(m.customer_id, m.event_type_name)] += m.value
    for t in run.classified_terms.orderBy("stage", "term_ord").collect():
        first.setdefault((t.customer_id, t.name), t)
    book, expected = {p.ord: p for p in run.price_rows.collect()}, set()
    for key, quantity in used.items():
        term = first[key]
        row, rate = book[term.term_ord], _number(term.amount_1, "") or Decimal(0)
        listed, off = _number(row.on_demand_rate, ","), _number(row.disc, ",%") if (row.disc or "").strip() else Decimal(0)
        if listed is None or off is None:
            continue
        right = (listed * (1 - (off / 100 if "%" in (row.disc or "") else off))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if abs(rate - right) > Decimal("0.005"):
            charged, due = _cents(quantity * rate), _cents(quantity * right)
            expected.add((*key, term.term_ord, row.archive, row.member, row.net_rate, rate, right, charged, due, charged - due))
    assert expected and {tuple(r) for r in queries.price_audit(spark, sf001).collect()} == expected


def test_publish_check(spark, sf001, run):
    offers, events = defaultdict(list), defaultdict(list)
    for t in run.pruned_terms.collect():
        if t.event_to_track:
            offers[(t.customer_id, t.event_to_track)].append(_number(t.amount_1, "") or Decimal(0))
    for e in queries.usage_event_outbox(spark, sf001).collect():
        events[(e.customer_id, e.event_type_id or "")].append(e.value)
    expected = {(*k, "several" if offers[k] else "unpriced", len(v), sum(v), len(offers[k]), min(offers[k], default=None), max(offers[k], default=None))
                for k, v in events.items() if len(offers[k]) != 1}
    assert expected and {tuple(r) for r in queries.publish_check(spark, sf001).collect()} == expected


def test_duplicate_contracts(spark, sf001, run):
    sets, totals = defaultdict(dict), {(r.customer_id, r.contract_id): (r.n, r.total) for r in queries.invoice_totals(spark, sf001).collect()}
    for c in run.inputs.contract_records.orderBy("ord").collect():
        sets[(c.customer_id, c.name)].setdefault(c.contract_id, len(sets[(c.customer_id, c.name)]))
    expected = set()
    for (customer, name), ids in sets.items():
        for contract, place in ids.items() if len(ids) > 1 else ():
            n, total = totals.get((customer, contract), (0, Decimal(0)))
            expected.add((customer, name, contract, n, total, "keep" if not place else "move" if n else "delete"))
    assert expected and {tuple(r) for r in queries.duplicate_contracts(spark, sf001).collect()} == expected


def test_balances_and_monthly_change(spark, sf001, run):
    posted = {r.tenant_id: r.amount for r in run.prepaid_by_tenant.collect()}
    expected = set()
    for r in run.inputs.prepaid_ledger.collect():
        bought, used = _cents(_number(r.purchased)), _cents((_number(r.consumed) or Decimal(0)) + posted.get((r.tenant_id or "").strip(), 0))
        expected.add((r.ord, r.tenant_id, bought, used, None if bought is None else bought - used, bought is not None and bought < used))
    assert {tuple(r) for r in queries.prepaid_balances(spark, sf001).collect()} == expected

    ledger, expected = {}, set()
    for r in run.inputs.commit_ledger.orderBy("ord").collect():
        ledger.setdefault(((r.tenant_id or "").strip(), (r.contract_name or "").strip()), r.months)
    for r in run.commit_consumption.collect():
        months = ledger.get((r.tenant_id, r.contract_name))
        before = _cents(next((_number(m.value) for m in months or () if (m.header or "").strip().lower() == "jan-2025"), None))
        expected.add((r.tenant_id, r.contract_name, _cents(r.amount), months is not None, before, None if before is None else _cents(r.amount) - before))
    assert {tuple(r) for r in queries.commit_month_change(spark, sf001).collect()} == expected


def test_options_change_only_what_they_say(spark, sf001):
    plain, more = ({tuple(r) for r in q(spark, sf001).collect()} for q in (queries.support_surcharge, queries.support_surcharge_from_roster))
    assert plain <= more and not {r[3] for r in plain} & {r[3] for r in more - plain}
    every, once = (q(spark, sf001).collect() for q in (queries.prepaid_drawdown, queries.prepaid_drawdown_once_per_customer))
    first = {}
    for r in sorted(every, key=lambda r: (r.stage, r.term_ord)):
        first.setdefault(r.customer_id, tuple(r))
    assert {tuple(r) for r in once} == set(first.values())


@pytest.mark.parametrize(("query", "tables"), [
    ("clean_usage", ["rejects"]), ("ingest_rejects", ["rejects"]), ("contract_outbox", ["requests"]), ("obligation_outbox", ["requests", "rejects"]),
    ("usage_event_outbox", ["requests"]), ("prepaid_settlement", ["events", "rejects"]), ("price_audit", ["wrong", "unchecked"]),
    ("merge_prepaid_ledger", ["prepaid_ledger", "prepaid_postings"]), ("merge_commit_ledger", ["commit_ledger", "commit_postings"]),
    ("retract_events", ["outbox/retraction", "rejects/retraction", "stored_events"])])
def test_queries_write_their_tables(spark, sf001, scratch, monkeypatch, query, tables):
    monkeypatch.setattr(queries, "scratch_path", lambda *_: scratch)
    rows = getattr(queries, query)(spark, sf001).count()
    written = {name: spark.read.parquet(os.path.join(scratch, name)).count() for name in tables}
    if query == "clean_usage":
        assert rows + written["rejects"] == spark.read.parquet(f"{sf001}/usage_readings.parquet").count() and written["rejects"]
    else:
        assert written[tables[0]] == rows
