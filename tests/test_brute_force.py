"""Queries without a SQL statement, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from meterline.plans import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()


def _events_of(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if isinstance(doc, list):
        return doc
    if not isinstance(doc, dict):
        return []
    for path in (("events",), ("data",), ("payload", "data"), ("items",)):
        node = doc
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        if isinstance(node, list) and node:
            return node
    for value in doc.values():
        if isinstance(value, list) and value:
            return value
    return []


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _decimal(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.000001"))


def _listed(spark, tables_dir):
    out = []
    pages = {(r.page_no, r.fetched_at, r.body) for r in _rows(spark, tables_dir, "event_pages")}
    for page_no, fetched_at, body in pages:
        for pos, e in enumerate(_events_of(body)):
            e = e if isinstance(e, dict) else {}

            def first(*keys):
                for k in keys:
                    if e.get(k) is not None:
                        return _text(e[k])
                return None

            out.append((page_no, fetched_at, pos, first("idempotencyKey", "idempotency_key"),
                        first("customerId", "customer_id"), first("datetime", "date"), first("eventTypeId"),
                        _decimal(e.get("value")), first("invoiceSplitKey")))
    return out


def test_flatten_event_pages(spark, tables_dir):
    expected = Counter(_listed(spark, tables_dir))
    got = Counter(tuple(r) for r in queries.flatten_event_pages(spark, tables_dir).collect())
    assert got == expected


def test_stored_event_totals(spark, tables_dir):
    listed = _listed(spark, tables_dir)
    latest, keyless = {}, []
    for row in listed:
        key = row[3]
        if key is None:
            keyless.append(row)
        elif key not in latest or (row[1], row[0], row[2]) > (latest[key][1], latest[key][0], latest[key][2]):
            latest[key] = row
    totals = defaultdict(lambda: [0, None])
    for row in list(latest.values()) + keyless:
        group = (row[4], row[6], row[5][:10] if row[5] is not None else None)
        totals[group][0] += 1
        if row[7] is not None:
            totals[group][1] = (totals[group][1] or Decimal(0)) + row[7]
    expected = {k: (n, v) for k, (n, v) in totals.items()}
    got = {(r.customer_id, r.event_type_id, r.day): (r.events, r.value)
           for r in queries.stored_event_totals(spark, tables_dir).collect()}
    assert got == expected


def test_retract_events(spark, tables_dir):
    start = dt.date(2025, 2, 1)
    counts = Counter()
    for row in _listed(spark, tables_dir):
        try:
            day = dt.date.fromisoformat(row[5][:10]) if row[5] and len(row[5]) >= 10 else None
        except ValueError:
            day = None
        if day is not None and row[5][4] == "-" and day >= start and row[3] is not None:
            counts[row[3]] += 1
    got = {r.idempotency_key: r.events for r in queries.retract_events(spark, tables_dir).collect()}
    assert got == dict(counts)


def test_linked_contract_groups(spark, tables_dir):
    keys = {r.contract_key for r in queries.usage_preaggregate(spark, tables_dir).collect()}
    keys |= {r.contract_name.upper() for r in queries.tag_price_files(spark, tables_dir).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key in keys:
        parts = [p for p in key.split("+") if p]
        for p in parts:
            parent.setdefault(p, p)
        for p in parts[1:]:
            a, b = find(parts[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for ref in parent:
        groups[find(ref)].append(ref)
    expected = {ref: (min(members), len(members)) for members in groups.values() for ref in members}
    got = {r.contract_ref: (r.group_ref, r.group_size) for r in queries.linked_contract_groups(spark, tables_dir).collect()}
    assert got == expected


def test_tenant_claim_conflicts(spark, tables_dir):
    claims = defaultdict(list)
    for r in _rows(spark, tables_dir, "customer_records"):
        fields = [(f.field_name, f.field_value) for f in r.custom_fields]
        tid = next((v for n, v in fields if n == "Tenant ID" and v is not None and v.strip() != ""), None)
        acct = next((v for n, v in fields if n == "Account #" and v is not None and v != ""), None)
        values = [tid] if tid is not None else (acct.split("+") if acct is not None and "+" in acct
                                                else [acct] if acct is not None else [])
        for pos, v in enumerate(values):
            try:
                key = str(int(Decimal(v.strip())))
            except (InvalidOperation, ValueError, AttributeError):
                continue
            claims[key].append(((r.ord, pos), r.customer_id))
    expected = {}
    for tenant, cs in claims.items():
        first = {}
        for at, cust in sorted(cs):
            first.setdefault(cust, at)
        if len(first) >= 2:
            expected[tenant] = (sorted(first, key=first.get), max(cs)[1])
    got = {r.tenant_id: (list(r.customers), r.winner) for r in queries.tenant_claim_conflicts(spark, tables_dir).collect()}
    assert got == expected
