"""Scalar rules and small table operators on hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions import contract_key, lenient_decimal, rate_text, support_fraction, tenant_key
from meterline.operators import events, identity, ledgers, price_book, publishing, usage


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_tenant_key(spark):
    got = _one_col(spark, ["40.0", "040", " 40 ", "40.9", " 40", None, "abc", "#N/A", "-3.5", ""], tenant_key)
    assert got == ["40", "40", "40", "40", "40", None, None, None, "-3", None]


def test_contract_key(spark):
    got = _one_col(spark, ["sfdc#001", " SFDC#001 ", "SFDC#1 + SFDC#2", "SFDC#1 +SFDC#2", "", None, "B+A"],
                   contract_key)
    assert got == ["SFDC#001", "SFDC#001", "SFDC#1+SFDC#2", "SFDC#1+SFDC#2", "", "", "B+A"]


def test_meter(spark):
    got = _one_col(spark, ["1,234.5", "$5", None, "-3", " 7.2 ", "1.234e+01", "NaN", "#N/A", "", "0"],
                   lambda c: lenient_decimal(c))
    assert got == [Decimal(x) for x in ["1234.5", "0", "0", "-3", "7.2", "12.34", "0", "0", "0", "0"]]


def test_rate_text(spark):
    got = _one_col(spark, ["0.12345", None, "#REF!", "1,200.50", "1", "$3.5000", " 2 "], rate_text)
    assert got == ["0.1235", "", "#REF!", "1200.5000", "1.0000", "$3.5000", "2.0000"]


def test_support_fraction(spark):
    df = spark.createDataFrame([(v,) for v in ["50", "50%", "0.5", "1%", "x", "15 %", "0", "0.5%", None]], "s string")
    pct, amb = support_fraction(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(pct, amb).collect()]
    assert got == [(Decimal("0.5"), False), (Decimal("0.5"), False), (Decimal("0.5"), False),
                   (Decimal("1"), True), (None, False), (Decimal("0.15"), False), (Decimal("0"), False),
                   (Decimal("0.5"), True), (None, False)]


def test_member_names(spark):
    names = ["40_A.csv", "7_A_SFDC#1 + SFDC#2.csv", "51-Beta_SFDC#002+SFDC#003 (1).csv",
             "price_by_sku_52_Beta_sfdc#004.xlsx", "dir/40_A_SFDC#9.csv", "notes.csv", "40_A.CSV",
             "__MACOSX/._40_A.csv", "x/._40_A.csv", "040_A_SFDC#5.xls"]
    df = spark.createDataFrame([(n,) for n in names], "member string")
    got = df.select("member", price_book.is_price_member(F.col("member")).alias("ok"),
                    price_book.member_tenant(F.col("member")).alias("t"),
                    price_book.member_contract(F.col("member")).alias("c")).collect()
    assert [(r.ok, r.t, r.c) for r in got] == [
        (True, "40", ""), (True, "7", "SFDC#2"), (True, "51", "SFDC#002+SFDC#003"),
        (True, "52", "sfdc#004"), (True, "40", "SFDC#9"), (True, None, ""), (False, "40", ""),
        (False, None, ""), (False, None, ""), (True, "40", "SFDC#5")]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "ord bigint, archive string, member string, row_no int, "
                                       "header array<string>, cells array<string>, read_error string")


def test_conform_renames_all_headers_and_rejects_missing(spark):
    full = ["sku name", "Category", "SKU Description", "Unit of Measure", "On-Demand Rate", "Disc", "Net Rate",
            "TERM", "Notes"]
    no_disc = ["Category", "SKU Name", "SKU Description", "Unit of Measure", "On-Demand Rate", "NET RATE", "Terms"]
    cells = _cells(spark, [
        (0, "a.zip", "40_A_SFDC#1.csv", 0, full, ["Compute", "Cloud", "d", "h", "1", "0%", "0.5", "30", "n"], None),
        (1, "a.zip", "41_B.csv", 0, no_disc, ["Cloud", "Egress", "d", "h", "1", "2", "45"], None),
        (2, "a.zip", "42_C.csv", -1, [], [], "bad zip member"),
        (3, "b.zip", None, -1, [], [], "not a zip"),
    ])
    rows = price_book.conform_price_book(cells).collect()
    assert [(r.sku_name, r.category, r.net_rate, r.net_terms, r.tenant_id) for r in rows] == [
        ("Compute", "Cloud", "0.5", "30", "40")]
    from meterline.operators.audit import ingest_rejects
    rejects = sorted((r.archive, r.member, r.reason, r.detail) for r in ingest_rejects(cells).collect())
    assert rejects == [("a.zip", "41_B.csv", "missing_columns", "Disc"),
                       ("a.zip", "42_C.csv", "unreadable_member", "bad zip member"),
                       ("b.zip", None, "unreadable_archive", "not a zip")]


def _usage(spark, rows):
    landed = dt.datetime(2025, 2, 1)
    return spark.createDataFrame(
        [(i, f, landed, t, "n", "sku", m, c, s) for i, (f, t, m, c, s) in enumerate(rows)],
        "ord bigint, file_name string, landed_at timestamp, tenant_id string, tenant_name string, "
        "sku_name string, meter string, contract string, sfdc_ref string")


def test_contract_column_is_chosen_per_file(spark):
    u = _usage(spark, [("f1", "1", "1", "C1", "S1"), ("f1", "1", "1", None, "S2"),
                       ("f2", "1", "1", None, "S3"), ("f2", "1", "1", "", "S4"),
                       ("f3", "1", "1", None, None)])
    choice = {r.file_name: (r.contract_column, r.rows, r.filled) for r in usage.choose_contract_column(u).collect()}
    assert choice == {"f1": ("contract", 2, 1), "f2": ("sfdc_ref", 2, 2), "f3": ("contract", 1, 0)}
    keys = {r.ord: r.contract_key for r in usage.clean_usage(u).collect()}
    assert keys == {0: "C1", 1: "", 2: "S3", 3: "S4", 4: ""}


def test_preaggregate_matches_clean_rows_and_rejects(spark):
    u = _usage(spark, [("f1", "40", "1,000", "A", None), ("f1", "40.0", "$5", "a", None),
                       ("f1", "abc", "7", "A", None), ("f1", None, "7", "A", None), ("f2", " 040", "-3", "a ", None)])
    pre = usage.usage_preaggregate(u).collect()
    assert [(r.tenant_id, r.contract_key, r.meter, r.rows, r.first_ord) for r in pre] == [
        ("40", "A", Decimal("997"), 3, 0)]
    assert sorted(r.ord for r in usage.usage_rejects(u).collect()) == [2, 3]


def _customers(spark, rows):
    return spark.createDataFrame(rows, "ord bigint, customer_id string, display_name string, "
                                       "custom_fields array<struct<field_name:string,field_value:string>>")


def test_crosswalk_claims(spark):
    customers = _customers(spark, [
        (0, "c1", "One", [("Tenant ID", "10"), ("Account #", "11 + 12")]),
        (1, "c2", "Two", [("Tenant ID", " "), ("Account #", "12 +13+")]),
        (2, "c3", "Three", [("Tenant ID", ""), ("Tenant ID", "20 + 21")]),
        (3, "c1", "One again", [("Tenant ID", "10")]),
    ])
    xwalk = {r.tenant_id: (r.customer_id, r.first_ord, r.first_pos)
             for r in identity.tenant_crosswalk(customers).collect()}
    assert xwalk == {"10": ("c1", 0, 0), "12": ("c2", 1, 0), "13": ("c2", 1, 1)}
    primary = {r.customer_id: r.tenant_id for r in identity.primary_tenant(
        identity.tenant_crosswalk(customers)).collect()}
    assert primary == {"c1": "10", "c2": "13"}


def test_claim_conflicts(spark):
    customers = _customers(spark, [(0, "c1", "", [("Tenant ID", "10")]), (1, "c2", "", [("Tenant ID", "10")]),
                                   (2, "c1", "", [("Tenant ID", "10")]), (3, "c3", "", [("Tenant ID", "11")])])
    got = [(r.tenant_id, list(r.customers), r.winner) for r in identity.tenant_claim_conflicts(customers).collect()]
    assert got == [("10", ["c1", "c2"], "c1")]


def test_split_keys_count_unbilled_names(spark):
    pre = spark.createDataFrame([("1", "main", 5), ("1", "unbilled", 7), ("1", "second", 9), ("1", None, 11),
                                 ("2", "x", 1)],
                                "tenant_id string, tenant_name string, first_ord bigint")
    xwalk = spark.createDataFrame([("1", "c1")], "tenant_id string, customer_id string")
    keys = {(r.tenant_id, r.tenant_name): r.invoice for r in usage.invoice_split_keys(pre, xwalk).collect()}
    assert keys == {("1", "main"): "", ("1", "unbilled"): "1", ("1", "second"): "2", ("1", None): "3"}


def test_delivery_status_is_per_row(spark):
    pruned = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (0, 4)], "stage int, term_ord bigint")
    requests = spark.createDataFrame([(0, 1, "k1"), (0, 2, "k2"), (0, 4, "k4")],
                                     "stage int, term_ord bigint, request_key string")
    receipts = spark.createDataFrame(
        [("obligation", "k1", 201, '{"payload":{"id":"bt-1"}}'), ("obligation", "k2", 400, '{"message":"no"}')],
        "kind string, request_key string, status_code int, body string")
    got = {r.term_ord: (r.push_status, r.push_error, r.billing_term_id)
           for r in publishing.attach_delivery_status(pruned, requests, receipts).collect()}
    assert got == {1: ("SUCCESS", "", "bt-1"), 2: ("FAILED", "no", ""), 3: ("NOT_SENT", "", ""),
                   4: ("PENDING", "", "")}


def test_commit_ledger_month_header_variants_and_missing(spark):
    months = "array<struct<header:string,value:string>>"
    ledger = spark.createDataFrame([(0, "old", "SFDC#1", " 40", [("Jan-2025", "1"), (" feb-2025 ", "2")])],
                                   f"ord bigint, last_updated string, contract_name string, tenant_id string, "
                                   f"months {months}")
    amounts = spark.createDataFrame([("40", "SFDC#1", Decimal("12.345"))],
                                    "tenant_id string, contract_name string, amount decimal(38,10)")
    row = ledgers.merge_commit_ledger(ledger, amounts, RunConfig()).collect()[0]
    assert [m.value for m in row.months] == ["1", "12.35"] and row.updated
    march = RunConfig(run_date=dt.date(2025, 3, 1))
    with pytest.raises(Exception, match="no column"):
        ledgers.merge_commit_ledger(ledger, amounts, march).collect()


def test_event_pages_of_every_shape(spark):
    # Made-up listing pages in each envelope the platform is known to return.
    bodies = [
        '{"events":[{"idempotencyKey":"a","customerId":"c","datetime":"2025-02-01T07:00:00Z","value":1}]}',
        '{"data":[{"idempotency_key":"b","customer_id":"c","date":"2025-02-02","value":"2.5"}],"events":[]}',
        '{"success":true,"payload":{"data":[{"idempotencyKey":"c","value":"x"}],"totalItems":1}}',
        '{"items":[{"idempotencyKey":"d","eventTypeId":"e1","invoiceSplitKey":"1"}]}',
        '{"meta":{"page":1},"results":[{"idempotencyKey":"e"}]}',
        '[{"idempotencyKey":"f"},{"value":3}]',
        '{}',
    ]
    pages = spark.createDataFrame([(i, dt.datetime(2025, 2, 3), b) for i, b in enumerate(bodies)] +
                                  [(0, dt.datetime(2025, 2, 3), bodies[0])],
                                  "page_no bigint, fetched_at timestamp, body string")
    rows = events.flatten_event_pages(pages).orderBy("page_no", "pos").collect()
    assert [(r.page_no, r.pos, r.idempotency_key) for r in rows] == [
        (0, 0, "a"), (1, 0, "b"), (2, 0, "c"), (3, 0, "d"), (4, 0, "e"), (5, 0, "f"), (5, 1, None)]
    assert rows[1].datetime == "2025-02-02" and rows[1].value == Decimal("2.5")
    assert rows[2].value is None and rows[3].invoice_split_key == "1" and rows[6].value == Decimal("3")


def test_retraction_filter_always_applies(spark):
    listed = spark.createDataFrame(
        [("k1", "2025-01-30T07:00:00Z"), ("k2", "2025-02-01"), (None, "2025-02-05"), ("k3", None), ("k4", "bad")],
        "idempotency_key string, datetime string")
    listed = listed.select(F.lit(0).cast("bigint").alias("page_no"), F.current_timestamp().alias("fetched_at"),
                           F.lit(0).alias("pos"), "idempotency_key", F.lit("c").alias("customer_id"), "datetime",
                           F.lit("e").alias("event_type_id"), F.lit(None).cast("decimal(20,6)").alias("value"),
                           F.lit(None).cast("string").alias("invoice_split_key"))
    retract, rejects, remaining = events.retract_events(listed, dt.date(2025, 2, 1))
    assert [r.idempotency_key for r in retract.collect()] == ["k2"]
    assert rejects.count() == 1
    assert sorted(str(r.idempotency_key) for r in remaining.collect()) == ["None", "k1", "k3", "k4"]
    none = events.retract_events(listed, dt.date(2030, 1, 1))[0]
    assert none.count() == 0


def test_date_text(spark):
    from meterline.functions.dates import normalize_date_text

    got = _one_col(spark, ["01/02/2024", "13/02/2024", "2024-1-5", "31-12-2024", "", None, "2024/3/9", "soon"],
                   normalize_date_text)
    assert got == ["2024-01-02", "2024-02-13", "2024-01-05", "31-12-2024", None, None, "2024-03-09", "soon"]


def test_coerce_terms_from_text_dates(spark):
    from meterline.operators.terms import coerce_terms

    terms = spark.createDataFrame(
        [(0, 1, None, "Compute", "#REF!", None, "e", None, "01/02/2025", "2025-02-01", "2025-3-3")],
        "stage int, term_ord bigint, customer_id string, name string, amount_1 string, net_payment_terms string, "
        "event_to_track string, integration_item_id string, invoice_date string, revenue_start_date string, "
        "revenue_end_date string")
    row = coerce_terms(terms).collect()[0]
    assert (row.customer_id, row.amount, row.net_payment_terms, row.integration_item_id) == ("", Decimal("0"), "", "")
    assert (row.start_date, row.service_start, row.service_end, row.duration) == (
        "2025-01-02", "2025-02-01", "2025-03-03", 1)


def test_oversized_support_percentage_is_null(spark):
    assert _one_col(spark, ["150000", "10%"], lambda c: support_fraction(c)[0])[0] is None


def test_any_success_of_a_retried_request_wins(spark):
    receipts = spark.createDataFrame(
        [("usage_event", "k1", 500, ""), ("usage_event", "k1", 201, ""), ("obligation", "o1", 500, "{}"), ("obligation", "o1", 201, '{"id": "t1"}')],
        "kind string, request_key string, status_code int, body string")
    sent = receipts.select("kind", "request_key").distinct()
    assert {(r.kind, r.succeeded, r.outcome) for r in publishing.delivery_summary(sent, receipts).collect()} == {
        ("usage_event", 1, "all"), ("obligation", 1, "all")}
    pruned = spark.createDataFrame([(0, 1, "Compute")], "stage int, term_ord bigint, name string")
    requests = spark.createDataFrame([(0, 1, "o1")], "stage int, term_ord bigint, request_key string")
    status = publishing.attach_delivery_status(pruned, requests, receipts).first()
    assert (status.push_status, status.push_error, status.billing_term_id) == ("SUCCESS", "", "t1")
    ids = spark.createDataFrame([(0, 1, "c1")], "stage int, term_ord bigint, contract_id string")
    events_ = spark.createDataFrame([("k1",)], "idempotency_key string")
    settlements = spark.createDataFrame([], "request_key string, contract_id string")
    assert [r.contract_id for r in publishing.contracts_to_close(pruned, ids, events_, settlements, receipts).collect()] == ["c1"]
    unsent = events_.union(spark.createDataFrame([("k2",)], "idempotency_key string"))
    assert publishing.contracts_to_close(pruned, ids, unsent, settlements, receipts).count() == 0


def test_long_chain_of_contracts_is_one_group(spark):
    from meterline.operators.contract_links import linked_contract_groups

    keys = spark.createDataFrame([(f"C{i:03}+C{i + 1:03}",) for i in range(40)], "key string")
    assert {(r.group_ref, r.group_size) for r in linked_contract_groups(keys).collect()} == {("C000", 41)}


def test_every_run_term_is_delivered_and_marked(spark, sf001):
    from meterline.plans import queries

    stages = (queries.terms_with_usage, queries.add_support_terms, queries.add_prepaid_terms)
    expected = sum(stage(spark, sf001).count() for stage in stages)
    assert queries.coerce_terms(spark, sf001).count() == queries.split_prepaid(spark, sf001).count() == expected
