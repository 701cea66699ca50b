"""A small hand-traced billing month: inputs and the results worked out by hand.

All names, ids and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from meterline.config import RunConfig
from meterline.sources.tables import BillingInputs

CONFIG = RunConfig(run_date=dt.date(2025, 2, 1), support_event_type="eS",
                   now=dt.datetime(2025, 2, 2, 9, 30, 0))

HEADER = ["Category", "SKU Name", "SKU Description", "Unit of Measure", "On-Demand Rate", "Disc",
          "NET RATE", "Net Terms"]
HEADER_TERMS = HEADER[:-1] + ["Terms"]


def _row(sku: str, rate: str, terms: str) -> list[str | None]:
    return ["Cloud", sku, f"{sku} usage", "Unit", rate, "0%", rate, terms]


# (member, header, rows); the archive is the same for all.
MEMBERS = [
    ("40_Acme_SFDC#001.csv", HEADER, [_row("Compute", "0.12345", "30"), _row("Egress", "2", "30"),
                                      _row("Idle", "9", "30"), _row("Enterprise Support", "1", "30")]),
    ("51-Beta_SFDC#002+SFDC#003 (1).csv", HEADER_TERMS, [_row("Compute", "1.5", "45")]),
    ("price_by_sku_52_Beta_SFDC#004.csv", HEADER, [_row("Compute", "3", "60")]),
    ("notes.csv", ["Note"], [["just notes"]]),
    ("__MACOSX/._40_Acme_SFDC#001.csv", HEADER, [_row("Compute", "0.1", "30")]),
]

USAGE = [
    ("40", "Acme Prod", "compute", "1,000", "sfdc#001"),
    ("40", "Acme Prod", "COMPUTE", "500", "SFDC#001"),
    ("40", "Acme Dev", "Egress", "10.5", "SFDC#001"),
    ("40", "Acme Prod", "Enterprise Support", "1", "SFDC#001"),
    ("51", "Beta East", "Compute", "100", "SFDC#002 + SFDC#003"),
    ("52", "Beta West", "Compute", "10", "SFDC#004"),
    ("99", "Ghost", "Compute", "5", "SFDC#009"),
    ("40", "Acme Prod", "Unknown", "7", "SFDC#001"),
]

# (customer, event type, name, value, invoice), in any order.
EXPECTED_BILLABLE = {
    ("cA", "eC", "Compute", Decimal("1500"), ""),
    ("cA", "eE", "Egress", Decimal("10.5"), "1"),
    ("cB", "eC", "Compute", Decimal("100"), "1"),
    ("cB", "eC", "Compute", Decimal("10"), ""),
    ("cA", "eS", "Enterprise Support", Decimal("20.63"), ""),
    ("cA", "eP", "Prepaid", Decimal("226.88"), ""),
    ("cB", "eP", "Prepaid", Decimal("165.00"), "1"),
}

# (customer, tenant, name, amount_1, contract_name, net terms) of the pruned terms.
EXPECTED_TERMS = {
    ("cA", "40", "Compute", "0.1235", "SFDC#001", "30"),
    ("cA", "40", "Egress", "2.0000", "SFDC#001", "30"),
    ("cA", "40", "Enterprise Support", "1.0000", "SFDC#001", "30"),
    ("cB", "51", "Compute", "1.5000", "SFDC#002+SFDC#003", "45"),
    ("cB", "52", "Compute", "3.0000", "SFDC#004", "60"),
    ("cA", "40", "Enterprise Support", "1", "SFDC#001", "30"),
    ("cB", "51", "Enterprise Support", "1", "SFDC#002+SFDC#003", "45"),
    ("cA", "40", "Prepaid", "-1", "SFDC#001", "30"),
    ("cB", "51", "Prepaid", "-1", "SFDC#002+SFDC#003", "45"),
}


def golden_inputs(spark: SparkSession, prepaid_tenants: tuple[str, ...] = ("40", "51")) -> BillingInputs:
    cells = []
    ord_ = 0
    for member, header, rows in MEMBERS:
        for i, cells_row in enumerate(rows):
            cells.append((ord_, "prices.zip", member, i, header, cells_row, None))
            ord_ += 1
    price_cells = spark.createDataFrame(
        cells, "ord bigint, archive string, member string, row_no int, header array<string>, "
               "cells array<string>, read_error string")
    landed = dt.datetime(2025, 2, 1, 6, 0, 0)
    usage = spark.createDataFrame(
        [(i, "usage.csv", landed, t, n, s, m, c, None) for i, (t, n, s, m, c) in enumerate(USAGE)],
        "ord bigint, file_name string, landed_at timestamp, tenant_id string, tenant_name string, "
        "sku_name string, meter string, contract string, sfdc_ref string")
    field = "array<struct<field_name:string,field_value:string>>"
    customers = spark.createDataFrame(
        [(0, "cA", "Acme", [("Tenant ID", "40")]), (1, "cB", "Beta", [("Account #", "51 + 52")])],
        f"ord bigint, customer_id string, display_name string, custom_fields {field}")
    event_types = spark.createDataFrame(
        [(0, "eC", "compute"), (1, "eE", "Egress"), (2, "eS", "Enterprise Support"), (3, "eP", "Prepaid")],
        "ord bigint, id string, name string")
    items = spark.createDataFrame([(0, "iC", "Compute"), (1, "iE", "egress")], "ord bigint, id string, name string")
    support = spark.createDataFrame(
        [(0, "Acme Prod", "40", "EU", "Gold", "10%"), (1, "Beta East", "51", "EU", "Gold", "5%")],
        "ord bigint, tenant_name string, tenant_id string, region string, support_tier string, "
        "support_pct string")
    prepaid = spark.createDataFrame([(i, "2024-12-01", t, None) for i, t in enumerate(prepaid_tenants)],
                                    "ord bigint, date_modified string, tenant_id string, note string")
    prepaid_ledger = spark.createDataFrame(
        [(0, "2025-01-02 10:00:00", "40", "Acme", "SFDC#001", "5000", "2024-01-01", "2025-12-31", "$1,000.00")],
        "ord bigint, last_updated string, tenant_id string, tenant_name string, contract_name string, "
        "purchased string, start_date string, end_date string, consumed string")
    months = "array<struct<header:string,value:string>>"
    commit_ledger = spark.createDataFrame(
        [(0, "2025-01-02", "SFDC#001", "40", [("Jan-2025", "4"), ("Feb-2025", "5")]),
         (1, "2025-01-02", "SFDC#004", "52", [("Jan-2025", "6"), ("Feb-2025", "7")])],
        f"ord bigint, last_updated string, contract_name string, tenant_id string, months {months}")
    contracts = spark.createDataFrame([], "ord bigint, contract_id string, customer_id string, name string, "
                                          "status string, created_at timestamp")
    invoices = spark.createDataFrame([], "invoice_id string, customer_id string, contract_id string, "
                                         "total decimal(20,2), issued_on string, status string")
    return BillingInputs(usage_readings=usage, price_cells=price_cells, customer_records=customers,
                         event_types=event_types, integration_items=items, support_roster=support,
                         prepaid_roster=prepaid, invoice_records=invoices, contract_records=contracts,
                         prepaid_ledger=prepaid_ledger, commit_ledger=commit_ledger)
