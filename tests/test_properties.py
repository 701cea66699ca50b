"""Property tests: random messy usage rows against a plain-Python statement of
the same rules, and conservation of meter through the run."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators import usage
from meterline.plans import queries

# Made-up cell values in the shapes usage exports are known to contain.
TENANTS = ["40", "040", " 40 ", "40.0", "40.9", "7", "7.0", "abc", "#N/A", None, "", " 41"]
NAMES = ["Prod", "prod", "Prod ", None, "Ünïcode"]
SKUS = ["Compute", "compute", "COMPUTE ", None, "Egress"]
METERS = ["1,234.50", "-3.1", "$5", " 7.2 ", "1.234e+01", "", "#N/A", "NaN", None, "0", "12.3456789"]
CONTRACTS = ["SFDC#1", "sfdc#1", " SFDC# 1 ", "SFDC#1 + SFDC#2", "SFDC#1 ", "", None]
FILES = ["a.csv", "b.csv", "c.csv"]

row = st.tuples(st.sampled_from(FILES), st.sampled_from(TENANTS), st.sampled_from(NAMES),
                st.sampled_from(SKUS), st.sampled_from(METERS), st.sampled_from(CONTRACTS),
                st.sampled_from(CONTRACTS))


def _is_space(ch: str) -> bool:
    return ch.isspace() or unicodedata.category(ch) == "Zs"


def _strip(text: str) -> str:
    start, end = 0, len(text)
    while start < end and _is_space(text[start]):
        start += 1
    while end > start and _is_space(text[end - 1]):
        end -= 1
    return text[start:end]


def _number(text):
    if text is None:
        return None
    try:
        value = Decimal(_strip(text))
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def tenant_key(text):
    value = _number(text)
    return None if value is None else str(int(value))


def contract_key(text):
    if text is None:
        return ""
    return "".join(ch for ch in text.upper() if not _is_space(ch) and not "\x1c" <= ch <= "\x1f")


def meter(text):
    value = _number(None if text is None else text.replace(",", ""))
    return Decimal(0) if value is None else value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def expected_preaggregate(rows):
    filled = defaultdict(lambda: [False, False])
    for f, _, _, _, _, c, s in rows:
        filled[f][0] |= c not in (None, "")
        filled[f][1] |= s not in (None, "")
    groups = {}
    for ord_, (f, t, n, sku, m, c, s) in enumerate(rows):
        key_t = tenant_key(t)
        if key_t is None:
            continue
        use_sfdc = not filled[f][0] and filled[f][1]
        key = (key_t, n, None if sku is None else sku.lower(), contract_key(s if use_sfdc else c))
        total, first, count = groups.get(key, (Decimal(0), ord_, 0))
        groups[key] = (total + meter(m), min(first, ord_), count + 1)
    return {k: (v[0], v[1], v[2]) for k, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_preaggregate_matches_plain_rules(spark, rows):
    landed = dt.datetime(2025, 2, 1)
    df = spark.createDataFrame(
        [(i, f, landed, t, n, sku, m, c, s) for i, (f, t, n, sku, m, c, s) in enumerate(rows)],
        "ord bigint, file_name string, landed_at timestamp, tenant_id string, tenant_name string, "
        "sku_name string, meter string, contract string, sfdc_ref string")
    got = {(r.tenant_id, r.tenant_name, r.sku_key, r.contract_key): (r.meter, r.first_ord, r.rows)
           for r in usage.usage_preaggregate(df).collect()}
    assert got == expected_preaggregate(rows)


def test_meter_is_conserved_through_billing(spark, sf001):
    rolled = queries.usage_rollup(spark, sf001).agg(F.sum("meter")).collect()[0][0]
    billed = queries.metered_usage(spark, sf001).agg(F.sum("value")).collect()[0][0]
    unbilled = (queries.coverage_gaps(spark, sf001).filter(F.col("gap") == "usage_without_term")
                .agg(F.sum("meter")).collect()[0][0])
    assert rolled == billed + unbilled
