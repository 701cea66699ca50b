"""Support and prepaid rosters: which tenants buy support or prepaid credit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import support_fraction, tenant_key


def clean_support_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with a tenant key: ord, tenant_id, pct and the ambiguity flag.

    An unreadable percentage gives a null pct; the tenant still counts as on
    the roster. Repeated tenants keep all their rows.
    """
    pct, ambiguous = support_fraction(F.col("support_pct"))
    return (roster.select("ord", tenant_key(F.col("tenant_id")).alias("tenant_id"),
                          pct.alias("pct"), ambiguous.alias("ambiguous"))
            .filter(F.col("tenant_id").isNotNull()))


def clean_prepaid_roster(roster: DataFrame) -> DataFrame:
    """Distinct prepaid tenants with the ord where each was first listed."""
    return (roster.select(tenant_key(F.col("tenant_id")).alias("tenant_id"), "ord")
            .filter(F.col("tenant_id").isNotNull())
            .groupBy("tenant_id").agg(F.min("ord").alias("first_ord")))


def customer_support_pct(roster_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per customer, the pct of the last roster row with a pct over its tenants."""
    return (roster_rows.filter(F.col("pct").isNotNull())
            .join(crosswalk.select("tenant_id", "customer_id"), "tenant_id")
            .groupBy("customer_id").agg(F.max_by("pct", "ord").alias("pct")))
