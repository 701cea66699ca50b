"""Who owns which tenant: the tenant crosswalk built from customer records.

A customer names its tenants in custom fields: the first non-empty ``Tenant ID``
field, taken whole, or else the first non-empty ``Account #`` field, which may
list several tenants joined by ``+``. When two customers claim a tenant the
later claim wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import strip_text, tenant_key

TENANT_FIELD = "Tenant ID"
ACCOUNT_FIELD = "Account #"


def _first_field(fields: Column, name: str, trimmed: bool) -> Column:
    def usable(f: Column) -> Column:
        value = strip_text(f["field_value"]) if trimmed else f["field_value"]
        return (f["field_name"] == name) & (value != "")

    return F.try_element_at(F.filter(fields, usable), F.lit(1))["field_value"]


def tenant_claims(customers: DataFrame) -> DataFrame:
    """Every (tenant, customer) claim with the claim's ord and list position.

    Values that are not tenant numbers are dropped. Repeated customer records
    claim again at their later position.
    """
    tenant_value = _first_field(F.col("custom_fields"), TENANT_FIELD, trimmed=True)
    account_value = _first_field(F.col("custom_fields"), ACCOUNT_FIELD, trimmed=False)
    values = (F.when(tenant_value.isNotNull(), F.array(tenant_value))
              .when(account_value.contains("+"), F.split(account_value, r"\+"))
              .when(account_value.isNotNull(), F.array(account_value))
              .otherwise(F.array().cast("array<string>")))
    exploded = customers.select("ord", "customer_id", F.posexplode(values).alias("pos", "value"))
    return (exploded
            .select(tenant_key(F.col("value")).alias("tenant_id"), "customer_id", "ord", "pos")
            .filter(F.col("tenant_id").isNotNull()))


def tenant_crosswalk(customers: DataFrame) -> DataFrame:
    """One row per claimed tenant: tenant_id, customer_id, first_ord, first_pos.

    The customer is that of the last claim (largest ord, then position); the
    first_* columns keep where the tenant entered the crosswalk.
    """
    at = F.struct("ord", "pos")
    return (tenant_claims(customers)
            .groupBy("tenant_id")
            .agg(F.max_by("customer_id", at).alias("customer_id"), F.min(at).alias("first"))
            .select("tenant_id", "customer_id",
                    F.col("first.ord").alias("first_ord"), F.col("first.pos").alias("first_pos")))


def primary_tenant(crosswalk: DataFrame) -> DataFrame:
    """Per customer, the tenant that entered the crosswalk last."""
    return (crosswalk.groupBy("customer_id")
            .agg(F.max_by("tenant_id", F.struct("first_ord", "first_pos")).alias("tenant_id")))


def tenant_claim_conflicts(customers: DataFrame) -> DataFrame:
    """Tenants claimed by two or more customers, the claimants in order and the winner."""
    at = F.struct("ord", "pos")
    per_claimant = (tenant_claims(customers)
                    .groupBy("tenant_id", "customer_id")
                    .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    return (per_claimant.groupBy("tenant_id")
            .agg(F.count("*").alias("claimants"),
                 F.sort_array(F.collect_list(F.struct("first", "customer_id"))).alias("ordered"),
                 F.max_by("customer_id", "last").alias("winner"))
            .filter(F.col("claimants") >= 2)
            .select("tenant_id",
                    F.transform("ordered", lambda x: x["customer_id"]).alias("customers"),
                    "winner"))
