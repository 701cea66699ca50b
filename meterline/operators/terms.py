"""Billing terms of the run: price-book terms seen in usage, the added support
and prepaid terms, their classes and the pruned set that is published.

Terms are ordered by (stage, term_ord): stage 0 for price-book terms, 1 for
added support terms and 2 for added prepaid terms; "first" and "last" term
always mean by that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions import decimal_or_null
from meterline.functions.dates import iso_date_text
from meterline.functions.numbers import RATE_TYPE
from meterline.operators.price_book import TERM_COLUMNS, catalog_lookup, period_columns

SUPPORT_NAME = "Enterprise Support"
PREPAID_NAME = "Prepaid"


def term_order() -> Column:
    """Order of run terms: stage, then term_ord."""
    return F.struct("stage", "term_ord")


def terms_with_usage(terms: DataFrame, usage_keys: DataFrame) -> DataFrame:
    """Price-book terms whose (tenant, lower-cased name, contract key) occurs in usage.

    ``usage_keys`` holds (tenant_id, sku_key, contract_key), for instance the
    usage pre-aggregate; the semi join never adds or multiplies terms.
    """
    keys = usage_keys.select("tenant_id", "sku_key", "contract_key")
    cond = ((terms["tenant_id"] == keys["tenant_id"])
            & (F.lower(terms["name"]) == keys["sku_key"])
            & (terms["contract_key"] == keys["contract_key"]))
    return terms.join(keys, cond, "left_semi")


def _added_terms(base_terms: DataFrame, roster_tenants: DataFrame, config: RunConfig, *,
                 stage: int, name: str, amount: str, recurring: bool,
                 event_to_track: Column) -> DataFrame:
    """Terms added for roster tenants that already have a price-book term.

    The customer comes from the tenant's first term; contract and net terms
    from that customer's first term over all its tenants.
    """
    tenant_owner = (base_terms.groupBy("tenant_id")
                    .agg(F.min_by("customer_id", "term_ord").alias("customer_id")))
    customer_first = (base_terms.filter(F.col("customer_id").isNotNull())
                      .groupBy("customer_id")
                      .agg(F.min_by(F.struct("contract_name", "contract_key", "net_payment_terms"),
                                    "term_ord").alias("first")))
    return (roster_tenants.join(tenant_owner, "tenant_id")
            .filter(F.col("customer_id").isNotNull())
            .join(customer_first, "customer_id")
            .select(
                F.lit(stage).alias("stage"),
                F.col("term_ord"),
                "customer_id",
                "tenant_id",
                F.col("first.contract_name").alias("contract_name"),
                F.col("first.contract_key").alias("contract_key"),
                F.lit(name).alias("name"),
                F.lit(amount).alias("amount_1"),
                F.col("first.net_payment_terms").alias("net_payment_terms"),
                event_to_track.alias("event_to_track"),
                F.lit("").alias("integration_item_id"),
                F.lit(recurring).alias("is_recurring"),
                *period_columns(config),
            ))


def support_event_type(event_types: DataFrame, config: RunConfig) -> Column:
    """The configured support event type, else the catalog's Enterprise Support entry."""
    if config.support_event_type is not None:
        return F.lit(config.support_event_type)
    lookup = catalog_lookup(event_types, case_sensitive=False, out="id")
    found = lookup.filter(F.col("catalog_name") == SUPPORT_NAME.lower()).select(F.max("id"))
    return F.coalesce(found.scalar(), F.lit(""))


def prepaid_event_type(event_types: DataFrame) -> Column:
    """Id of the first catalog entry named ``prepaid`` in any case, else ''."""
    first = (event_types.filter(F.lower("name") == PREPAID_NAME.lower())
             .select(F.min_by("id", "ord")))
    return F.coalesce(first.scalar(), F.lit(""))


def add_support_terms(base_terms: DataFrame, support_rows: DataFrame, event_types: DataFrame,
                      config: RunConfig) -> DataFrame:
    """One Enterprise Support placeholder (amount ``1``) per roster tenant with a term."""
    tenants = support_rows.groupBy("tenant_id").agg(F.min("ord").alias("term_ord"))
    return _added_terms(base_terms, tenants, config, stage=1, name=SUPPORT_NAME, amount="1",
                        recurring=False, event_to_track=support_event_type(event_types, config))


def add_prepaid_terms(base_terms: DataFrame, prepaid_tenants: DataFrame, event_types: DataFrame,
                      config: RunConfig) -> DataFrame:
    """One Prepaid term (amount ``-1``) per prepaid tenant with a term."""
    tenants = prepaid_tenants.select("tenant_id", F.col("first_ord").alias("term_ord"))
    return _added_terms(base_terms, tenants, config, stage=2, name=PREPAID_NAME, amount="-1",
                        recurring=True, event_to_track=prepaid_event_type(event_types))


def union_terms(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*TERM_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*TERM_COLUMNS))
    return out


def term_kind(name: Column, amount: Column) -> Column:
    """Class of a term by case-sensitive substring of its name.

    A support term whose amount text is exactly ``1`` is only a placeholder;
    ``1.0000`` from a price book is a real support term.
    """
    support = name.contains(SUPPORT_NAME)
    return (F.when(support & (amount == "1"), F.lit("placeholder"))
            .when(support, F.lit("support"))
            .when(name.contains(PREPAID_NAME), F.lit("prepaid"))
            .otherwise(F.lit("metered")))


def classify_terms(run_terms: DataFrame) -> DataFrame:
    """Run terms with a customer and a name, with their kind."""
    return (run_terms.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
                             & F.col("name").isNotNull() & (F.col("name") != ""))
            .withColumn("kind", term_kind(F.col("name"), F.col("amount_1"))))


def is_prepaid_name(name: Column) -> Column:
    """Case-insensitive prepaid test used when publishing and reporting; null is False."""
    return F.coalesce(F.lower(name).contains("prepaid"), F.lit(False))


def split_prepaid(run_terms: DataFrame) -> DataFrame:
    return run_terms.select("stage", "term_ord", is_prepaid_name(F.col("name")).alias("is_prepaid"))


def read_amount(c: Column) -> Column:
    """Term amount text as a decimal rate; empty or unreadable text is 0."""
    return F.coalesce(decimal_or_null(c, RATE_TYPE), F.lit(0).cast(RATE_TYPE))


def coerce_terms(run_terms: DataFrame) -> DataFrame:
    """Terms ready for delivery: typed amount, '' for null text, ISO date text.

    Dates may be typed (run terms) or text (terms read back from the CSV
    export); text dates are normalised to ``YYYY-MM-DD`` where readable.
    """
    types = dict(run_terms.dtypes)

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    def iso(c: str, out: str) -> Column:
        return iso_date_text(F.col(c), types[c]).alias(out)

    return run_terms.select(
        "stage", "term_ord", text("customer_id"), text("name"),
        read_amount(F.col("amount_1")).alias("amount"),
        text("net_payment_terms"), text("event_to_track"), text("integration_item_id"),
        iso("invoice_date", "start_date"), iso("revenue_start_date", "service_start"),
        iso("revenue_end_date", "service_end"), F.lit(1).alias("duration"),
    )


def prune_terms(run_terms: DataFrame, billable: DataFrame) -> DataFrame:
    """Run terms that are special or whose (customer, lower name) billable usage uses.

    Support and prepaid terms always stay. When there is no billable usage at
    all, every term stays; that test is a scalar subquery, not a join.
    """
    used = (billable.select("customer_id", F.lower("event_type_name").alias("used_name"))
            .filter(F.col("customer_id").isNotNull() & F.col("used_name").isNotNull())
            .distinct())
    lower_name = F.lower(F.col("name"))
    special = F.coalesce(lower_name.contains("enterprise support") | lower_name.contains("prepaid"),
                         F.lit(False))
    joined = run_terms.join(used, (run_terms["customer_id"] == used["customer_id"])
                            & (lower_name == used["used_name"]), "left")
    keep = special | used["used_name"].isNotNull() | ~billable.exists()
    return joined.filter(keep).select(*[run_terms[c] for c in TERM_COLUMNS])
