"""Rating: billable metered rows, their charges, support surcharges and prepaid
drawdowns, and the billable usage table that unites them.

Every lookup side is reduced to one row per key (``min_by``/``max_by`` over
term order) before it is joined, so joins never multiply usage rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions import round_half_up
from meterline.functions.numbers import AMOUNT_TYPE, METER_TYPE, RATE_TYPE
from meterline.operators.terms import read_amount, term_order

BILLABLE_COLUMNS = ("customer_id", "event_type_id", "event_type_name", "datetime", "value",
                    "differentiator", "invoice")


def _run_date(config: RunConfig) -> Column:
    return F.lit(config.run_date).alias("datetime")


def match_terms(rollup: DataFrame, classified: DataFrame) -> DataFrame:
    """Every rollup group with its ``term``, null where no metered term bills it.

    The term is the last metered one on (customer, lower name, contract key).
    """
    last_term = (classified.filter(F.col("kind") == "metered")
                 .groupBy("customer_id", F.lower("name").alias("sku_key"), "contract_key")
                 .agg(F.max_by(F.struct("name", "event_to_track"), term_order()).alias("term")))
    return rollup.join(last_term, ["customer_id", "sku_key", "contract_key"], "left")


def metered_usage(matched: DataFrame, primary: DataFrame, split_keys: DataFrame, config: RunConfig) -> DataFrame:
    """Rollup groups that a metered term bills, with event type and invoice split key.

    The split key is looked up under the customer's primary tenant; a name only
    seen under another tenant gets '1'.
    """
    with_primary = matched.filter(F.col("term").isNotNull()).join(primary.withColumnRenamed("tenant_id", "primary_tenant"),
                               "customer_id", "left")
    keys = split_keys.withColumnRenamed("tenant_name", "split_name")
    with_split = with_primary.join(
        keys,
        (with_primary["primary_tenant"] == keys["tenant_id"])
        & with_primary["tenant_name"].eqNullSafe(keys["split_name"]),
        "left")
    return with_split.select(
        "sku_key", "contract_key", "tenant_name", "first_ord", "customer_id",
        F.col("term.event_to_track").alias("event_type_id"),
        F.col("term.name").alias("event_type_name"),
        _run_date(config),
        F.col("meter").cast(METER_TYPE).alias("value"),
        F.lit("").alias("differentiator"),
        F.coalesce(F.col("invoice"), F.lit("1")).alias("invoice"),
    )


def first_rates(classified: DataFrame, per_contract: bool = False) -> DataFrame:
    """Per (customer_id, name), and contract key with ``per_contract``: the rate
    of the first run term, 0 if unreadable."""
    keys = ["customer_id", "name"] + (["contract_key"] if per_contract else [])
    return (classified.groupBy(*keys)
            .agg(F.min_by("amount_1", term_order()).alias("amount_1"))
            .select(*keys, read_amount(F.col("amount_1")).alias("rate")))


def last_rates(terms: DataFrame) -> DataFrame:
    """Per (customer_id, name): the rate of the last term, 0 if unreadable."""
    return (terms.groupBy("customer_id", "name")
            .agg(F.max_by("amount_1", term_order()).alias("amount_1"))
            .select("customer_id", "name", read_amount(F.col("amount_1")).alias("rate")))


def _rate_join(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``rate`` by customer and name, and by contract key when the rates carry one."""
    r = rates.withColumnRenamed("customer_id", "rate_customer")
    cond = (rows["customer_id"] == r["rate_customer"]) & (rows["event_type_name"] == r["name"])
    if "contract_key" in rates.columns:
        r = r.withColumnRenamed("contract_key", "rate_contract")
        cond = ((rows["customer_id"] == r["rate_customer"]) & (rows["event_type_name"] == r["name"])
                & (rows["contract_key"] == r["rate_contract"]))
    joined = rows.join(r, cond, "left")
    return joined.withColumn("rate", F.coalesce(F.col("rate"), F.lit(0).cast(RATE_TYPE)))


def first_term_per_customer(terms: DataFrame) -> DataFrame:
    """Of each customer's terms, only the first by (stage, term_ord)."""
    first = terms.groupBy("customer_id").agg(F.min(term_order()).alias("first"))
    return (terms.join(first, "customer_id")
            .filter((F.col("stage") == F.col("first.stage")) & (F.col("term_ord") == F.col("first.term_ord")))
            .drop("first"))


def rate_usage(metered: DataFrame, rates: DataFrame) -> DataFrame:
    """Each metered row priced at its customer's first rate for the SKU name.

    Contract is ignored; ``amount = value * rate`` exactly, unrounded.
    """
    rated = _rate_join(metered, rates)
    return rated.select(
        "customer_id", "sku_key", "contract_key", "tenant_name", "value",
        F.col("rate").cast(RATE_TYPE).alias("rate"),
        (F.col("value") * F.col("rate")).cast(AMOUNT_TYPE).alias("amount"),
    )


def contract_split_keys(metered: DataFrame) -> DataFrame:
    """Per (customer, contract key): the split key of its first metered row."""
    return (metered.groupBy("customer_id", "contract_key")
            .agg(F.min_by("invoice", "first_ord").alias("invoice")))


def customer_metered_totals(rated: DataFrame) -> DataFrame:
    return rated.groupBy("customer_id").agg(F.sum("amount").cast(AMOUNT_TYPE).alias("metered_total"))


def _charge_invoice(terms: DataFrame, contract_keys: DataFrame) -> DataFrame:
    keys = contract_keys.withColumnRenamed("invoice", "contract_invoice")
    return (terms.join(keys, ["customer_id", "contract_key"], "left")
            .withColumn("invoice", F.coalesce("contract_invoice", F.lit("1"))))


def support_surcharge(classified: DataFrame, customer_pct: DataFrame, totals: DataFrame,
                      contract_keys: DataFrame, config: RunConfig) -> DataFrame:
    """One row per support term whose customer has pct > 0.

    value = customer's metered charges x pct, half-up to cents (0 without
    usage). Each support term of the customer gets the whole value, unless
    the run charges once per customer; with ``surcharge_from_roster`` a
    customer without a support term is charged on its placeholder.
    """
    support_terms = classified.filter(F.col("kind") == "support")
    if config.surcharge_from_roster:
        placeholders = (classified.filter(F.col("kind") == "placeholder")
                        .join(support_terms.select("customer_id").distinct(), "customer_id", "left_anti"))
        support_terms = support_terms.unionByName(placeholders)
    if config.once_per_customer:
        support_terms = first_term_per_customer(support_terms)
    support_terms = (support_terms.join(customer_pct.filter(F.col("pct") > 0), "customer_id")
                     .join(totals, "customer_id", "left"))
    # (28,10) x (9,6) is exact in 38 digits; the product is rounded once, to cents.
    base = F.coalesce(F.col("metered_total"), F.lit(0)).cast("decimal(28,10)")
    value = round_half_up(base * F.col("pct"), 2, METER_TYPE)
    charged = _charge_invoice(support_terms.withColumn("value", value), contract_keys)
    return charged.select(
        "stage", "term_ord", "pct", "customer_id", "contract_key",
        F.col("event_to_track").alias("event_type_id"), F.col("name").alias("event_type_name"),
        _run_date(config), "value", F.lit("").alias("differentiator"), "invoice",
    )


def prepaid_drawdown(classified: DataFrame, totals: DataFrame, surcharge: DataFrame,
                     rates: DataFrame, contract_keys: DataFrame, config: RunConfig) -> DataFrame:
    """One row per prepaid term: customer's metered charges plus its rated
    surcharge, half-up to cents. Never capped by a balance; every prepaid term
    of the customer gets the whole value."""
    rated_surcharge = (_rate_join(surcharge, rates)
                       .groupBy("customer_id")
                       .agg(F.sum(F.col("value") * F.col("rate")).alias("surcharge_total")))
    prepaid_terms = classified.filter(F.col("kind") == "prepaid")
    if config.once_per_customer:
        prepaid_terms = first_term_per_customer(prepaid_terms)
    prepaid_terms = (prepaid_terms
                     .join(totals, "customer_id", "left")
                     .join(rated_surcharge, "customer_id", "left"))
    base = (F.coalesce(F.col("metered_total"), F.lit(0)).cast("decimal(30,10)")
            + F.coalesce(F.col("surcharge_total"), F.lit(0)).cast("decimal(30,10)"))
    charged = _charge_invoice(prepaid_terms.withColumn("value", round_half_up(base, 2, METER_TYPE)),
                              contract_keys)
    return charged.select(
        "stage", "term_ord", "customer_id", "contract_key",
        F.col("event_to_track").alias("event_type_id"), F.col("name").alias("event_type_name"),
        _run_date(config), "value", F.lit("").alias("differentiator"), "invoice",
    )


def billable_detail(metered: DataFrame, surcharge: DataFrame, drawdown: DataFrame) -> DataFrame:
    """Billable usage with its grain: metered rows, then surcharges, then drawdowns."""
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_long = F.lit(None).cast("bigint")
    parts = [
        metered.select(*BILLABLE_COLUMNS, F.lit("metered").alias("kind"), "sku_key", "contract_key",
                       "tenant_name", null_int.alias("stage"), null_long.alias("term_ord")),
        surcharge.select(*BILLABLE_COLUMNS, F.lit("support").alias("kind"), null_str.alias("sku_key"),
                         "contract_key", null_str.alias("tenant_name"), "stage", "term_ord"),
        drawdown.select(*BILLABLE_COLUMNS, F.lit("prepaid").alias("kind"), null_str.alias("sku_key"),
                        "contract_key", null_str.alias("tenant_name"), "stage", "term_ord"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def billable_usage(detail: DataFrame) -> DataFrame:
    """The seven public columns of billable usage; rows may repeat."""
    return detail.select(*BILLABLE_COLUMNS)


def customer_charge_totals(metered: DataFrame, rated: DataFrame, surcharge: DataFrame,
                           drawdown: DataFrame) -> DataFrame:
    """Per customer: metered rows, metered charges (cents), surcharge and prepaid."""
    money = "decimal(20,2)"
    m = metered.groupBy("customer_id").agg(F.count("*").alias("metered_rows"))
    r = rated.groupBy("customer_id").agg(F.sum("amount").alias("metered_amount"))
    s = surcharge.groupBy("customer_id").agg(F.sum("value").alias("surcharge"))
    p = drawdown.groupBy("customer_id").agg(F.sum("value").alias("prepaid"))
    customers = (m.select("customer_id").unionByName(s.select("customer_id"))
                 .unionByName(p.select("customer_id")).distinct())
    out = (customers.join(m, "customer_id", "left").join(r, "customer_id", "left")
           .join(s, "customer_id", "left").join(p, "customer_id", "left"))
    return out.select(
        "customer_id",
        F.coalesce("metered_rows", F.lit(0)).cast("bigint").alias("metered_rows"),
        round_half_up(F.coalesce("metered_amount", F.lit(0)), 2, money).alias("metered"),
        F.coalesce("surcharge", F.lit(0)).cast(money).alias("surcharge"),
        F.coalesce("prepaid", F.lit(0)).cast(money).alias("prepaid"),
    )


def invoice_preview(billable: DataFrame, rates: DataFrame) -> DataFrame:
    """Each invoice the run will produce, per customer and split key.

    Lines are priced as the platform prices events: value x the customer's
    first rate for the name (prepaid drawdowns carry rate -1, so they are
    credits). Charges and credits are the positive and negative line amounts;
    each is rounded half-up to cents, as is the total.
    """
    money = "decimal(20,2)"
    priced = _rate_join(billable, rates).withColumn("amount", F.col("value") * F.col("rate"))
    per_invoice = priced.groupBy("customer_id", "invoice").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0))).alias("charges"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0))).alias("credits"),
        F.sum("amount").alias("total"))
    return per_invoice.select(
        "customer_id", "invoice", "lines",
        round_half_up(F.col("charges"), 2, money).alias("charges"),
        round_half_up(F.col("credits"), 2, money).alias("credits"),
        round_half_up(F.col("total"), 2, money).alias("total"))
