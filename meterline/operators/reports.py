"""Reports on a run: what rows cost, what nobody pays for, and prices, contracts and balances that need a look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import decimal_or_null, lenient_decimal, strip_text
from meterline.functions.numbers import AMOUNT_TYPE, METER_TYPE, MONEY_TYPE, RATE_TYPE
from meterline.operators.ledgers import month_index
from meterline.operators.rating import _rate_join
from meterline.operators.terms import PREPAID_NAME, SUPPORT_NAME, coerce_terms, read_amount, term_order
from meterline.operators.usage import PREAGG_KEYS, clean_usage_all

GROUP = ("customer_id", "sku_key", "contract_key", "tenant_name")


def _difference(one: str | Column, other: str | Column, places: str = "decimal(21,2)") -> Column:
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    return (one - other).cast(places)


def _same_group(rows: str, groups: str) -> Column:
    same = F.col(f"{rows}.tenant_name").eqNullSafe(F.col(f"{groups}.tenant_name"))
    for c in GROUP[:3]:
        same = same & (F.col(f"{rows}.{c}") == F.col(f"{groups}.{c}"))
    return same


# Usage --------------------------------------------------------------------
def usage_row_charges(usage: DataFrame, preaggregate: DataFrame, crosswalk: DataFrame, metered: DataFrame, rates: DataFrame) -> DataFrame:
    """Each usage row with its customer, invoice, rate and amount, or why it costs nothing.

    outcome is the first that applies: `no_tenant`, `unclaimed`, `no_term`,
    `no_meter` (counted as 0) and `billed`. Customers and prices are found once
    per group of the pre-aggregate, so the rows themselves are joined only once.
    """
    readable = decimal_or_null(F.translate("meter", ",", ""), METER_TYPE).isNotNull().alias("readable")
    priced = _rate_join(metered, rates).select(*GROUP, "event_type_name", "invoice", F.col("rate").cast(RATE_TYPE).alias("rate"))
    claimed = preaggregate.select(*PREAGG_KEYS).join(crosswalk.select("tenant_id", "customer_id"), "tenant_id")
    charges = claimed.alias("r").join(priced.alias("g"), _same_group("r", "g"), "left").select(
        *(F.col(f"r.{c}") for c in (*PREAGG_KEYS, "customer_id")), F.col("g.customer_id").isNotNull().alias("has_term"), "event_type_name", "invoice", "rate")
    same = [F.col(f"r.{c}") == F.col(f"c.{c}") for c in ("tenant_id", "contract_key")] + [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("tenant_name", "sku_key")]
    joined = clean_usage_all(usage, readable).alias("r").join(charges.alias("c"), same, "left")
    outcome = (F.when(F.col("r.tenant_id").isNull(), "no_tenant").when(F.col("customer_id").isNull(), "unclaimed")
               .when(~F.col("has_term"), "no_term").when(~F.col("readable"), "no_meter").otherwise("billed"))
    return joined.select("ord", outcome.alias("outcome"), "r.tenant_id", "customer_id", "event_type_name", "invoice", "rate",
                         F.coalesce(F.col("meter") * F.col("rate"), F.lit(0)).cast(AMOUNT_TYPE).alias("amount"))


def unbilled_revenue(preaggregate: DataFrame, crosswalk: DataFrame, metered: DataFrame, price_terms: DataFrame) -> DataFrame:
    """Usage that nobody is billed for, per tenant, SKU and contract, why, and its worth at prices agreed elsewhere.

    reason is `unclaimed` (no customer claims the tenant), `no_price` (the SKU is
    in none of the customer's price books) or `no_match` (priced for another
    contract or tenant only).
    """
    billed = metered.select("customer_id", "sku_key", "contract_key").distinct()
    claimed = preaggregate.select("tenant_id", "sku_key", "contract_key", "rows", "meter").join(crosswalk.select("tenant_id", "customer_id"), "tenant_id", "left")
    # Partitioned as the billed groups are, so usage is summed and compared with them after one shuffle.
    sums = (claimed.repartition("customer_id", "sku_key", "contract_key").groupBy("tenant_id", "sku_key", "contract_key", "customer_id")
            .agg(F.sum("rows").alias("rows"), F.sum("meter").cast(METER_TYPE).alias("meter")).join(billed, ["customer_id", "sku_key", "contract_key"], "left_anti"))
    prices = price_terms.where(~F.col("name").contains(SUPPORT_NAME) & ~F.col("name").contains(PREPAID_NAME)).withColumn("sku", F.lower("name"))

    def first_price(owner: str) -> DataFrame:
        first = prices.where(F.col(owner).isNotNull()).groupBy(F.lit(owner).alias("kind"), F.col(owner).alias("of"), "sku").agg(F.min_by(F.struct("amount_1"), "term_ord").alias("first"))
        return first.select("kind", "of", "sku", read_amount(F.col("first.amount_1")).alias("rate"))

    # Claimed usage is priced by its customer's terms, other usage by its tenant's.
    kind = F.when(F.col("customer_id").isNull(), "tenant_id").otherwise("customer_id")
    same = (kind == F.col("kind")) & (F.coalesce("customer_id", "tenant_id") == F.col("of")) & (F.col("sku_key") == F.col("sku"))
    sums = sums.join(first_price("customer_id").unionByName(first_price("tenant_id")), same, "left")
    rate = F.col("rate")
    reason = F.when(F.col("customer_id").isNull(), "unclaimed").when(rate.isNull(), "no_price").otherwise("no_match")
    return sums.select("tenant_id", "sku_key", "contract_key", "customer_id", reason.alias("reason"), "rows", "meter", rate.cast(RATE_TYPE).alias("rate"),
                       F.coalesce(F.col("meter") * rate, F.lit(0)).cast(AMOUNT_TYPE).alias("value"))


# Prices -------------------------------------------------------------------
def rate_conflicts(metered: DataFrame, rates: DataFrame, classified: DataFrame) -> DataFrame:
    """SKUs that a customer's contracts price differently, and what charging them all at the first rate gains or loses."""
    own = (classified.where("kind = 'metered'").groupBy(F.col("customer_id").alias("of"), F.col("name").alias("own_name"), F.col("contract_key").alias("own_contract"))
           .agg(F.min_by("amount_1", term_order()).alias("amount_1")))
    rows = _rate_join(metered, rates).join(own, (F.col("customer_id") == F.col("of")) & (F.col("event_type_name") == F.col("own_name")) & (F.col("contract_key") == F.col("own_contract")), "left")
    rows = rows.withColumn("own_rate", read_amount(F.col("amount_1")))
    sums = rows.groupBy("customer_id", "event_type_name").agg(
        F.count_distinct("contract_key").alias("contracts"), F.bool_or(F.col("rate") != F.col("own_rate")).alias("conflict"),
        *(F.sum((F.col("value") * F.col(rate)).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias(name) for name, rate in (("charged", "rate"), ("own_contract", "own_rate"))))
    return sums.where("conflict").drop("conflict").withColumn("difference", _difference("charged", "own_contract", AMOUNT_TYPE))


def price_audit(classified: DataFrame, price_rows: DataFrame, metered: DataFrame, allowance: float) -> tuple[DataFrame, DataFrame]:
    """(wrong, unchecked): prices used that do not follow from list price and discount.

    `wrong` holds prices more than `allowance` away from list price x (1 -
    discount), with what customers were charged and what they should have been.
    `unchecked` holds prices whose list price or discount cannot be read.
    """
    first = classified.groupBy("customer_id", "name").agg(F.min_by(F.struct("stage", "term_ord", "amount_1"), term_order()).alias("t"))
    rate = read_amount(F.col("t.amount_1")).cast(RATE_TYPE).alias("rate")
    used = metered.groupBy("customer_id", F.col("event_type_name").alias("name")).agg(F.sum("value").alias("quantity"))
    prices = first.join(used, ["customer_id", "name"]).where("t.stage = 0").select("customer_id", F.col("name").alias("event_type_name"), F.col("t.term_ord").alias("term_ord"), rate, "quantity")
    list_price = decimal_or_null(F.translate("on_demand_rate", ",", ""), "decimal(20,8)")
    number = decimal_or_null(F.translate("disc", ",%", ""), "decimal(16,8)")
    discount = F.when(F.coalesce(F.trim("disc"), F.lit("")) == "", F.lit(0).cast("decimal(16,8)")).when(F.col("disc").contains("%"), number / 100).otherwise(number)
    book = price_rows.select(F.col("ord").alias("term_ord"), "archive", "member", "net_rate", F.round(list_price * (1 - discount), 6).cast("decimal(20,6)").alias("expected_rate"))
    rows = prices.join(book, "term_ord")
    charged, expected = (F.round(F.col("quantity") * F.col(c), 2).cast(MONEY_TYPE) for c in ("rate", "expected_rate"))
    wrong = rows.where(F.abs(F.col("rate") - F.col("expected_rate")) > F.lit(str(allowance)).cast("decimal(16,6)")).select(
        "customer_id", "event_type_name", "term_ord", "archive", "member", "net_rate", "rate", "expected_rate", charged.alias("charged"), expected.alias("expected"), _difference(charged, expected).alias("difference"))
    return wrong, rows.where("expected_rate is null").select("customer_id", "event_type_name", "term_ord", "archive", "member", "net_rate", "rate")


def publish_check(events: DataFrame, pruned: DataFrame) -> DataFrame:
    """Usage events that no billing obligation prices (`unpriced`), or `several` do, per customer and event type."""
    used = events.groupBy("customer_id", F.coalesce("event_type_id", F.lit("")).alias("event_type_id")).agg(F.count("*").alias("events"), F.sum("value").cast(METER_TYPE).alias("quantity"))
    offered = (coerce_terms(pruned).where("event_to_track != ''").groupBy(F.col("customer_id").alias("of"), "event_to_track")
               .agg(F.count("*").alias("offers"), F.min("amount").alias("lowest"), F.max("amount").alias("highest")))
    joined = used.join(offered, (F.col("customer_id") == F.col("of")) & (F.col("event_type_id") == F.col("event_to_track")), "left")
    return joined.withColumn("obligations", F.coalesce("offers", F.lit(0)).cast("long")).where("obligations != 1").select(
        "customer_id", "event_type_id", F.when(F.col("obligations") == 0, "unpriced").otherwise("several").alias("problem"), "events", "quantity", "obligations", "lowest", "highest")


# Contracts and ledgers ----------------------------------------------------
def duplicate_contracts(contracts: DataFrame, totals: DataFrame) -> DataFrame:
    """Contracts of one customer and name that exist more than once: which one to keep, delete, or empty first.

    The contract listed first is the one that publishing uses.
    """
    listed = contracts.groupBy("customer_id", "name", "contract_id").agg(F.min("ord").alias("ord"))
    sets = listed.groupBy(F.col("customer_id").alias("of"), F.col("name").alias("same")).agg(F.count("*").alias("twins"), F.min("ord").alias("first")).where("twins > 1")
    rows = (listed.join(sets, F.col("customer_id").eqNullSafe(F.col("of")) & F.col("name").eqNullSafe(F.col("same")))
            .join(totals.select("customer_id", "contract_id", "n", "total"), ["customer_id", "contract_id"], "left"))
    invoices = F.coalesce("n", F.lit(0)).cast("long")
    action = F.when(F.col("ord") == F.col("first"), "keep").when(invoices == 0, "delete").otherwise("move")
    return rows.select("customer_id", "name", "contract_id", invoices.alias("invoices"), F.coalesce("total", F.lit(0)).cast(MONEY_TYPE).alias("total"), action.alias("action"))


def _money_or_null(text: Column) -> Column:
    """Ledger text as an amount: `$` and commas do not count; null if it is no number."""
    return F.round(decimal_or_null(F.translate(text, "$,", ""), "decimal(38,10)"), 2).cast(MONEY_TYPE)


def prepaid_balances(ledger: DataFrame) -> DataFrame:
    """What is left of each prepaid ledger row, and whether more was used than bought."""
    rows = ledger.select("ord", "tenant_id", _money_or_null(F.col("purchased")).alias("purchased"),
                         F.round(lenient_decimal(F.col("consumed"), "decimal(38,10)", drop="$,"), 2).cast(MONEY_TYPE).alias("consumed"))
    rows = rows.withColumn("remaining", _difference("purchased", "consumed"))
    return rows.withColumn("overdrawn", F.coalesce(F.col("remaining") < 0, F.lit(False)))


def commit_month_change(consumption: DataFrame, ledger: DataFrame, previous_month: Column) -> DataFrame:
    """Each contract's consumption beside the month before in the commit ledger; in_ledger is false where there is no row to post it to."""
    rows = ledger.groupBy(strip_text(F.col("tenant_id")).alias("of"), strip_text(F.col("contract_name")).alias("same")).agg(F.min_by("months", "ord").alias("months"))
    joined = consumption.join(rows, (F.col("tenant_id") == F.col("of")) & (F.col("contract_name") == F.col("same")), "left")
    place = month_index(F.col("months"), previous_month)
    cell = F.when(place > 0, F.get("months", (place - 1).cast("int"))["value"])
    amount, previous = F.round("amount", 2).cast(MONEY_TYPE), _money_or_null(cell)
    return joined.select("tenant_id", "contract_name", amount.alias("amount"), F.col("of").isNotNull().alias("in_ledger"), previous.alias("previous"), _difference(amount, previous).alias("change"))
