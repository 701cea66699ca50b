"""Consumption reports and the two consumption ledgers.

Ledgers are stored tables that a run updates in place: prepaid consumption
adds the run's amount to each tenant's row; commit consumption writes the
run's amount into the run month's cell. Neither inserts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions import lenient_decimal, money_text, strip_text
from meterline.functions.numbers import AMOUNT_TYPE, MONEY_TYPE
from meterline.operators.rating import last_rates
from meterline.operators.terms import is_prepaid_name, read_amount, term_order

# Audit stamp written into ledger rows: yyyy-MM-dd HH:mm:ss.
STAMP_PY_FORMAT = "%Y-%m-%d %H:%M:%S"
MONTH_FORMAT = "MMM-yyyy"

# Amounts that runs posted to the ledgers; posted_at is the audit stamp.
PREPAID_POSTINGS = f"tenant_id string, amount {MONEY_TYPE}, posted_at string, run_date date"
COMMIT_POSTINGS = f"tenant_id string, contract_name string, amount {AMOUNT_TYPE}, posted_at string, run_date date"


def _last_term(pruned: DataFrame) -> DataFrame:
    return (pruned.groupBy("customer_id")
            .agg(F.max_by(F.struct("tenant_id", "contract_name"), term_order()).alias("last")))


def prepaid_by_tenant(billable: DataFrame, pruned: DataFrame) -> DataFrame:
    """Prepaid amount per tenant: each customer's prepaid rows summed under the
    tenant of its last pruned term."""
    per_customer = (billable.filter(is_prepaid_name(F.col("event_type_name")))
                    .groupBy("customer_id").agg(F.sum("value").alias("amount")))
    return (per_customer.join(_last_term(pruned), "customer_id")
            .groupBy(F.col("last.tenant_id").alias("tenant_id"))
            .agg(F.sum("amount").cast(MONEY_TYPE).alias("amount")))


def prepaid_by_term_tenant(detail: DataFrame, pruned: DataFrame) -> DataFrame:
    """Prepaid amount per tenant, each prepaid row under the tenant of the term
    it was charged on (rows without a term fall back to the customer's last term)."""
    rows = detail.filter(is_prepaid_name(F.col("event_type_name")))
    own = pruned.select("stage", "term_ord", F.col("tenant_id").alias("own_tenant"))
    attributed = (rows.join(own, ["stage", "term_ord"], "left")
                  .join(_last_term(pruned), "customer_id"))
    return (attributed.groupBy(F.coalesce("own_tenant", "last.tenant_id").alias("tenant_id"))
            .agg(F.sum("value").cast(MONEY_TYPE).alias("amount")))


def commit_consumption(billable: DataFrame, pruned: DataFrame) -> DataFrame:
    """Committed spend per (tenant, contract name): non-prepaid rows valued at the
    last rate and attributed to the customer's last pruned term."""
    rows = billable.filter(~is_prepaid_name(F.col("event_type_name")))
    rates = last_rates(pruned).withColumnRenamed("customer_id", "rate_customer")
    rated = rows.join(rates, (rows["customer_id"] == rates["rate_customer"])
                      & (rows["event_type_name"] == rates["name"]), "left")
    amount = (F.col("value") * F.coalesce(F.col("rate"), F.lit(0))).cast(AMOUNT_TYPE)
    per_customer = rated.groupBy("customer_id").agg(F.sum(amount).alias("amount"))
    return (per_customer.join(_last_term(pruned), "customer_id")
            .groupBy(F.col("last.tenant_id").alias("tenant_id"),
                     F.col("last.contract_name").alias("contract_name"))
            .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount")))


def commit_consumption_per_contract(metered: DataFrame, surcharge: DataFrame,
                                    classified: DataFrame) -> DataFrame:
    """Commit consumption where rate and attribution follow each row's own contract."""
    metered_terms = (classified.filter(F.col("kind") == "metered")
                     .groupBy("customer_id", "name", "contract_key")
                     .agg(F.max_by(F.struct("amount_1", "tenant_id", "contract_name"), term_order()).alias("t")))
    usage_part = (metered.join(metered_terms,
                               (metered["customer_id"] == metered_terms["customer_id"])
                               & (metered["event_type_name"] == metered_terms["name"])
                               & (metered["contract_key"] == metered_terms["contract_key"]))
                  .select(F.col("t.tenant_id").alias("tenant_id"), F.col("t.contract_name").alias("contract_name"),
                          (F.col("value") * read_amount(F.col("t.amount_1"))).alias("amount")))
    support_terms = classified.select("stage", "term_ord", "tenant_id", "contract_name", "amount_1")
    support_part = (surcharge.select("stage", "term_ord", "value").join(support_terms, ["stage", "term_ord"])
                    .select("tenant_id", "contract_name",
                            (F.col("value") * read_amount(F.col("amount_1"))).alias("amount")))
    return (usage_part.unionByName(support_part)
            .groupBy("tenant_id", "contract_name")
            .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount")))


def merge_prepaid_ledger(ledger: DataFrame, amounts: DataFrame, config: RunConfig,
                         already_posted: DataFrame | None = None) -> DataFrame:
    """Add each tenant's prepaid amount to its ledger rows; never insert rows.

    Tenants match as trimmed text. ``already_posted`` lists (tenant_id, run_date)
    postings applied before; those tenants are left unchanged, so applying a
    run twice adds once.
    """
    due = amounts
    if already_posted is not None:
        posted = already_posted.filter(F.col("run_date") == F.lit(config.run_date)).select("tenant_id")
        due = amounts.join(posted, "tenant_id", "left_anti")
    return apply_prepaid_postings(ledger, _stamped(due, config), config)


def _stamped(amounts: DataFrame, config: RunConfig) -> DataFrame:
    return amounts.withColumns({"posted_at": F.lit(config.now.strftime(STAMP_PY_FORMAT)), "run_date": F.lit(config.run_date)})


def apply_prepaid_postings(ledger: DataFrame, postings: DataFrame, config: RunConfig) -> DataFrame:
    """The ledger with the postings of all run dates added; `updated` marks rows that this run posted to."""
    due = postings.groupBy(F.col("tenant_id").alias("posting_tenant")).agg(
        F.sum("amount").alias("posting"), F.max("posted_at").alias("stamp"),
        F.bool_or(F.col("run_date") == F.lit(config.run_date)).alias("now_posted"))
    joined = ledger.join(due, strip_text(ledger["tenant_id"]) == due["posting_tenant"], "left")
    hit = F.col("posting").isNotNull()
    old = lenient_decimal(F.col("consumed"), "decimal(38,10)", drop="$,")
    new = {"consumed": money_text(old + F.col("posting")), "last_updated": F.col("stamp")}
    out = [F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in ledger.columns]
    return joined.select(*out, F.coalesce("now_posted", F.lit(False)).alias("updated"))


def prepaid_postings(ledger: DataFrame, amounts: DataFrame, config: RunConfig) -> DataFrame:
    """The postings of a run: (tenant_id, amount, posted_at, run_date) for tenants in the ledger."""
    matched = amounts.where("amount is not null").join(
        ledger.select(strip_text(F.col("tenant_id")).alias("tenant_id")).distinct(), "tenant_id", "left_semi")
    return _stamped(matched.select("tenant_id", "amount"), config)


def posting_changes(ledger: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per ledger row: what its tenant was posted before and after a correction, what is consumed now, and whether they differ."""
    none = F.lit(0).cast(MONEY_TYPE)
    sides = (before.select("tenant_id", F.col("amount").alias("posted"), none.alias("corrected"))
             .unionByName(after.select("tenant_id", none.alias("posted"), F.col("amount").alias("corrected"))))
    sums = sides.groupBy(F.col("tenant_id").alias("of")).agg(*(F.sum(side).cast(MONEY_TYPE).alias(side) for side in ("posted", "corrected")))
    rows = ledger.join(sums, strip_text(ledger["tenant_id"]) == sums["of"], "left").withColumns({side: F.coalesce(side, none) for side in ("posted", "corrected")})
    consumed = F.round(lenient_decimal(F.col("consumed"), "decimal(38,10)", drop="$,"), 2).cast(MONEY_TYPE)
    return rows.select("ord", "tenant_id", "posted", "corrected", consumed.alias("consumed"), (F.col("posted") != F.col("corrected")).alias("changed"))


def month_label(config: RunConfig) -> Column:
    return F.date_format(F.lit(config.run_date), MONTH_FORMAT)


def month_index(months: Column, label: Column) -> Column:
    """1-based index of the first month cell whose trimmed header equals the label, any case."""
    flags = F.transform(months, lambda m: F.coalesce(F.lower(strip_text(m["header"])) == F.lower(label),
                                                     F.lit(False)))
    return F.array_position(flags, True)


def merge_commit_ledger(ledger: DataFrame, amounts: DataFrame, config: RunConfig) -> DataFrame:
    """Write each (tenant, contract) amount into the run month's cell; never insert.

    Fails when no ledger row has a cell for the run month.
    """
    label = month_label(config)
    has_month = ledger.filter(month_index(F.col("months"), label) > 0).exists()
    guard = F.when(has_month, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("commit ledger has no column for "), label)))
    return apply_commit_postings(ledger.filter(guard), commit_postings(amounts, config), config)


def commit_postings(amounts: DataFrame, config: RunConfig) -> DataFrame:
    """The postings of a run: (tenant_id, contract_name, amount, posted_at, run_date)."""
    return _stamped(amounts.where("amount is not null").select("tenant_id", "contract_name", "amount"), config)


def apply_commit_postings(ledger: DataFrame, postings: DataFrame, config: RunConfig) -> DataFrame:
    """The ledger with each posting in its month's cell; `updated` marks rows that this run posted to.

    A month posted on several run dates takes the latest one's amount.
    """
    month = F.lower(F.date_format("run_date", MONTH_FORMAT))
    monthly = (postings.groupBy("tenant_id", "contract_name", month.alias("month"))
               .agg(F.max_by("amount", "run_date").alias("amount"), F.max("posted_at").alias("posted_at"),
                    F.bool_or(F.col("run_date") == F.lit(config.run_date)).alias("now_posted")))
    due = monthly.groupBy(F.col("tenant_id").alias("a_tenant"), F.col("contract_name").alias("a_contract")).agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(money_text(F.col("amount")).alias("value"), "posted_at", "now_posted")))).alias("posted"))
    joined = ledger.join(due, (strip_text(ledger["tenant_id"]) == due["a_tenant"])
                         & (strip_text(ledger["contract_name"]) == due["a_contract"]), "left")
    # Each cell with the key of its month; a header that comes again is no month of its own.
    headers = F.transform("months", lambda m: F.coalesce(F.lower(strip_text(m["header"])), F.lit("")))
    joined = joined.withColumn("headers", headers).withColumn("hits", F.map_filter("posted", lambda k, v: F.array_contains("headers", k)))

    def cell(m: Column, i: Column) -> Column:
        key = F.get(F.col("headers"), i)
        own = F.map_contains_key("hits", key) & (F.array_position("headers", key) == i + 1)
        return F.when(own, F.struct(m["header"].alias("header"), F.try_element_at("hits", key)["value"].alias("value"))).otherwise(m)

    new = {"months": F.transform("months", cell), "last_updated": F.array_max(F.transform(F.map_values("hits"), lambda v: v["posted_at"]))}
    changed = F.coalesce(F.size("hits") > 0, F.lit(False))
    out = [F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in ledger.columns]
    return joined.select(*out, F.coalesce(F.exists(F.map_values("hits"), lambda v: v["now_posted"]), F.lit(False)).alias("updated"))
