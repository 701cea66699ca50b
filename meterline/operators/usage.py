"""Metered usage: cleansing, the one pre-aggregate of the fact table, rollups
and invoice split keys.

Usage is the only table that grows with the business. It is scanned once and
aggregated map-side by (tenant, tenant name, SKU key, contract key) before any
shuffle, as each file's contract column is broadcast to its rows; every later usage step reads that pre-aggregate, so hot tenants are
absorbed by partial aggregation and no window ever runs over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import contract_key, lenient_decimal, sku_key, tenant_key
from meterline.functions.numbers import METER_TYPE
from meterline.plans.storage import scratch_path, write_and_read

CONTRACT = "contract"
SFDC_REF = "sfdc_ref"
# Hashes of repeated rows that every executor can hold; more are joined by a shuffle.
BROADCAST_HASHES = 10_000_000
PREAGG_KEYS = ("tenant_id", "tenant_name", "sku_key", "contract_key")


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _choose(n_contract: Column, n_sfdc: Column) -> Column:
    return (F.when(n_contract > 0, F.lit(CONTRACT))
            .when(n_sfdc > 0, F.lit(SFDC_REF))
            .otherwise(F.lit(CONTRACT)))


def choose_contract_column(usage: DataFrame) -> DataFrame:
    """Per usage file: which column holds the contract reference.

    The choice is made for the whole file: ``contract`` if any row fills it,
    else ``sfdc_ref`` if any row fills that, else ``contract``. Re-landed copies
    of a file count as the same file.
    """
    counts = usage.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(_filled(CONTRACT)).alias("n_contract"),
        F.count_if(_filled(SFDC_REF)).alias("n_sfdc"),
    )
    choice = _choose(F.col("n_contract"), F.col("n_sfdc"))
    return counts.select(
        "file_name", choice.alias("contract_column"), "rows",
        F.when(choice == CONTRACT, F.col("n_contract")).otherwise(F.col("n_sfdc")).alias("filled"),
    )


def _usage_columns(contract_raw: Column) -> list[Column]:
    return [
        tenant_key(F.col("tenant_id")).alias("tenant_id"),
        "tenant_name",
        sku_key(F.col("sku_name")).alias("sku_key"),
        contract_key(contract_raw).alias("contract_key"),
        lenient_decimal(F.col("meter")).alias("meter"),
    ]


def clean_usage_all(usage: DataFrame, *more: Column) -> DataFrame:
    """Every usage row normalised, including rows without a tenant key (null), with `more` columns of the raw row."""
    choice = choose_contract_column(usage).select("file_name", "contract_column")
    contract_raw = F.when(F.col("contract_column") == SFDC_REF, F.col(SFDC_REF)).otherwise(F.col(CONTRACT))
    return usage.join(F.broadcast(choice), "file_name").select("ord", "file_name", *_usage_columns(contract_raw), *more)


def clean_usage(usage: DataFrame) -> DataFrame:
    """Usage rows with a tenant key: ord, file_name, tenant_id, tenant_name,
    sku_key, contract_key and a numeric meter (bad meters count 0)."""
    return clean_usage_all(usage).filter(F.col("tenant_id").isNotNull())


def keyed_usage_rows(usage: DataFrame) -> DataFrame:
    """Usage rows with a tenant key: tenant_id, sku_key and meter only.

    For statistics that do not depend on the contract column, so they skip the
    per-file contract choice.
    """
    return (usage.select(tenant_key(F.col("tenant_id")).alias("tenant_id"),
                         sku_key(F.col("sku_name")).alias("sku_key"),
                         lenient_decimal(F.col("meter")).alias("meter"))
            .filter(F.col("tenant_id").isNotNull()))


def usage_rejects(usage: DataFrame) -> DataFrame:
    """Usage rows that have no tenant key, with the reason."""
    return (usage.filter(tenant_key(F.col("tenant_id")).isNull())
            .select("ord", "file_name", "tenant_id",
                    F.lit("no_tenant_key").alias("reason")))


def file_contract_aggregate(usage: DataFrame) -> DataFrame:
    """First phase of the pre-aggregate: raw rows combined by their raw text.

    Groups by file and the raw tenant, name, SKU and both contract cells, so
    the only per-row work is parsing the meter; every key is derived later,
    once per group instead of once per row.
    """
    return usage.groupBy("file_name", "tenant_id", "tenant_name", "sku_name", CONTRACT, SFDC_REF).agg(
        F.sum(lenient_decimal(F.col("meter"))).alias("meter"),
        F.min("ord").alias("first_ord"),
        F.count("*").alias("rows"),
    )


def file_choice_from_groups(fine: DataFrame) -> DataFrame:
    """Each file's contract column, from first-phase groups (as streams keep them)."""
    return (fine.groupBy("file_name")
            .agg(_choose(F.count_if(_filled(CONTRACT)), F.count_if(_filled(SFDC_REF))).alias("contract_column")))


def finish_preaggregate(fine: DataFrame, choice: DataFrame) -> DataFrame:
    """Second phase: apply each file's contract column, derive keys, combine again.

    ``choice`` has one row per file (file_name, contract_column) and is
    broadcast: a join that measures both sides first would shuffle all groups,
    with their texts, only to learn that files are few.
    """
    chosen = F.when(F.col("contract_column") == SFDC_REF, F.col(SFDC_REF)).otherwise(F.col(CONTRACT))
    keyed = fine.join(F.broadcast(choice.select("file_name", "contract_column")), "file_name").select(
        tenant_key(F.col("tenant_id")).alias("tenant_id"), "tenant_name",
        sku_key(F.col("sku_name")).alias("sku_key"), contract_key(chosen).alias("contract_key"),
        "meter", "first_ord", "rows")
    return add_preaggregates(keyed.filter(F.col("tenant_id").isNotNull()))


def add_preaggregates(parts: DataFrame) -> DataFrame:
    """One pre-aggregate from the rows of several."""
    return parts.groupBy(*PREAGG_KEYS).agg(
        F.sum("meter").cast(METER_TYPE).alias("meter"),
        F.min("first_ord").alias("first_ord"),
        F.sum("rows").alias("rows"))


def usage_preaggregate(usage: DataFrame) -> DataFrame:
    """Sum of meter, first ord and row count per (tenant_id, tenant_name, sku_key, contract_key).

    Each file's contract-column choice comes from a light aggregate of three
    columns and is broadcast to the raw rows, so they are combined by their keys
    before the only shuffle of usage. Combining them by their raw text per file
    first would shuffle nearly every row: few rows of a file are alike. A
    tenant, file or SKU holding a third of all rows costs one partial row per
    task and group.
    """
    rows = usage.select("file_name", "tenant_id", "tenant_name", "sku_name", CONTRACT, SFDC_REF,
                        lenient_decimal(F.col("meter")).alias("meter"), F.col("ord").alias("first_ord"), F.lit(1).cast("long").alias("rows"))
    return finish_preaggregate(rows, choose_contract_column(usage))


def usage_preaggregate_since(usage: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The pre-aggregate of all usage beside that of the usage landed by ``cutoff``, after one shuffle.

    `meter`, `first_ord` and `rows` are those of all usage, `early_*` those as of
    the cutoff; a side without usage in a group has 0 `rows`. A file whose later
    rows change its contract column has its rows keyed once for each side.
    """
    landed = F.col("landed_at") <= F.lit(cutoff)
    counts = [F.count_if(side & _filled(c)) for side in (F.lit(True), landed) for c in (CONTRACT, SFDC_REF)]
    files = usage.groupBy("file_name").agg(_choose(*counts[:2]).alias("now"), _choose(*counts[2:]).alias("then"))
    same = F.col("now") == F.col("then")
    sides = F.array(F.struct(F.col("now").alias("contract_column"), F.lit(True).alias("is_now"), same.alias("is_then")),
                    F.struct(F.col("then").alias("contract_column"), F.lit(False).alias("is_now"), F.lit(True).alias("is_then")))
    choice = files.select("file_name", F.inline(F.slice(sides, 1, F.when(same, 1).otherwise(2))))
    chosen = F.when(F.col("contract_column") == SFDC_REF, F.col(SFDC_REF)).otherwise(F.col(CONTRACT))
    rows = (usage.join(F.broadcast(choice), "file_name")
            .select(*_usage_columns(chosen), "ord", "is_now", (F.col("is_then") & F.coalesce(landed, F.lit(False))).alias("is_then"))
            .filter(F.col("tenant_id").isNotNull() & (F.col("is_now") | F.col("is_then"))))

    def totals(side: str, prefix: str) -> list[Column]:
        return [F.sum(F.when(F.col(side), F.col("meter"))).cast(METER_TYPE).alias(f"{prefix}meter"),
                F.min(F.when(F.col(side), F.col("ord"))).alias(f"{prefix}first_ord"), F.count_if(F.col(side)).alias(f"{prefix}rows")]

    return rows.groupBy(*PREAGG_KEYS).agg(*totals("is_now", ""), *totals("is_then", "early_"))


def preaggregate_side(both: DataFrame, prefix: str = "") -> DataFrame:
    """One side of `usage_preaggregate_since`: all usage, or with ``early_`` that as of the cutoff."""
    return both.where(F.col(f"{prefix}rows") > 0).select(*PREAGG_KEYS, *(F.col(f"{prefix}{c}").alias(c) for c in ("meter", "first_ord", "rows")))


def resolve_usage_customers(clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Clean usage rows of claimed tenants, with their customer."""
    return clean.join(crosswalk.select("tenant_id", "customer_id"), "tenant_id").select(
        "ord", "tenant_id", "customer_id")


def usage_rollup(preagg: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per (customer_id, sku_key, contract_key, tenant_name): meter, first_ord, rows.

    Tenant id is not in the key: a customer's tenants merge where their
    names agree. Zero and negative totals stay. Rows are partitioned by the
    keys that terms are matched on, so matching them needs no second shuffle;
    few groups of the pre-aggregate merge, so combining them first saves little.
    """
    return (preagg.join(crosswalk.select("tenant_id", "customer_id"), "tenant_id")
            .repartition("customer_id", "sku_key", "contract_key")
            .groupBy("customer_id", "sku_key", "contract_key", "tenant_name")
            .agg(F.sum("meter").cast(METER_TYPE).alias("meter"),
                 F.min("first_ord").alias("first_ord"),
                 F.sum("rows").alias("rows")))


def invoice_split_keys(preagg: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per claimed tenant, its usage names numbered by first appearance.

    The first name gets '' (the main invoice), the next '1', then '2'. The
    window runs over distinct names per tenant, never over raw rows.
    """
    names = (preagg.join(crosswalk.select("tenant_id"), "tenant_id", "left_semi")
             .groupBy("tenant_id", "tenant_name").agg(F.min("first_ord").alias("first_ord")))
    n = F.row_number().over(Window.partitionBy("tenant_id").orderBy("first_ord")) - 1
    return names.select("tenant_id", "tenant_name",
                        F.when(n == 0, F.lit("")).otherwise(n.cast("string")).alias("invoice"))


def late_usage_files(usage: DataFrame, cutoff: str) -> DataFrame:
    """Landings after ``cutoff`` (ISO text with offset): rows, distinct tenant
    keys and the meter their keyed rows add."""
    late = usage.filter(F.col("landed_at") > F.lit(cutoff).cast("timestamp"))
    key = tenant_key(F.col("tenant_id"))
    return late.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("rows"),
        F.count_distinct(key).alias("tenants"),
        F.coalesce(F.sum(F.when(key.isNotNull(), lenient_decimal(F.col("meter")))),
                   F.lit(0)).cast(METER_TYPE).alias("meter"),
    )


def repeated_usage_rows(usage: DataFrame) -> DataFrame:
    """Groups of usage rows equal as text in every column but ord and landed_at.

    Hashes of the rows are counted first, so only rows whose hash occurs again
    are shuffled with their texts. Their texts decide: rows that merely share a
    hash are told apart.
    """
    cols = ["file_name", "tenant_id", "tenant_name", "sku_name", "meter", "contract", "sfdc_ref"]
    hashes = usage.groupBy(F.xxhash64(*cols).alias("hash")).agg(F.count("*").alias("n")).where("n >= 2").select("hash")
    hashes = write_and_read(hashes, scratch_path(usage.sparkSession, "repeated-hashes"))
    if hashes.count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    return (usage.withColumn("hash", F.xxhash64(*cols)).join(hashes, "hash", "left_semi").groupBy(*cols)
            .agg(F.count("*").alias("copies"),
                 F.size(F.collect_set("landed_at")).cast("long").alias("landings"),
                 F.min("ord").alias("first_ord"))
            .filter(F.col("copies") >= 2))
