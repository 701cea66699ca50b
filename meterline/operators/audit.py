"""Audit tables: every dropped member, row and term is accounted for as rows,
not as log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import METER_TYPE
from meterline.operators.price_book import (
    UNREADABLE_EXTENSION,
    is_price_member,
    member_tenant,
    missing_price_columns,
)

# Spreadsheet formula errors looked for in rates (upper-cased text).
FORMULA_ERRORS = ("#REF", "#N/A", "#VALUE", "#DIV/0")
MAX_LISTED_SKUS = 10


def ingest_rejects(cells: DataFrame) -> DataFrame:
    """One row per archive or member that was not loaded, with the first reason that applies.

    Reasons, in order: unreadable_archive, no_tenant, unreadable_member,
    missing_columns. Members that are not price books are skipped silently.
    """
    archives = (cells.filter(F.col("member").isNull() & F.col("read_error").isNotNull())
                .groupBy("archive").agg(F.min("read_error").alias("detail"))
                .select("archive", F.lit(None).cast("string").alias("member"),
                        F.lit("unreadable_archive").alias("reason"), "detail"))
    members = (cells.filter(is_price_member(F.col("member")))
               .groupBy("archive", "member")
               .agg(F.min("read_error").alias("error"),
                    F.min_by("header", "ord").alias("header")))
    missing = missing_price_columns(F.col("header"))
    reason = (F.when(member_tenant(F.col("member")).isNull(), F.lit("no_tenant"))
              .when(F.col("error").isNotNull() | F.col("member").endswith(UNREADABLE_EXTENSION),
                    F.lit("unreadable_member"))
              .when(F.size(missing) > 0, F.lit("missing_columns")))
    detail = (F.when(reason == "unreadable_member", F.coalesce("error", F.lit("")))
              .when(reason == "missing_columns", F.array_join(missing, ", "))
              .otherwise(F.lit("")))
    rejected = (members.select("archive", "member", reason.alias("reason"), detail.alias("detail"))
                .filter(F.col("reason").isNotNull()))
    return archives.unionByName(rejected)


def formula_errors(price_rows: DataFrame) -> DataFrame:
    """Members whose rates hold spreadsheet formula errors: count and first SKUs.

    The flagged rows are not removed from the price book.
    """
    rate = F.upper(F.col("net_rate"))
    flagged_test = F.lit(False)
    for marker in FORMULA_ERRORS:
        flagged_test = flagged_test | rate.contains(marker)
    flagged = price_rows.filter(F.coalesce(flagged_test, F.lit(False)))
    counts = flagged.groupBy("archive", "member").agg(F.count("*").alias("n"))
    first_seen = (flagged.filter(F.col("sku_name").isNotNull())
                  .groupBy("archive", "member", "sku_name").agg(F.min("ord").alias("first_ord")))
    rank = F.row_number().over(Window.partitionBy("archive", "member").orderBy("first_ord"))
    listed = (first_seen.withColumn("rank", rank).filter(F.col("rank") <= MAX_LISTED_SKUS)
              .groupBy("archive", "member")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "sku_name"))).alias("skus")))
    return (counts.join(listed, ["archive", "member"], "left")
            .select("archive", "member", "n",
                    F.coalesce(F.transform("skus", lambda x: x["sku_name"]),
                               F.array().cast("array<string>")).alias("skus")))


def unmatched_tenants(price_rows: DataFrame, clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct tenants of the price book and of usage that no customer claims."""
    claimed = crosswalk.select("tenant_id")
    book = price_rows.select(F.lit("price_book").alias("input"), "tenant_id")
    usage = clean.select(F.lit("usage").alias("input"), "tenant_id")
    both = book.unionByName(usage).filter(F.col("tenant_id").isNotNull()).distinct()
    return both.join(claimed, "tenant_id", "left_anti").select("input", "tenant_id")


def unmatched_skus(enriched: DataFrame) -> DataFrame:
    """Price-book SKUs with no event type, and with no accounting item, per member."""
    rows = enriched.filter(F.col("sku_name").isNotNull())
    no_event = rows.filter(F.col("event_to_track").isNull()).select(
        "member", F.lit("event_type").alias("catalog"), "sku_name")
    no_item = rows.filter(F.col("integration_item_id").isNull()).select(
        "member", F.lit("item").alias("catalog"), "sku_name")
    return no_event.unionByName(no_item).distinct()


def coverage_gaps(terms: DataFrame, kept_terms: DataFrame, matched: DataFrame) -> DataFrame:
    """Terms that usage never touches, and usage groups that no metered term bills.

    ``matched`` holds every usage group with its ``term``, null where it has none.
    """
    null_str = F.lit(None).cast("string")
    unused = (terms.join(kept_terms.select("stage", "term_ord"), ["stage", "term_ord"], "left_anti")
              .select(F.lit("term_without_usage").alias("gap"), "term_ord", "customer_id", "tenant_id",
                      F.col("name").alias("sku"), "contract_key", null_str.alias("tenant_name"),
                      F.lit(None).cast(METER_TYPE).alias("meter")))
    unbilled = (matched.filter(F.col("term").isNull())
                .select(F.lit("usage_without_term").alias("gap"), F.lit(None).cast("bigint").alias("term_ord"),
                        "customer_id", null_str.alias("tenant_id"), F.col("sku_key").alias("sku"),
                        "contract_key", "tenant_name", "meter"))
    return unused.unionByName(unbilled)


def price_book_manifest(price_rows: DataFrame) -> DataFrame:
    """Per tenant, the accepted member holding the price row with the largest ord."""
    last = F.max_by(F.struct("archive", "member", "contract_name"), "ord")
    return (price_rows.groupBy("tenant_id").agg(last.alias("m"))
            .select("tenant_id", "m.archive", "m.member", "m.contract_name"))


def preview(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, each with the count of all rows.

    A review aid before publishing: the limit is the point of the report.
    """
    total = df.select(F.count("*")).scalar()
    return df.orderBy(*order).limit(n).withColumn("total", total)
