"""CSV exports for upload: the terms file and the usage file.

Each export is one CSV file with a header row. Quotes are escaped by doubling
them; empty strings are written as a quoted empty field and nulls as an empty
field, so both read back as they were. Exports hold terms and billable rows, both far smaller than usage, so
they are coalesced into a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the terms upload file, in file order.
TERMS_EXPORT_COLUMNS = (
    "customer_id", "tenant_id", "contract_id", "invoice_date", "is_recurring", "quantity", "due_interval",
    "due_interval_unit", "duration", "net_payment_terms", "is_volume", "billing_type", "invoiceDateStrategy",
    "event_to_track", "name", "note", "integration_item_id", "revenue_start_date", "revenue_end_date",
    "invoice_type", "revenue_product_id", "amount_1", "value_1", "amount_2", "value_2", "class_id",
    "contract_name",
)
# The same after publishing: with the answer to each term's request.
DELIVERY_COLUMNS = ("push_status", "push_error", "billing_term_id")
DELIVERED_TERMS_COLUMNS = (*(c for c in TERMS_EXPORT_COLUMNS if c != "tenant_id"), *DELIVERY_COLUMNS)
# Columns of the usage upload file, in file order.
USAGE_EXPORT_COLUMNS = ("customer_id", "event_type_name", "datetime", "value", "differentiator", "invoice")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit("TRUE")).when(~F.col(c), F.lit("FALSE"))


def _day(c: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def terms_export_frame(pruned: DataFrame, contract_ids: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Pruned terms with contract ids, and their delivery status if given, in upload layout, every column as text."""
    t = pruned.join(contract_ids.select("stage", "term_ord", "contract_id"), ["stage", "term_ord"], "left")
    delivery = DELIVERY_COLUMNS if status is not None else ()
    if delivery:
        t = t.join(status.select("stage", "term_ord", *delivery), ["stage", "term_ord"], "left")
    blank = F.lit("")
    one = F.lit("1")
    cols = {
        "customer_id": F.col("customer_id"), "tenant_id": F.col("tenant_id"),
        "contract_id": F.coalesce("contract_id", blank), "invoice_date": _day("invoice_date"),
        "is_recurring": _flag("is_recurring"), "quantity": one, "due_interval": one,
        "due_interval_unit": F.lit("MONTH"), "duration": one, "net_payment_terms": F.col("net_payment_terms"),
        "is_volume": F.lit("FALSE"), "billing_type": F.lit("UNIT_PRICE"), "invoiceDateStrategy": F.lit("ARREARS"),
        "event_to_track": F.col("event_to_track"), "name": F.col("name"), "note": blank,
        "integration_item_id": F.col("integration_item_id"), "revenue_start_date": _day("revenue_start_date"),
        "revenue_end_date": _day("revenue_end_date"), "invoice_type": F.lit("INVOICE"),
        "revenue_product_id": blank, "amount_1": F.col("amount_1"), "value_1": blank, "amount_2": blank,
        "value_2": blank, "class_id": blank, "contract_name": F.col("contract_name"),
    }
    return (t.orderBy("stage", "term_ord")
            .select(*[cols[c].cast("string").alias(c) for c in TERMS_EXPORT_COLUMNS], *delivery))


def usage_export_frame(billable: DataFrame) -> DataFrame:
    """Billable usage in upload layout: six columns, without the event type id."""
    return billable.select("customer_id", "event_type_name", _day("datetime").alias("datetime"),
                           F.col("value").cast("string").alias("value"), "differentiator", "invoice")


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file with header under the folder ``path``."""
    df.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def _read_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    # A quoted empty field is '' and an unquoted one is null: the null marker is
    # set to a character that never occurs in the files.
    return (spark.read.options(header="true", quote='"', escape='"', mode="FAILFAST", nullValue="\u0000")
            .schema(schema).csv(path))


def read_terms_export(spark: SparkSession, path: str) -> DataFrame:
    """The terms export read back as text."""
    return _read_csv(spark, path, TERMS_EXPORT_COLUMNS)


def read_delivered_terms_export(spark: SparkSession, path: str) -> DataFrame:
    """The terms export with delivery status read back as text."""
    return _read_csv(spark, path, DELIVERED_TERMS_COLUMNS)


def read_usage_export(spark: SparkSession, path: str) -> DataFrame:
    """The usage export read back, value as a decimal."""
    df = _read_csv(spark, path, USAGE_EXPORT_COLUMNS)
    return df.withColumn("value", F.col("value").cast("decimal(20,6)"))
