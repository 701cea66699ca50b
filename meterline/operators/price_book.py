"""Price books: from decoded archive cells to enriched price rows and terms.

A price book is one archive member per tenant and contract. Its tenant and
contract reference come from the member's file name; its columns are found by
header name, in any order and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions import contract_key, rate_text, tenant_key

# The eight required price-book columns: the name as shown in reports, the
# lower-case header names that are accepted for it (the first alias found
# wins), and the output column.
PRICE_COLUMNS: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("Category", ("category",), "category"),
    ("SKU Name", ("sku name",), "sku_name"),
    ("SKU Description", ("sku description",), "sku_description"),
    ("Unit of Measure", ("unit of measure",), "unit_of_measure"),
    ("On-Demand Rate", ("on-demand rate",), "on_demand_rate"),
    ("Disc", ("disc",), "disc"),
    ("NET RATE", ("net rate",), "net_rate"),
    ("Net Terms", ("net terms", "terms", "term"), "net_terms"),
)

# Member file endings that hold a price book (case-sensitive).
PRICE_EXTENSIONS = (".csv", ".xlsx", ".xls")
# Legacy binary workbooks: accepted by the member filter but there is no reader.
UNREADABLE_EXTENSION = ".xls"

TERM_COLUMNS = (
    "stage", "term_ord", "customer_id", "tenant_id", "contract_name", "contract_key", "name",
    "amount_1", "net_payment_terms", "event_to_track", "integration_item_id", "is_recurring",
    "invoice_date", "revenue_start_date", "revenue_end_date",
)


def base_name(member: Column) -> Column:
    return F.substring_index(member, "/", -1)


def is_price_member(member: Column) -> Column:
    """True for members that may hold a price book.

    The path must end exactly in ``.csv``, ``.xlsx`` or ``.xls``, must not lie
    under ``__MACOSX/`` and its base name must not start with ``._`` (resource
    forks). Null members are not price books.
    """
    ends = F.lit(False)
    for ext in PRICE_EXTENSIONS:
        ends = ends | member.endswith(ext)
    under_macosx = member.startswith("__MACOSX/") | member.contains("/__MACOSX/")
    return F.coalesce(member.isNotNull() & ends & ~under_macosx & ~base_name(member).startswith("._"),
                      F.lit(False))


def member_tenant(member: Column) -> Column:
    """Tenant key from a member's base name.

    Leading digits followed by ``_`` or ``-``, else the digits of
    ``price_by_sku_<digits>_``.
    """
    name = base_name(member)
    leading = F.regexp_extract(name, r"^([0-9]+)[_-]", 1)
    by_sku = F.regexp_extract(name, r"price_by_sku_([0-9]+)_", 1)
    return tenant_key(F.coalesce(F.nullif(leading, F.lit("")), F.nullif(by_sku, F.lit(""))))


def member_contract(member: Column) -> Column:
    """Contract name from a member's base name, or ''.

    One or more ``SFDC#<digits>`` joined by ``+`` without spaces, in any case and
    kept as written, ending the name just before an optional `` (n)`` and the
    extension. ``7_A_SFDC#1 + SFDC#2.csv`` therefore gives ``SFDC#2``.
    """
    pattern = r"((?i:SFDC#[0-9]+)(?:\+(?i:SFDC#[0-9]+))*)(?: \([0-9]+\))?\.[^./]+$"
    return F.regexp_extract(base_name(member), pattern, 1)


def tag_price_files(cells: DataFrame) -> DataFrame:
    """One row per distinct price member: archive, member, tenant_id, contract_name."""
    members = cells.filter(is_price_member(F.col("member"))).select("archive", "member").distinct()
    return members.select(
        "archive", "member",
        member_tenant(F.col("member")).alias("tenant_id"),
        member_contract(F.col("member")).alias("contract_name"),
    )


def _last_position(lower_header: Column, name: str) -> Column:
    """1-based position of the last header equal to ``name``, or null."""
    from_end = F.array_position(F.reverse(lower_header), F.lit(name))
    return F.when(from_end > 0, F.size(lower_header) - from_end + 1)


def header_positions(header: Column) -> list[Column]:
    """Position of each required column in ``header`` (null when absent).

    Names compare case-insensitively but untrimmed; a repeated name resolves
    to its later column.
    """
    lower_header = F.transform(header, lambda h: F.lower(h))
    positions = []
    for _, aliases, _ in PRICE_COLUMNS:
        positions.append(F.coalesce(*[_last_position(lower_header, a) for a in aliases]))
    return positions


def missing_price_columns(header: Column) -> Column:
    """Display names of required columns absent from ``header``, in canonical order."""
    flags = [F.when(pos.isNull(), F.lit(shown)) for (shown, _, _), pos in
             zip(PRICE_COLUMNS, header_positions(header))]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def unreadable_members(cells: DataFrame) -> DataFrame:
    """(archive, member) pairs that could not be read, or have no reader."""
    return (cells.filter(F.col("member").isNotNull()
                         & (F.col("read_error").isNotNull()
                            | F.col("member").endswith(UNREADABLE_EXTENSION)))
            .select("archive", "member").distinct())


def conform_price_book(cells: DataFrame) -> DataFrame:
    """Price rows of every accepted member, mapped to the eight required fields.

    A member is accepted when its name yields a tenant, it was read without
    error and its header holds all eight columns. Rows keep their repeats.
    """
    tags = tag_price_files(cells).filter(F.col("tenant_id").isNotNull())
    rows = (cells.filter(F.col("row_no") >= 0)
            .join(tags, ["archive", "member"])
            .join(unreadable_members(cells), ["archive", "member"], "left_anti"))
    positions = header_positions(F.col("header"))
    accepted = F.lit(True)
    for pos in positions:
        accepted = accepted & pos.isNotNull()
    values = [F.get(F.col("cells"), pos - 1).alias(out)
              for pos, (_, _, out) in zip(positions, PRICE_COLUMNS)]
    return (rows.filter(accepted)
            .select("ord", "archive", "member", "tenant_id", "contract_name", *values))


def catalog_lookup(catalog: DataFrame, case_sensitive: bool, out: str) -> DataFrame:
    """Reduce a platform catalog to one id per name: the last usable entry wins.

    Usable entries have a non-empty id and name (a name of spaces counts).
    The result has one row per distinct name.
    """
    usable = catalog.filter((F.col("id").isNotNull()) & (F.col("id") != "")
                            & F.col("name").isNotNull() & (F.col("name") != ""))
    name = F.col("name") if case_sensitive else F.lower("name")
    return usable.groupBy(name.alias("catalog_name")).agg(F.max_by("id", "ord").alias(out))


def attach_customer(price_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add customer_id of the member's tenant; unmatched rows stay, with null."""
    owners = crosswalk.select("tenant_id", "customer_id")
    return price_rows.join(owners, "tenant_id", "left")


def attach_event_type(price_rows: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add event_to_track: the event type named like the SKU, ignoring case."""
    lookup = catalog_lookup(event_types, case_sensitive=False, out="event_to_track")
    joined = price_rows.join(lookup, F.lower(price_rows["sku_name"]) == lookup["catalog_name"], "left")
    return joined.drop("catalog_name")


def attach_item(price_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add integration_item_id: the accounting item named exactly like the SKU."""
    lookup = catalog_lookup(items, case_sensitive=True, out="integration_item_id")
    joined = price_rows.join(lookup, price_rows["sku_name"] == lookup["catalog_name"], "left")
    return joined.drop("catalog_name")


def enrich_price_book(price_rows: DataFrame, crosswalk: DataFrame, event_types: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Price rows with customer, event type and accounting item attached."""
    return attach_item(attach_event_type(attach_customer(price_rows, crosswalk), event_types), items)


def period_columns(config: RunConfig) -> list[Column]:
    run_date = F.lit(config.run_date)
    return [
        run_date.alias("invoice_date"),
        run_date.alias("revenue_start_date"),
        F.date_add(run_date, config.period_days).alias("revenue_end_date"),
    ]


def format_terms(enriched: DataFrame, config: RunConfig) -> DataFrame:
    """One billing term per price row for the run period (stage 0)."""
    return enriched.select(
        F.lit(0).alias("stage"),
        F.col("ord").alias("term_ord"),
        "customer_id",
        "tenant_id",
        "contract_name",
        contract_key(F.col("contract_name")).alias("contract_key"),
        F.col("sku_name").alias("name"),
        rate_text(F.col("net_rate")).alias("amount_1"),
        F.coalesce("net_terms", F.lit("")).alias("net_payment_terms"),
        F.coalesce("event_to_track", F.lit("")).alias("event_to_track"),
        F.coalesce("integration_item_id", F.lit("")).alias("integration_item_id"),
        F.lit(True).alias("is_recurring"),
        *period_columns(config),
    )
