"""Join keys derived from raw text: tenant, SKU and contract keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII controls and space, next line, no-break space,
# and the Unicode space separators (U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Removed inside contract references: white space plus the ASCII file, group,
# record and unit separators.
CONTRACT_SPACE = WHITE_SPACE + "\x1c\x1d\x1e\x1f"


def strip_text(c: Column | str) -> Column:
    """Trim white space of any kind from both ends; null stays null.

    Character-set trimming, not a regular expression, so it stays cheap on
    the fact table.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def tenant_key(c: Column | str) -> Column:
    """Tenant id as one canonical text.

    The text is trimmed, read as a decimal number, truncated toward zero and
    written as a plain integer, so ``040``, ``40.0`` and ``40.9`` all give
    ``40``. Null, empty or non-numeric text gives null.
    """
    as_decimal = strip_text(c).try_cast("decimal(38,10)")
    return as_decimal.try_cast("bigint").cast("string")


def sku_key(c: Column | str) -> Column:
    """SKU name lower-cased, not trimmed; null stays null."""
    return F.lower(_col(c))


def contract_key(c: Column | str) -> Column:
    """Contract reference upper-cased with all white space removed; null gives ''.

    ``A+B`` stays one key and differs from ``B+A``.
    """
    return F.coalesce(F.translate(F.upper(_col(c)), CONTRACT_SPACE, ""), F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
