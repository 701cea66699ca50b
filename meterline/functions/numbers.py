"""Lenient reading of numbers typed into spreadsheets and exports.

All arithmetic is decimal. Casting text to a decimal type rounds half-up,
which is the rounding rule of every amount on an invoice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.keys import _col, strip_text

METER_TYPE = "decimal(20,6)"
RATE_TYPE = "decimal(16,4)"
PCT_TYPE = "decimal(9,6)"
MONEY_TYPE = "decimal(20,2)"
AMOUNT_TYPE = "decimal(38,10)"


def decimal_or_null(c: Column | str, dtype: str) -> Column:
    """Trimmed text read as ``dtype`` when it is a plain finite number, else null.

    Text-to-decimal casts accept exactly a finite decimal with optional sign
    and exponent (``12``, ``-3.1``, ``.5``, ``5.``, ``1.234e+01``) and give null
    for ``NaN``, infinities, currency signs and anything else, so no regular
    expression runs per row.
    """
    return strip_text(c).try_cast(dtype)


def lenient_decimal(c: Column | str, dtype: str = METER_TYPE, drop: str = ",") -> Column:
    """Remove the ``drop`` characters, trim and read as ``dtype``; anything else is 0.

    Meters drop thousands separators only, so ``$5`` counts 0; ledgers also drop
    ``$``.
    """
    cleaned = F.translate(_col(c), drop, "")
    return F.coalesce(decimal_or_null(cleaned, dtype), F.lit(0).cast(dtype))


def rate_text(c: Column | str) -> Column:
    """Unit rate as delivered text.

    Commas are removed and the text trimmed; a number is written half-up with
    exactly four places (``0.12345`` gives ``0.1235``, ``1`` gives ``1.0000``).
    Null gives ''. Other text (``#REF!``, ``$3.5000``) is kept unchanged so the
    formula-error audit can still see it.
    """
    original = _col(c)
    as_rate = decimal_or_null(F.translate(original, ",", ""), "decimal(38,4)")
    return (
        F.when(original.isNull(), F.lit(""))
        .when(as_rate.isNotNull(), as_rate.cast("string"))
        .otherwise(original)
    )


def support_fraction(c: Column | str) -> tuple[Column, Column]:
    """Support percentage as a fraction, and whether the text was ambiguous.

    ``%`` is removed and the number read; above 1 it is a percentage and is
    divided by 100. So ``50``, ``50%`` and ``0.5`` all give 0.5 while ``1%``
    gives 1.0: text that holds ``%`` with a number in (0, 1] is flagged.
    """
    raw = _col(c)
    number = decimal_or_null(F.regexp_replace(raw, "%", ""), "decimal(38,10)")
    fraction = F.when(number > 1, number / 100).otherwise(number).try_cast(PCT_TYPE)
    ambiguous = F.coalesce(raw.contains("%") & (number > 0) & (number <= 1), F.lit(False))
    return fraction, ambiguous


def round_half_up(c: Column, places: int, dtype: str) -> Column:
    """Round half-up to ``places`` and cast to ``dtype``."""
    return F.round(c, places).cast(dtype)


def money_text(c: Column) -> Column:
    """Amount written plainly with two places, half-up: ``1226.88``."""
    return F.round(c, 2).cast("decimal(38,2)").cast("string")
