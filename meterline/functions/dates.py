"""Dates typed into exports and sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts tried in order for text that is not already ten characters
# with two dashes: year-month-day, month/day/year, day/month/year, year/month/day.
DATE_LAYOUTS = ("y-M-d", "M/d/y", "d/M/y", "y/M/d")


def normalize_date_text(c: Column) -> Column:
    """Date text as ``YYYY-MM-DD`` where it can be read; other text unchanged.

    Empty text is null. Ten characters with two dashes pass as they are.
    Otherwise the layouts above are tried in order, so ``01/02/2024`` is
    2 January and ``13/02/2024`` is 13 February; unreadable text is kept.
    """
    parsed = F.coalesce(*[F.try_to_date(c, layout) for layout in DATE_LAYOUTS])
    as_is = (F.length(c) == 10) & (F.size(F.split(c, "-")) == 3)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
            .when(as_is, c)
            .when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd"))
            .otherwise(c))


def iso_date_text(c: Column, data_type: str) -> Column:
    """A date column as ``YYYY-MM-DD`` text, whether it is typed or text."""
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return normalize_date_text(c.cast("string"))
