"""Column expressions shared by every billing job.

Each helper takes and returns a :class:`pyspark.sql.Column`, so the rules run
inside Spark's generated code and never as Python per row.
"""

from meterline.functions.keys import (
    contract_key,
    sku_key,
    strip_text,
    tenant_key,
)
from meterline.functions.numbers import (
    decimal_or_null,
    lenient_decimal,
    money_text,
    rate_text,
    round_half_up,
    support_fraction,
)

__all__ = [
    "contract_key",
    "decimal_or_null",
    "lenient_decimal",
    "money_text",
    "rate_text",
    "round_half_up",
    "sku_key",
    "strip_text",
    "support_fraction",
    "tenant_key",
]
