"""Approximate usage statistics from mergeable sketches.

Both aggregates combine partial results per partition before the shuffle, so
a SKU used by a third of all rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets): about 1.6% relative standard error, and
# exact counting while a group holds few distinct values.
HLL_LG_K = 12
# Rank accuracy of the quantile summary: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def sku_tenant_reach(clean: DataFrame) -> DataFrame:
    """Per SKU key: estimated distinct tenants and the exact row count."""
    return clean.groupBy("sku_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("tenant_id", HLL_LG_K)).cast("double").alias("tenants_est"),
        F.count("*").alias("rows"),
    )


def meter_quantiles(clean: DataFrame) -> DataFrame:
    """Per SKU key: row count and approximate 50th, 90th and 99th meter percentiles."""
    q = F.percentile_approx(F.col("meter").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (clean.groupBy("sku_key").agg(F.count("*").alias("rows"), q.alias("q"))
            .select("sku_key", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
