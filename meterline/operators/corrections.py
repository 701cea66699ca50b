"""Corrections of what was billed: late usage, and stored events that differ from the run's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import RunConfig
from meterline.functions.numbers import METER_TYPE
from meterline.operators.publishing import request_key
from meterline.operators.terms import is_prepaid_name
from meterline.plans.storage import scratch_path, write_and_read

BILLED_GROUP = ("customer_id", "event_type_id", "event_type_name")
#: What makes two usage events alike; their idempotency keys do not count.
ALIKE = ("customer_id", "event_type_id", "invoice_split_key", "value")
#: Parts in which the members of one set of alike events are numbered.
PARTS = 64


# Late usage ---------------------------------------------------------------
def usage_adjustments(billed: DataFrame, current: DataFrame) -> DataFrame:
    """Groups of billable usage whose sums differ: billed, current and adjustment = current - billed."""
    none = F.lit(0).cast(METER_TYPE)
    sides = billed.select(*BILLED_GROUP, F.col("value").alias("billed"), none.alias("current")).unionByName(
        current.select(*BILLED_GROUP, none.alias("billed"), F.col("value").alias("current")))
    sums = sides.groupBy(*BILLED_GROUP).agg(*(F.sum(side).cast(METER_TYPE).alias(side) for side in ("billed", "current")))
    return sums.where("billed != current").withColumn("adjustment", (F.col("current") - F.col("billed")).cast("decimal(21,6)"))


def adjustment_events(adjustments: DataFrame, config: RunConfig, since: str, until: str) -> DataFrame:
    """Usage events that deliver the adjustments of all but prepaid rows, keyed by what landed when."""
    rows = adjustments.where(~is_prepaid_name(F.col("event_type_name")))
    span = [F.lit(since).alias("since"), F.lit(until).alias("until")]
    return rows.select(request_key("adjustment", config, *BILLED_GROUP, *span).alias("idempotency_key"), "customer_id", "event_type_id",
                       F.lit(config.event_datetime).alias("datetime"), F.col("adjustment").alias("value"), F.lit("").alias("differentiator"), F.lit("").alias("invoice_split_key"))


# Stored events ------------------------------------------------------------
def _comparable(events: DataFrame) -> DataFrame:
    return events.select("idempotency_key", "customer_id", "event_type_id", F.coalesce("invoice_split_key", F.lit("")).alias("invoice_split_key"), F.col("value").cast(METER_TYPE).alias("value"))


def event_differences(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """Sets of alike events that are wanted and stored in different numbers.

    One row per set: ALIKE, action (`send` if more are wanted, `retract` if more
    are stored) and events, the difference. Null equals null.
    """
    both = _comparable(wanted).withColumn("count", F.lit(1)).unionByName(_comparable(stored).withColumn("count", F.lit(-1)))
    missing = both.groupBy(*ALIKE).agg(F.sum("count").alias("missing")).where("missing != 0")
    return missing.select(*ALIKE, F.when(F.col("missing") > 0, "send").otherwise("retract").alias("action"), F.abs("missing").alias("events"))


def _as_many(events: DataFrame, differences: DataFrame, action: str) -> DataFrame:
    """Of each set of alike events, as many members as the difference asks for.

    Members are numbered in parts by their key, and each part gives what the
    parts before it leave, so a set that holds most events is not one task. Only
    the sizes of parts meet the differences; the events are shuffled once. A set
    is one struct, whose nulls are equal.
    """
    alike, one_part = F.struct(*ALIKE).alias("alike"), Window.partitionBy("alike", "part")
    members = events.select("idempotency_key", alike, F.pmod(F.xxhash64("idempotency_key"), F.lit(PARTS)).alias("part"))
    asked = differences.where(F.col("action") == action).select(alike, F.col("events").alias("asked"))
    before = Window.partitionBy("alike").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("asked") - F.coalesce(F.sum("size").over(before), F.lit(0))
    shares = (members.groupBy("alike", "part").agg(F.count("*").alias("size")).join(asked, "alike")
              .select("alike", "part", left.alias("share")).where("share > 0"))
    numbered = members.withColumn("number", F.row_number().over(one_part.orderBy("idempotency_key")))
    return numbered.join(shares, ["alike", "part"]).where("number <= share").select("idempotency_key", "alike.*")


def events_to_retract(stored: DataFrame, differences: DataFrame) -> DataFrame:
    """Idempotency keys of stored events that are more than wanted."""
    return _as_many(_comparable(stored), differences, "retract").select("idempotency_key")


def events_to_send(wanted: DataFrame, stored: DataFrame, differences: DataFrame, config: RunConfig) -> DataFrame:
    """Requests for wanted events that are not stored.

    The platform takes each key once. An event whose own key is stored already,
    with another value say, is sent under a key made from its own and from what
    it holds. Events are looked up among the stored ones once and written; only
    those sent under another key are looked up again.
    """
    keys = stored.select(F.col("idempotency_key").alias("stored_key")).distinct()
    looked_up = _comparable(wanted).join(keys, F.col("idempotency_key") == F.col("stored_key"), "left")
    looked_up = write_and_read(looked_up.withColumn("is_stored", F.col("stored_key").isNotNull()).drop("stored_key"), scratch_path(wanted.sparkSession, "wanted-events"))
    renamed = looked_up.where("is_stored").withColumn("idempotency_key", request_key("resync", config, "idempotency_key", *ALIKE))
    free = looked_up.where("not is_stored").unionByName(renamed.join(keys, F.col("idempotency_key") == F.col("stored_key"), "left_anti"))
    return _as_many(free, differences, "send").select("idempotency_key", "customer_id", "event_type_id", F.lit(config.event_datetime).alias("datetime"),
                                                      "value", F.lit("").alias("differentiator"), "invoice_split_key")
