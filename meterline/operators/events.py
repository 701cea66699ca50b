"""Usage events already stored on the billing platform.

The platform's event listing is fetched page by page; pages come in several
JSON envelopes. They are flattened here into one row per listed event and then
deduplicated, totalled, compared with the run's outbox or retracted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import decimal_or_null
from meterline.functions.numbers import METER_TYPE

# Envelope members that may hold a page's events, in the order they are tried.
EVENT_ARRAY_PATHS = ("$.events", "$.data", "$.payload.data", "$.items")

# Event fields as listed; each output field takes the first alias present.
_EVENT_SCHEMA = ("idempotencyKey string, idempotency_key string, customerId string, customer_id string, "
                 "datetime string, date string, eventTypeId string, value string, invoiceSplitKey string")

STORED_EVENT_COLUMNS = ("page_no", "fetched_at", "pos", "idempotency_key", "customer_id", "datetime",
                        "event_type_id", "value", "invoice_split_key")


def _as_array(json_text: Column) -> Column:
    """JSON text parsed as an array of element texts when it is an array, else null."""
    return F.when(F.ltrim(json_text).startswith("["), F.from_json(json_text, "array<string>"))


def _non_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def page_events(body: Column) -> Column:
    """The event array of one page body, as element JSON texts.

    The first non-empty of ``events``, ``data``, ``payload.data`` and ``items``;
    else the first top-level member holding a non-empty array; a body that is
    itself an array is used as is. Other bodies give an empty array.
    """
    candidates = [_non_empty(_as_array(F.get_json_object(body, p))) for p in EVENT_ARRAY_PATHS]
    members = F.map_values(F.from_json(body, "map<string,string>"))
    first_array_member = F.try_element_at(
        F.filter(F.transform(members, lambda v: _non_empty(_as_array(v))), lambda a: a.isNotNull()),
        F.lit(1))
    bare = _as_array(body)
    is_bare = F.ltrim(body).startswith("[")
    found = F.coalesce(*candidates, first_array_member)
    return F.coalesce(F.when(is_bare, bare).otherwise(found), F.array().cast("array<string>"))


def listed_events(pages: DataFrame) -> DataFrame:
    """One row per array element of every page row, with a hash identifying the page copy."""
    exploded = pages.select("page_no", "fetched_at", F.sha2(F.col("body"), 256).alias("page_hash"),
                            F.posexplode(page_events(F.col("body"))).alias("pos", "event"))
    e = F.from_json(F.col("event"), _EVENT_SCHEMA)
    return exploded.select(
        "page_no", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.coalesce(e["idempotencyKey"], e["idempotency_key"]).alias("idempotency_key"),
        F.coalesce(e["customerId"], e["customer_id"]).alias("customer_id"),
        F.coalesce(e["datetime"], e["date"]).alias("datetime"),
        e["eventTypeId"].alias("event_type_id"),
        decimal_or_null(e["value"], METER_TYPE).alias("value"),
        e["invoiceSplitKey"].alias("invoice_split_key"),
        "page_hash",
    )


def flatten_event_pages(pages: DataFrame) -> DataFrame:
    """One row per listed event. Identical page rows are one page; an event
    listed twice stays as two rows.

    Hashes of the pages are counted first, so only pages whose hash occurs again
    are shuffled with their bodies; the bodies decide which are identical.
    """
    hashed = pages.select("page_no", "fetched_at", "body", F.xxhash64("page_no", "fetched_at", "body").alias("hash"))
    again = F.broadcast(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    once, repeated = hashed.join(again, "hash", "left_anti"), hashed.join(again, "hash", "left_semi")
    return listed_events(once.drop("hash").unionByName(repeated.drop("hash").distinct())).select(*STORED_EVENT_COLUMNS)


def current_stored_events(events: DataFrame) -> DataFrame:
    """One row per idempotency key: its last listing and how many rows list it."""
    return last_listings(events).drop("invoice_split_key")


def last_listings(events: DataFrame) -> DataFrame:
    """As `current_stored_events`, with the invoice split key of the last listing."""
    keyed = events.filter(F.col("idempotency_key").isNotNull())
    last = F.max_by(F.struct("customer_id", "event_type_id", "datetime", "value", "invoice_split_key"),
                    F.struct("fetched_at", "page_no", "pos"))
    return (keyed.groupBy("idempotency_key")
            .agg(last.alias("last"), F.count("*").alias("listings"))
            .select("idempotency_key", "last.customer_id", "last.event_type_id", "last.datetime",
                    "last.value", "last.invoice_split_key", "listings"))


def stored_event_totals(events: DataFrame) -> DataFrame:
    """Per (customer, event type, day): count and value of stored events, one per key."""
    current = current_stored_events(events).select("customer_id", "event_type_id", "datetime", "value")
    keyless = events.filter(F.col("idempotency_key").isNull()).select(
        "customer_id", "event_type_id", "datetime", "value")
    return (current.unionByName(keyless)
            .groupBy("customer_id", "event_type_id", F.substring("datetime", 1, 10).alias("day"))
            .agg(F.count("*").alias("events"), F.sum("value").cast(METER_TYPE).alias("value")))


def platform_reconciliation(outbox: DataFrame, totals: DataFrame, run_date: dt.date) -> DataFrame:
    """Per (customer, event type): events about to be sent against those stored for the run date."""
    sent = outbox.groupBy("customer_id", "event_type_id").agg(
        F.count("*").alias("outbox_events"), F.sum("value").alias("outbox_value"))
    stored = (totals.filter(F.col("day") == F.lit(run_date.isoformat()))
              .groupBy("customer_id", "event_type_id")
              .agg(F.sum("events").alias("stored_events"), F.sum("value").alias("stored_value")))
    joined = sent.join(stored, [sent["customer_id"].eqNullSafe(stored["customer_id"]),
                                sent["event_type_id"].eqNullSafe(stored["event_type_id"])], "full")
    zero = F.lit(0)
    out_v = F.coalesce(F.col("outbox_value"), zero).cast(METER_TYPE)
    st_v = F.coalesce(F.col("stored_value"), zero).cast(METER_TYPE)
    return joined.select(
        F.coalesce(sent["customer_id"], stored["customer_id"]).alias("customer_id"),
        F.coalesce(sent["event_type_id"], stored["event_type_id"]).alias("event_type_id"),
        F.coalesce("outbox_events", zero).cast("bigint").alias("outbox_events"),
        out_v.alias("outbox_value"),
        F.coalesce("stored_events", zero).cast("bigint").alias("stored_events"),
        st_v.alias("stored_value"),
        (st_v - out_v).cast("decimal(21,6)").alias("gap"),
    )


def select_for_retraction(events: DataFrame, start_date: dt.date) -> DataFrame:
    """Events whose datetime starts with a ``YYYY-MM-DD`` date on or after ``start_date``.

    The filter always applies; an unreadable or missing date is never selected.
    """
    day = F.try_to_date(F.substring("datetime", 1, 10), "yyyy-MM-dd")
    return events.filter(F.coalesce(day >= F.lit(start_date), F.lit(False)))


def retract_events(events: DataFrame, start_date: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(retractions, rejects, remaining).

    Retractions: one row per idempotency key of selected events with how many
    listed rows carry it. Rejects: selected events without a key. Remaining:
    stored events whose key is not retracted.
    """
    selected = select_for_retraction(events, start_date)
    retractions = (selected.filter(F.col("idempotency_key").isNotNull())
                   .groupBy("idempotency_key").agg(F.count("*").alias("events")))
    rejects = selected.filter(F.col("idempotency_key").isNull()).withColumn(
        "reason", F.lit("no idempotency key"))
    remaining = events.join(retractions.select("idempotency_key"), "idempotency_key", "left_anti")
    return retractions, rejects, remaining.select(*STORED_EVENT_COLUMNS)
