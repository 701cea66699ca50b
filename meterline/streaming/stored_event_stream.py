"""Keep one current record per idempotency key of stored usage events as
listing pages land.

Pages are read as a file stream. Each micro-batch is folded into versioned
tables: ``pages/batch=N`` lists every page copy seen so far (page number,
fetch time, body hash) and ``events/batch=N`` holds, per key, its latest
listing and its listing count. Batch N reads version N-1 only, drops page
copies already seen, so a page landed twice counts once, and writes version N;
a batch replayed after a restart rewrites the same version, so nothing is lost
or counted twice. Per-key state is one row, however often a key is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.events import listed_events

PAGE_SCHEMA = "page_no bigint, fetched_at timestamp, body string"
PAGE_KEY = ["page_no", "fetched_at", "page_hash"]
_LISTING = ["fetched_at", "page_no", "pos", "customer_id", "event_type_id", "datetime", "value"]


def _version(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id:012d}"


def fold_pages(spark: SparkSession, pages: DataFrame, output_dir: str, batch_id: int) -> None:
    """Fold one batch of landed pages into version ``batch_id`` of the current tables."""
    incoming = (pages.select("page_no", "fetched_at", F.sha2(F.col("body"), 256).alias("page_hash"), "body")
                .dropDuplicates(PAGE_KEY))
    seen = None
    previous = None
    if batch_id > 0:
        seen = spark.read.parquet(_version(output_dir, "pages", batch_id - 1))
        previous = spark.read.parquet(_version(output_dir, "events", batch_id - 1))
        incoming = incoming.join(seen, PAGE_KEY, "left_anti")
    listed = listed_events(incoming.select("page_no", "fetched_at", "body")).filter(
        F.col("idempotency_key").isNotNull())
    per_key = listed.groupBy("idempotency_key").agg(
        F.max(F.struct(*_LISTING)).alias("last"), F.count("*").alias("listings"))
    if previous is not None:
        per_key = (per_key.unionByName(previous)
                   .groupBy("idempotency_key")
                   .agg(F.max("last").alias("last"), F.sum("listings").alias("listings")))
    new_seen = incoming.select(*PAGE_KEY)
    if seen is not None:
        new_seen = seen.unionByName(new_seen)
    new_seen.write.mode("overwrite").parquet(_version(output_dir, "pages", batch_id))
    per_key.write.mode("overwrite").parquet(_version(output_dir, "events", batch_id))


def start_stored_event_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                              files_per_batch: int | None = None, available_now: bool = True,
                              processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the landed pages."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fold_pages(spark, batch, output_dir, batch_id)

    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest version: one row per key with its last listing and listing count."""
    versions = spark.read.parquet(f"{output_dir.rstrip('/')}/events")
    latest = versions.select(F.max("batch")).scalar()
    return (versions.filter(F.col("batch") == latest)
            .select("idempotency_key", "last.customer_id", "last.event_type_id", "last.datetime",
                    "last.value", "listings"))
