"""Prepare a text corpus for training, in stages that each build on the rows the one before kept.

Toxic documents go, one document of each near-duplicate group stays, sources are
mixed to their target weights, and the mix is encoded as token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.byte_pair import decode_ids, encode_texts
from meterline.llm.mixing import mixed_documents
from meterline.llm.near_text import near_duplicates
from meterline.llm.toxicity import without_toxic
from meterline.plans.storage import scratch_path, write_and_read


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Documents that a Python task takes at once. Texts are long: Spark's usual 10,000 rows are tens of MB, held on both sides.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Stage) -> Stage:
    """Lower the session's batch size, if it is larger, before a stage; it stays so, as the stage runs only when its result is written."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learned from `labels`, do not reject."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by id and text together, so rows that lack an id, or
    share one, are judged each by its own text. Rows equal in both are one.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")
    kept = rows.select("key", "row.doc_id").join(groups, "key").groupBy("component_id").agg(first).select("key")
    return rows.join(kept, "key").groupBy("key").agg(F.min("row").alias("row")).select("row.*")


@in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often, and as far, as the mix of their sources takes them."""
    return mixed_documents(docs)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian, 32 bits each), their number, and the digest of the text they decode to."""
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's rows are written under the shared checkpoint folder."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{path}/{number}-{name}")
    return docs
