"""Token counts of whole texts from the token counts of their pieces.

Pre-tokenisation never joins white space to what stands before it, so a text's
tokens are those of its pieces: runs of other characters, each with the white
space before it. Lengths of the pieces that are frequent in the corpus are
broadcast in a compact table; each worker encodes the others once and remembers
them. Pieces are never shuffled: a task sends its own most frequent ones only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .vocabulary import PIECES, share_vocabulary, tokenizer
from .words import groups

#: Pieces in the broadcast table, the longest piece it takes, and the candidates each task sends for it.
TABLE_PIECES = 50_000
TABLE_CHARS = 32
TASK_PIECES = 5_000
#: Pieces that a worker counts or remembers at once.
WORKER_PIECES = 300_000


def count_tokens(docs: DataFrame, *, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Count each document's tokens as the vocabulary's own library does, special strings included.

    Reads `doc_id` and `text`; other columns are ignored. Returns one row per
    input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    `limit` tokens). Null texts count as empty.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    file = share_vocabulary(docs.sparkSession, vocabulary)
    frequent = (docs.select("text").mapInArrow(_frequent, "piece string, seen long").groupBy("piece").agg(F.sum("seen").alias("seen"))
                .orderBy(F.desc("seen"), "piece").limit(TABLE_PIECES).mapInArrow(_measure(file), "piece string, tokens int").toArrow())
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["piece"].to_pylist(), frequent["tokens"].to_pylist(), strict=True)))
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .mapInArrow(_count(file, table), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent short pieces of a task, with their occurrences since they last came into the count."""
    seen: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(PIECES.findall(text.as_py() or ""))
            if len(seen) > WORKER_PIECES:
                seen = Counter(dict(seen.most_common(WORKER_PIECES // 2)))
    top = [(piece, n) for piece, n in seen.most_common(TASK_PIECES) if len(piece) <= TABLE_CHARS]
    yield pa.record_batch([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "seen"])


def _measure(file):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(file.value)
        for batch in batches:
            tokens = [len(e) for e in encoder.encode_batch_fast(batch["piece"].to_pylist(), add_special_tokens=False)]
            yield pa.record_batch([batch["piece"], pa.array(tokens, pa.int32())], names=["piece", "tokens"])

    return measure


def _count(file, table):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(file.value)
        known = dict(table.value)
        for batch in batches:
            totals: list[int] = []
            for _, texts in groups(batch["text"]):
                pieces = [PIECES.findall(text or "") for text in texts.to_pylist()]
                if len(known) > len(table.value) + WORKER_PIECES:
                    known = dict(table.value)
                new = list(set().union(*pieces).difference(known))
                known.update(zip(new, map(len, encoder.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                totals += [sum(map(known.__getitem__, own)) for own in pieces]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of all `documents`, and which exceed 512."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
