"""Importance resampling: draw the documents that look most like a target collection.

Every word and every pair of neighbouring words falls into one of 10,000
buckets. A bucket's gain says how much likelier the target is to fill it than
the documents are; a document weighs the mean gain of its features. Noise that
depends on the document's id alone turns the order by weight into a draw
without replacement.

The sum of gains is taken on bits. A document's bucket counts are cut into
planes of one bit per bucket, the gains likewise into signed planes; the bits
that two planes share, counted and multiplied by both planes' powers of two,
add up to the exact sum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

from .words import text_bytes

BUCKETS = 10_000
#: Bits of a plane: the buckets, filled up to whole 64-bit integers.
PLANE_BITS = -(-BUCKETS // 64) * 64
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Bytes and texts taken at once, which bounds the arrays built for them.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 512
#: Words up to this length are hashed together, longer ones each alone.
SHORT_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_low : _high + 1] = True


# Checksums ----------------------------------------------------------------
@cache
def _crc_steps() -> np.ndarray:
    """Effect of one byte on the low byte of a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


def _step(register: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    return _crc_steps()[(register ^ data) & np.uint32(255)] ^ (register >> np.uint32(8))


@cache
def _crc_shifts() -> np.ndarray:
    """For 0 to SHORT_WORD further bytes, what each byte of a checksum becomes behind them."""
    at = [np.arange(256, dtype=np.uint32) << np.uint32(8 * np.arange(4, dtype=np.uint32)[:, None])]
    for _ in range(SHORT_WORD):
        at.append(_step(at[-1], np.uint32(0)))
    return np.stack(at)


def _word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word; all words of at least n bytes take their n-th byte together."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    sorted_starts, registers = starts[order], np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.searchsorted(-sizes[order], -SHORT_WORD, side="left"))
    reach = len(order) - np.cumsum(np.bincount(np.minimum(sizes, SHORT_WORD), minlength=SHORT_WORD + 1))
    for place in range(SHORT_WORD):
        longer = int(reach[place])
        if longer <= long:
            break
        registers[long:longer] = _step(registers[long:longer], data[sorted_starts[long:longer] + place])
    registers ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        registers[i] = zlib.crc32(data[starts[order[i]] : ends[order[i]]])
    checksums = np.empty_like(registers)
    checksums[order] = registers
    return checksums


def _joined_checksums(first: np.ndarray, second: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of words joined by a space, from the checksums of both; `starts` and `ends` are the second word's."""
    spaced = _step(first ^ np.uint32(0xFFFFFFFF), np.uint32(0x20)) ^ np.uint32(0xFFFFFFFF)
    sizes = ends - starts
    shifts, short = _crc_shifts(), np.minimum(sizes, SHORT_WORD)
    joined = second.copy()
    for byte in range(4):
        joined ^= shifts[short, byte, (spaced >> np.uint32(8 * byte)) & np.uint32(255)]
    for i in np.flatnonzero(sizes > SHORT_WORD):
        joined[i] = zlib.crc32(data[starts[i] : ends[i]], int(spaced[i]))
    return joined


# Features -----------------------------------------------------------------
def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that end where a text ends or, in texts longer than a block, behind a byte outside words."""
    at = 0
    while at < len(data):
        first = int(np.searchsorted(offsets, at, side="right"))
        last = int(np.searchsorted(offsets, at + BLOCK_BYTES, side="right")) - 1
        upto = int(offsets[min(last, first + BLOCK_TEXTS - 1)])
        if upto <= at:
            upto, end = at + BLOCK_BYTES, int(offsets[first])
            while upto < end and _IN_WORD[data[upto - 1]]:
                gaps = np.flatnonzero(~_IN_WORD[data[upto : min(upto + BLOCK_BYTES, end)]])
                upto = upto + int(gaps[0]) + 1 if len(gaps) else min(upto + BLOCK_BYTES, end)
        yield at, upto
        at = upto


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words and features of a column, block by block.

    Gives the text of each word, and the text and the bucket of each feature: a
    word, or two neighbouring words of a text joined by a space.
    """
    data, offsets = text_bytes(texts)
    before = None  # text and checksum of the last word so far
    for at, upto in _blocks(data, offsets):
        block = _LOWER[data[at:upto]]
        inside = _IN_WORD[block]
        cut = np.zeros(len(block) + 1, dtype=bool)
        cut[[0, -1]] = True
        cut[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, upto, side="right")] - at] = True
        starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        if not len(starts):
            continue
        texts_of = np.searchsorted(offsets, starts + at, side="right") - 1
        words = _word_checksums(block, starts, ends)
        owners, firsts = (np.concatenate(([x], y[:-1])) for x, y in zip(before or (-1, 0), (texts_of, words)))
        paired = owners == texts_of
        pairs = _joined_checksums(firsts[paired].astype(np.uint32), words[paired], block, starts[paired], ends[paired])
        before = texts_of[-1], words[-1]
        yield texts_of, np.concatenate((texts_of, texts_of[paired])), (np.concatenate((words, pairs)) % np.uint32(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all rows' `text` in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, buckets in text_features(batch["text"]):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.record_batch([np.arange(BUCKETS), counts], names=["bucket", "n"])

    sums = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # one row per bucket
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the source, each count raised by one."""
    sources, targets = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * sources / ((s + 1) * targets))) for s, t in zip(source.tolist(), target.tolist())])


# Bit planes ---------------------------------------------------------------
def _plane(bits: np.ndarray, rows: int) -> np.ndarray:
    """Planes of `rows` texts with the given bits set."""
    flags = np.zeros(rows * PLANE_BITS, dtype=bool)
    flags[bits] = True
    return np.packbits(flags).view(np.uint64).reshape(rows, PLANE_BITS // 64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Factor and plane of each bit of the gains as two's complements; the highest bit counts negatively."""
    top = int(max(gains.max(), -gains.min() - 1, 0)).bit_length()
    return [(-(1 << bit) if bit == top else 1 << bit, _plane(np.flatnonzero((gains >> bit) & 1), 1)[0]) for bit in range(top + 1)]


def gain_sums(texts_of: np.ndarray, buckets: np.ndarray, planes: list[tuple[int, np.ndarray]], rows: int) -> np.ndarray:
    """Sum of the gains of each text's features."""
    sums = np.zeros(rows, dtype=np.int64)
    first = int(texts_of.min())
    places, counts = np.unique((texts_of - first) * PLANE_BITS + buckets, return_counts=True)
    for bit in range(int(counts.max()).bit_length()):
        held = places[(counts >> bit) & 1 == 1]
        texts, at = np.unique(held // PLANE_BITS, return_inverse=True)
        own = _plane(at * PLANE_BITS + held % PLANE_BITS, len(texts))
        for factor, plane in planes:
            sums[first + texts] += (factor << bit) * np.bitwise_count(own & plane).sum(axis=1, dtype=np.int64)
    return sums


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain, 0 without features) of each row."""
    planes = gain_planes(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            words, features, sums = np.zeros((3, rows), dtype=np.int64)
            for words_of, texts_of, buckets in text_features(batch["text"]):
                words += np.bincount(words_of, minlength=rows)
                features += np.bincount(texts_of, minlength=rows)
                sums += gain_sums(texts_of, buckets, planes, rows)
            yield pa.record_batch([batch["doc_id"], words, features, sums // np.maximum(features, 1)], names=["doc_id", "n_words", "n_features", "weight"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(weigh, schema)


# Draw ---------------------------------------------------------------------
def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the document's id and the seed alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents, likelier the more they resemble the target's texts.

    Reads doc_id and text of `docs` and text of `target`; other columns are
    ignored. Returns one row per input row: doc_id, n_features, weight, score
    and rank, from 1 in the order of the draw, null for rows not drawn. Only
    rows of at least 20 words can be drawn, and only they count for the percent.
    Null and empty texts have no features and a weight of 0. Equal scores go by
    doc_id, nulls last; repeated rows are drawn each for itself. With an empty
    target, rare features gain and common ones lose.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = weigh_documents(docs, gains).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    scored = write_and_read(weighed, scratch_path(docs.sparkSession, "importance"))
    enough = F.col("n_words") >= MIN_WORDS
    # One row per whole-numbered score: some ten thousands at most, however many documents there are.
    higher = (scored.where(enough).groupBy("score").agg(F.count("*").alias("alike"))
              .select("score", (F.sum("alike").over(Window.orderBy(F.desc("score"))) - F.col("alike")).alias("higher"),
                      F.floor(F.sum("alike").over(Window.partitionBy()) * percent / 100).alias("wanted")))
    placed = scored.where(enough).join(higher, "score")
    among = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight")
    near = placed.where("higher < wanted").withColumn("rank", F.col("higher") + F.row_number().over(among))
    drawn = near.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = scored.where(~enough).unionByName(placed.where("higher >= wanted").select(scored.columns)).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(columns).unionByName(rest.select(columns))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of all `documents`, drawn by their likeness to the texts of `benchmark`."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
