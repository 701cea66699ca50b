"""Mixing sources to target weights in fixed-length blocks of words.

Each source's documents are laid end to end, in an order drawn from their ids,
and packed into blocks. The mix is a row of slots, dealt to output shards; each
shard draws from a multinomial distribution how many of its slots each source
gets, out of what the source still owes, so that all shards together meet every
target. A source's slots run through pseudorandom permutations of its block
numbers, a new one each time all blocks are used up, and slots and blocks join
on source and block number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.plans.storage import scratch_path, write_and_read

from .words import find_words, groups, mix, text_bytes

BLOCK_WORDS = 128
SHARDS = 256
#: Groups that a source's documents are numbered in, so that a large source is numbered by many tasks.
LANES = 512
WEIGHTS = (3, 1, 2)
#: Slots that a task draws, as long as there are more shards than tasks.
TASK_SLOTS = 50_000


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share `total` by weight; no share exceeds `most` times its size, and the excess goes to the others by weight."""
    shares, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    while free:
        rest = total - sum(shares)
        level = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * level >= most * sizes[i]]
        for i in full or free:
            shares[i] = most * sizes[i] if full else weights[i] * level
        free = [i for i in free if i not in set(full)] if full else []
    return shares


def plan_mix(sizes: DataFrame, *, share: float = 1.5, most: int = 2, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> list[tuple]:
    """Targets of all sources: (source, size, target, blocks, slots), sources by code point and null last.

    `sizes` has source and size, one row a document. One row a source comes to
    the driver; a corpus has few sources.
    """
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [r["size"] for r in rows]
    shares = targets(words, [weights[i % len(weights)] for i in range(len(rows))], share * sum(words), most)
    plan = []
    for row, size, target in zip(rows, words, shares, strict=True):
        blocks = math.ceil(size / block_words)
        plan.append((row.source, size, float(target), blocks, min(round(target / size * blocks), most * blocks) if size else 0))
    return plan


def deal_slots(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: a multinomial draw a shard from what is left of each source."""
    left, draws = np.array(slots, dtype=np.int64), np.random.default_rng(seed)
    dealt = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        wanted = -(-int(left.sum()) // (shards - shard))
        while wanted:
            drawn = np.minimum(draws.multinomial(wanted, left / left.sum()), left)
            dealt[shard] += drawn
            left -= drawn
            wanted -= int(drawn.sum())
    return dealt


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1: a four-round Feistel network, applied again while it leaves the range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, going = index.astype(np.uint64), np.arange(len(index))
    while len(going):
        left, right = out[going] >> np.uint64(half), out[going] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % 2**64)) & low)
        out[going] = left << np.uint64(half) | right
        going = going[out[going] >= size]
    return out.astype(np.int64)


def _draw_blocks(blocks: list[int], seed: int):
    """Turn runs of slots (source_no, shard, first, count) into rows that name each slot's block."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                source, size, end = run["source_no"], blocks[run["source_no"]], run["first"] + run["count"]
                for at in range(run["first"], end, 100_000):
                    slot = np.arange(at, min(at + 100_000, end))
                    block, turn = slot % size, slot // size
                    for t in np.unique(turn).tolist():
                        block[turn == t] = permute(block[turn == t], size, (seed * 1_000_003 + source) * 1_009 + t)
                    same = [np.full(len(slot), v) for v in (source, run["shard"])]
                    yield pa.record_batch([same[0], same[1], slot, turn, block], names=["source_no", "shard", "slot", "turn", "block"])

    return draw


def mix_sources(docs: DataFrame, *, share: float = 1.5, most: int = 2, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                shards: int = SHARDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of `docs` so that together they give `share` times all words, divided by weight.

    Reads doc_id, source and text; other columns are ignored. Weights go round
    the sources by code point, null last. No source and no document is taken
    more than `most` times. Words are runs of characters other than ASCII white
    space. Equal input gives an equal mix.

    Returns two tables:

    - documents: doc_id, digest (of the text), source, source_no, size,
      source_size, target and place (words before it in its source), one row
      per input row. Null and empty texts have size 0 and are not in the mix.
    - pieces: the mix, one row for each part of a document in a slot: shard,
      slot, turn (how often the source was used up before), source_no, place,
      first and words (the part's range of the document's words).
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "mixing")
    texts = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("digest"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sizes = write_and_read(texts.mapInArrow(_measure, f"doc_id {kind}, source string, digest long, size long"), f"{path}/sizes")
    plan = plan_mix(sizes, share=share, most=most, weights=weights, block_words=block_words)
    sources = spark.createDataFrame([(i, *p[:3]) for i, p in enumerate(plan)], "source_no long, name string, source_size long, target double")
    documents = write_and_read(_place(sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))), f"{path}/documents")

    dealt = deal_slots([p[4] for p in plan], shards, seed)
    first = np.cumsum(dealt, axis=0) - dealt
    runs = [(int(source), int(shard), int(first[shard, source]), int(dealt[shard, source])) for shard, source in zip(*np.nonzero(dealt), strict=True)]
    slots = (spark.createDataFrame(runs, "source_no long, shard long, first long, count long")
             .repartition(min(shards, 1 + int(dealt.sum()) // TASK_SLOTS), "shard")
             .mapInArrow(_draw_blocks([p[3] for p in plan], seed), "source_no long, shard long, slot long, turn long, block long"))
    # Spark sizes both sides by what they are made from, before they grow to the size of the corpus; neither may be broadcast.
    return documents, slots.hint("merge").join(_blocks(documents, block_words).hint("merge"), ["source_no", "block"]).drop("block")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [find_words(texts).counts for _, texts in groups(batch["text"])]
        yield pa.record_batch([*batch.columns[:3], pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *sizes]))], names=["doc_id", "source", "digest", "size"])


def _place(sizes: DataFrame) -> DataFrame:
    """Lay each source's documents end to end: running sums within lanes, after the totals of earlier lanes."""
    sizes = sizes.withColumn("lane", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(LANES)))
    lanes = (sizes.groupBy("source_no", "lane").agg(F.sum("size").alias("lane_size"))
             .withColumn("lane_end", F.sum("lane_size").over(Window.partitionBy("source_no").orderBy("lane"))))
    so_far = Window.partitionBy("source_no", "lane").orderBy("doc_id", "digest", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sizes.withColumn("upto", F.sum("size").over(so_far)).join(lanes, ["source_no", "lane"])
            .select("doc_id", "digest", "source", "source_no", "size", "source_size", "target",
                    (F.col("lane_end") - F.col("lane_size") + F.col("upto") - F.col("size")).alias("place")))


def _blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Parts of documents by the block they lie in."""
    place, size, block = F.col("place"), F.col("size"), F.col("block")
    numbers = F.sequence(F.floor(place / block_words), F.floor((place + size - 1) / block_words))
    first = F.greatest(block * block_words - place, F.lit(0))
    return (documents.where("size > 0").select("source_no", "place", "size", F.explode(numbers).alias("block"))
            .select("source_no", "block", "place", first.alias("first"), (F.least((block + 1) * block_words - place, size) - first).alias("words")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the rows of `docs` with the text that each turn of their source takes from them.

    A document comes once for each turn that takes any of it, so at most as
    often as mix_sources allows. Parts that do not follow each other are joined
    by a line break. `n_chars`, where there is one, is the length of the new
    text; all other columns stay.
    """
    documents, pieces = mix_sources(docs, **options)
    longest = max(docs.columns, key=len)
    own_digest, parts = f"{longest}_digest", f"{longest}_parts"  # names that no column of docs has
    taken = (pieces.groupBy("source_no", "place", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias(parts))
             .join(documents.where("size > 0"), ["source_no", "place"]).select("doc_id", "digest", parts))
    texts = docs.withColumn(own_digest, F.xxhash64("text")).dropDuplicates(["doc_id", own_digest])
    rows = texts.alias("t").join(taken.alias("m"), F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col(own_digest) == F.col("m.digest")))
    rows = rows.select("t.*", parts).drop(own_digest)
    cut = rows.mapInArrow(_cut, T.StructType([*docs.schema.fields]))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, found = batch.schema.get_field_index("text"), []
        for begin, texts in groups(batch.column(at)):
            words, raw = find_words(texts), texts.to_pylist()
            ends = text_bytes(texts)[1]
            for i, parts in enumerate(batch.column(batch.num_columns - 1).slice(begin, len(texts)).to_pylist()):
                found.append(_join_parts(raw[i].encode(), words.starts[words.first[i] : words.first[i + 1]] - ends[i], words.ends[words.first[i] : words.first[i + 1]] - ends[i], parts))
        columns = [pa.array(found, pa.string()) if i == at else column for i, column in enumerate(batch.columns[:-1])]
        yield pa.record_batch(columns, names=batch.schema.names[:-1])


def _join_parts(text: bytes, starts: np.ndarray, ends: np.ndarray, parts: list[dict]) -> str:
    runs: list[list[int]] = []
    for part in parts:
        if runs and runs[-1][1] == part["first"]:
            runs[-1][1] += part["words"]
        else:
            runs.append([part["first"], part["first"] + part["words"]])
    if runs == [[0, len(starts)]]:
        return text.decode()
    return "\n".join(text[starts[a] : ends[b - 1]].decode() for a, b in runs)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix of all `documents` takes from each document, beside its source's target."""
    documents, pieces = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    taken = pieces.groupBy("source_no", "place").agg(F.sum("words").alias("words"))
    return (documents.join(taken, ["source_no", "place"], "left")
            .select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long").alias("taken"), "source"))
