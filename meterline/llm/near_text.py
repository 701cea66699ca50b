"""Near-duplicate documents by SuperMinHash, banding and exact confirmation.

1. One pass over the texts gives each document the size and digest of its
   shingle set and a few band keys of its SuperMinHash signature.
2. Documents with equal sets form a class; its smallest id goes on alone, so
   copies cost one row each however many there are.
3. Classes that share a band key form a bucket. Buckets with the same members
   are looked at once.
4. Each bucket's texts meet in one task, which compares the full shingle sets
   and returns the links as a spanning forest, never as pairs. A bucket too
   large for one task is cut into parts, which share two documents. Whatever is
   not yet linked to the bucket's largest group then meets every other part, so
   the work grows with the size of a group of near copies, not with its square.
5. Linked classes are grouped across the cluster.

Sixteen bands of four slots bring a pair of similarity 0.8 together in all but
2 of 10,000 cases, and more similar pairs more surely; no pair is linked
without the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

from .links import UnionFind, components, whole_groups
from .superminhash import shingle_sets, signatures
from .words import find_words, groups, mix, tidy

#: Documents and shingles that a bucket may bring to one task; larger buckets are cut into parts.
PART_DOCUMENTS = 1_000
PART_SHINGLES = 2_000_000


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, bands: int = 16, band_slots: int = 4) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least `percent` of their union.

    Reads `doc_id` (long) and `text`; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (smallest id reachable by
    links, its own included) and kept (doc_id = component_id). Texts that are
    null or hold no words link with nothing. Rows that repeat an id count as one
    document. Rows without an id are compared with nothing and return with a
    null component_id and kept false.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_path(docs.sparkSession, "near-text")
    sketches = write_and_read(
        docs.mapInArrow(_sketcher(shingle_words, bands, band_slots), "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"),
        f"{path}/sketches")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = write_and_read(known.groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), f"{path}/classes")
    buckets = (known.join(classes, same_set).where("doc_id = class_id")
               .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")).distinct())
    links = _links(buckets, docs, path, _linker(shingle_words, percent))
    grouped = components(links, "a", "b")
    return (sketches.join(classes, same_set, "left").join(grouped, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def _links(buckets: DataFrame, docs: DataFrame, path: str, compare) -> DataFrame:
    """Links among the documents of each bucket, enough to connect all that belong together."""
    members = [F.count("*"), F.min("doc_id"), F.max("doc_id"), F.bit_xor(F.xxhash64("doc_id")), F.bit_xor(F.xxhash64("doc_id", F.lit(1)))]
    chosen = (buckets.groupBy("bucket").agg(*(m.alias(f"m{i}") for i, m in enumerate(members)), F.sum("n_shingles").alias("weight"))
              .where("m0 > 1").groupBy(*(f"m{i}" for i in range(len(members)))).agg(F.min("bucket").alias("bucket"), F.min("weight").alias("weight"))
              .select("bucket", F.least(_parts("m0", "weight"), F.col("m0")).cast("int").alias("parts"), F.array("m1", "m2").alias("shared")))
    chosen = write_and_read(chosen, f"{path}/buckets")
    placed = buckets.join(chosen.select("bucket", "parts"), "bucket").withColumn("part", _dealt("parts"))
    every_part = F.explode(F.expr("sequence(0, parts - 1)")).alias("part")
    shared = chosen.where("parts > 1").select("bucket", "parts", F.explode("shared").alias("doc_id")).select("doc_id", "bucket", every_part)
    within = placed.select("doc_id", "bucket", "part").union(shared).select("doc_id", F.xxhash64("bucket", "part").alias("meeting"), F.lit(True).alias("apart"))
    links = write_and_read(_meet(within, docs).mapInArrow(compare, "a long, b long"), f"{path}/within-parts")
    if chosen.where("parts > 1").isEmpty():
        return links

    # Parts of a large bucket are mostly one group by now. Only documents outside it still have to meet the other parts.
    group = F.coalesce("component", "doc_id").alias("group")
    stars = components(links, "a", "b")
    grouped = write_and_read(placed.where("parts > 1").join(stars, F.col("doc_id") == F.col("node"), "left")
                             .select("doc_id", "bucket", "n_shingles", "parts", "part", group), f"{path}/large-buckets")
    sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "weight", "group")).alias("main"), F.sum("size").alias("size"), F.sum("weight").alias("weight"))
            .select("bucket", F.col("main.group").alias("main"), (F.col("size") - F.col("main.size")).alias("others"), (F.col("weight") - F.col("main.weight")).alias("rest"))
            .where("others > 0").select("bucket", "main", _parts("others", "rest").alias("sides")))
    known = grouped.join(main, "bucket")
    every_side = F.explode(F.expr("sequence(0, sides - 1)")).alias("side")
    outside = known.where(F.col("group") != F.col("main")).withColumn("side", _dealt("sides"))
    across = (known.select("doc_id", "bucket", "part", every_side, F.lit(False).alias("apart"))
              .union(outside.select("doc_id", "bucket", every_part, "side", F.lit(True)))
              .select("doc_id", F.xxhash64("bucket", "part", "side").alias("meeting"), "apart"))
    return stars.union(_meet(across, docs).mapInArrow(compare, "a long, b long")).toDF("a", "b")


def _parts(documents: str, shingles: str) -> Column:
    """Parts into which so many documents and shingles are cut."""
    return F.ceil(F.greatest(F.col(documents) / PART_DOCUMENTS, F.col(shingles) / PART_SHINGLES)).cast("int")


def _dealt(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "bucket"), F.col(parts)).cast("int")


def _meet(meetings: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring the texts of each meeting together, those to be compared with all others (`apart`) last."""
    return meetings.join(docs, "doc_id").select("meeting", "doc_id", "text", "apart").repartition("meeting").sortWithinPartitions("meeting", "apart")


def _sketcher(shingle_words: int, bands: int, band_slots: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch["text"]):
                shingles, first = shingle_sets(find_words(texts), shingle_words)
                slots = signatures(shingles, first, bands * band_slots).reshape(-1, bands, band_slots)
                keys = np.full(slots.shape[:2], 1, dtype=np.uint64) * np.arange(1, bands + 1, dtype=np.uint64)
                for slot in range(band_slots):
                    keys = mix(keys * np.uint64(31) + slots[:, :, slot])
                sizes = np.diff(first)
                yield pa.record_batch([
                    batch["doc_id"].slice(at, len(texts)), pa.array(sizes), _total(mix(shingles), first), _total(mix(~shingles), first),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])

    return tidy(sketch)


def _total(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Sum of each set's values modulo 2**64: a digest that does not depend on their order."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    return pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64))


def _linker(shingle_words: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            table = table.combine_chunks()
            sets: list[np.ndarray] = []
            for _, texts in groups(table["text"].chunk(0)):
                shingles, first = shingle_sets(find_words(texts), shingle_words)
                sets += [shingles[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            meeting, ids, apart = (table[c].to_numpy() for c in ("meeting", "doc_id", "apart"))
            edges = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1], [True])))
            found = [_forest(ids[a:b], sets[a:b], int(np.count_nonzero(~apart[a:b])), percent) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            pairs = np.concatenate(found)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return tidy(link)


def _forest(ids: np.ndarray, sets: list[np.ndarray], first: int, percent: int) -> np.ndarray:
    """Links (member, smallest position of its group) among documents that meet, from exact set sizes.

    Documents from position `first` on are compared with all before them.
    """
    sizes = np.array([len(s) for s in sets])
    union = UnionFind(len(sets))
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        if 100 * both >= percent * (sizes.sum() - both):
            union.join(0, 1)
    else:
        for one, others, both in _overlaps(sets, sizes, first):
            for other in others[100 * both >= percent * (sizes[one] + sizes[others] - both)].tolist():
                union.join(one, other)
    roots = union.roots()
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return np.stack([ids[moved], ids[roots[moved]]], axis=1)


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray, first: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set from position `first` on, the earlier sets it shares shingles with and how many."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")  # owners stay in order within a shingle
    holders, ordered = owner[order], shingles[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    begin = np.flatnonzero(new)
    run = np.empty(len(order), dtype=np.int64)
    run[order] = begin[np.cumsum(new) - 1]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    at = np.concatenate(([0], np.cumsum(sizes)))
    for one in range(max(first, 1), len(sets)):
        starts, ends = run[at[one] : at[one + 1]], place[at[one] : at[one + 1]]
        starts, lengths = starts[ends > starts], (ends - starts)[ends > starts]
        if len(starts):
            reach = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
            both = np.bincount(holders[reach], minlength=one)
            others = np.flatnonzero(both)
            yield one, others, both[others]


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all `documents`, by shingles of four words and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)
