"""Near-duplicate embeddings by cross-polytope hashing and exact comparison.

1. Equal vectors with equal labels form a class, which goes on as one row.
2. Every class is put into three buckets of each hash table.
3. The vectors of a bucket meet in one task, which compares them exactly. A
   bucket too large for one task is cut into parts, and every two parts meet.
4. A meeting returns one row per class: the number of its links and one link of
   a spanning forest, never all pairs. Two classes that share several buckets
   are counted in the first of them only, so the numbers add up.
5. Linked classes are grouped across the cluster.

With eight tables of three probes each, two vectors of 64 components and a
cosine of 0.93 miss each other in fewer than 1 of 10,000 cases, closer ones more
rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

from .cross_polytope import PROBES, probe_keys
from .links import UnionFind, components, whole_groups
from .vectors import matrix, sound_vectors

#: Vectors of a bucket that one task takes; larger buckets are cut into parts.
PART_VECTORS = 2_000
#: Vectors that are compared with all others of a meeting at once.
_AT_ONCE = 256


def near_duplicate_vectors(vectors: DataFrame, *, least: float = 0.93, tables: int = 8) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `least`, and group them.

    Reads vec_id, embedding and label; other columns are ignored. Returns one
    row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, its own included) and kept (vec_id
    = component_id). Rows without a label and those that sound_vectors leaves
    out link with nothing. Rows that repeat id, vector and label count once.
    """
    path = scratch_path(vectors.sparkSession, "near-vectors")
    sound = write_and_read(sound_vectors(vectors.where("label is not null"), "label"), f"{path}/sound")
    classes = write_and_read(
        sound.groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
        .mapInArrow(_hasher(tables), f"class_id long, label {sound.schema['label'].dataType.simpleString()}, vector array<double>, copies long, keys array<int>"),
        f"{path}/classes")
    links = write_and_read(_meet(classes, f"{path}/buckets").mapInArrow(_linker(least, tables), "class_id long, other long, links long"), f"{path}/links")
    counts = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    linked = classes.select("class_id", "label", "vector", "copies").join(counts, "class_id", "left").join(
        components(links, "class_id", "other"), F.col("class_id") == F.col("node"), "left")
    members = (sound.join(linked, ["label", "vector"])
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "class_id").alias("component"))
               .groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def _hasher(tables: int):
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = probe_keys(_unit(matrix(batch["vector"])), tables).reshape(-1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, tables * PROBES, dtype=np.int32)), pa.array(keys))
                yield pa.record_batch([batch["class_id"], batch["label"], batch["vector"], batch["copies"], lists],
                                      names=["class_id", "label", "vector", "copies", "keys"])

    return hash_


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _meet(classes: DataFrame, path: str) -> DataFrame:
    """Bring the vectors of each bucket together: rows of a meeting follow each other."""
    places = classes.select("class_id", "label", F.posexplode("keys").alias("probe", "key")).select(
        "class_id", "label", F.floor(F.col("probe") / PROBES).cast("int").alias("table"), "key")
    bucket = ["label", "table", "key"]
    shared = places.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    shared = write_and_read(shared.select(*bucket, F.ceil(F.col("size") / PART_VECTORS).cast("int").alias("parts")), path)
    own = F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")
    meetings = (places.join(shared, bucket).select("class_id", *bucket, own.alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("with"))
                .withColumn("meeting", F.xxhash64(*bucket, F.least("own", "with"), F.greatest("own", "with"))))
    return (meetings.select("class_id", "meeting", "table", "key", "own", (F.col("own") == F.col("with")).alias("within"))
            .join(classes.select("class_id", "vector", "copies", "keys"), "class_id").repartition("meeting").sortWithinPartitions("meeting"))


def _linker(least: float, tables: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            table = table.combine_chunks()
            ids, copies, own, at, key, meeting = (table[c].to_numpy() for c in ("class_id", "copies", "own", "table", "key", "meeting"))
            x, keys, within = _unit(matrix(table["vector"])), matrix(table["keys"]).reshape(-1, tables, PROBES), table["within"].to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1], [True])))
            found = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                links, roots = _compare(x[a:b], copies[a:b], None if within[a] else own[a:b], keys[a:b], int(at[a]), int(key[a]), least)
                some = np.flatnonzero(links)
                found.append(np.stack([ids[a:b][some], ids[a:b][roots[some]], links[some]]))
            yield pa.record_batch(list(np.concatenate(found, axis=1)), names=["class_id", "other", "links"])

    return link


def _compare(x: np.ndarray, copies: np.ndarray, parts: np.ndarray | None, keys: np.ndarray, table: int, key: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors linked with each one in this bucket first, and the smallest position of each one's group.

    With `parts`, only vectors of different parts are compared.
    """
    links, union = np.zeros(len(x), dtype=np.int64), UnionFind(len(x))
    for start in range(0, len(x), _AT_ONCE):
        close = x[start : start + _AT_ONCE] @ x[start:].T >= least
        close &= np.arange(close.shape[0])[:, None] < np.arange(close.shape[1])
        if parts is not None:
            close &= parts[start : start + _AT_ONCE, None] != parts[start:]
        one, other = np.nonzero(close)
        one, other = one + start, other + start
        for earlier in range(table + 1):
            if not len(one):
                break
            same = np.zeros(len(one), dtype=bool)
            for probe in range(PROBES):
                mine = keys[one, earlier, probe]
                met = (keys[other, earlier] == mine[:, None]).any(axis=1)
                same |= met if earlier < table else met & (mine < key)
            one, other = one[~same], other[~same]
        np.add.at(links, one, copies[other])
        np.add.at(links, other, copies[one])
        _join_all(union, one, other)
    return links, union.roots()


def _join_all(union: UnionFind, one: np.ndarray, other: np.ndarray) -> None:
    """Join many pairs: first one for each vector, then those that still connect different groups."""
    first = np.unique(other, return_index=True)[1]
    for a, b in zip(one[first].tolist(), other[first].tolist(), strict=True):
        union.join(a, b)
    if len(first) < len(one):
        roots = union.roots()
        pairs = np.stack([roots[one], roots[other]], axis=1)
        for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).tolist():
            union.join(a, b)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all `embeddings`, within equal labels and from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
