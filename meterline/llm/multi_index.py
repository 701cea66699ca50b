"""Approximate nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised separately, so K centroids a half make
K * K cells. A query walks the pairs of centroids by their summed nearness,
best first, with a heap, until the cells passed hold a given share of all
entries; the entries of those cells are ranked anew by their original vectors.

Entries are parted by their first centroid, and a centroid with many entries is
split further. A task holds one such part and streams a block of queries past
it, keeping each query's nearest.

Of equal vectors only the `top` + 1 smallest ids become entries: no other can
be among a query's nearest, as ties go to the smaller id. So a vector that is
very common neither fills the share that a query visits nor the task it is in.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

from .vectors import matrix, sound_vectors

#: Centroids of each half, at most 63; and vectors that they are fitted on, about.
CENTROIDS = 32
SAMPLE_VECTORS = 20_000
#: Entries in a part and queries in a block.
PART_ENTRIES = 20_000
BLOCK_QUERIES = 20_000
#: Queries that are compared with a part at once.
_AT_ONCE = 256


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method, from evenly spaced points of the sample; fewer points give fewer centroids."""
    points = np.unique(points, axis=0)
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = assign(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def walk_cells(near_a: np.ndarray, near_b: np.ndarray, sizes: np.ndarray, wanted: float) -> dict[int, int]:
    """Cells of a query, nearest first, until they hold `wanted` entries: first centroid -> bits of second ones."""
    by_a, by_b = np.argsort(-near_a, kind="stable").tolist(), np.argsort(-near_b, kind="stable").tolist()
    a, b, sizes = near_a.tolist(), near_b.tolist(), sizes.tolist()
    passed: dict[int, int] = {}
    heap, held = [(-a[by_a[0]] - b[by_b[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if size := sizes[by_a[i]][by_b[j]]:
            passed[by_a[i]] = passed.get(by_a[i], 0) | 1 << by_b[j]
            held += size
        if j + 1 < len(by_b):
            heapq.heappush(heap, (-a[by_a[i]] - b[by_b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_a):
            heapq.heappush(heap, (-a[by_a[i + 1]] - b[by_b[0]], i + 1, 0))
    return passed


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, *, top: int = 20, share: float = 0.6, centroids: int = CENTROIDS) -> DataFrame:
    """The `top` rows of `vectors` with the largest inner product for each query, among the nearest `share` of entries.

    Both tables have vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. A row
    is no neighbour of its own id. Rows that sound_vectors leaves out take no
    part. A query gets all other rows if there are at most `top`. `share` = 1
    makes the search exact.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "multi-index")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = write_and_read(sound_vectors(vectors).withColumn("copy", copy).where(F.col("copy") <= top + 1).drop("copy"), f"{path}/entries")
    total = entries.count()
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_VECTORS / max(total, 1)) * (1 << 30))
    sample = entries.where(picked).select("vector").toArrow()["vector"] if total else pa.array([], pa.list_(pa.float64()))
    points = matrix(sample) if len(sample) else np.zeros((1, 2))
    half = points.shape[1] // 2
    books = fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids)

    indexed = write_and_read(entries.mapInArrow(_placer(books), "vec_id long, vector array<double>, a int, b int"), f"{path}/indexed")
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for row in indexed.groupBy("a", "b").count().collect():
        sizes[row["a"], row["b"]] = row["count"]
    asked = sound_vectors(queries).where(F.size("vector") == points.shape[1])
    blocks = -(-asked.count() // BLOCK_QUERIES)
    splits = F.element_at(F.array(*(F.lit(max(1, -(-int(n) // PART_ENTRIES))) for n in sizes.sum(axis=1))), F.col("a") + 1).cast("long")

    # Entries and queries meet by first centroid, split and block; entries come first.
    wanted = total if total <= top + 1 else max(share * total, top + 1)
    walks = asked.mapInArrow(_walker(books, sizes, wanted), "vec_id long, vector array<double>, a int, bits long")
    held = indexed.select("vec_id", "vector", "a", F.col("b").cast("long").alias("bits"), F.lit(0).alias("asks"), F.pmod(F.xxhash64("vec_id"), splits).alias("split"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks - 1, 0)).cast("long"))).alias("block"))
    asking = walks.select("vec_id", "vector", "a", "bits", F.lit(1).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), splits - 1)).alias("split"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)).cast("long")).alias("block"))
    meeting = ["a", "split", "block"]
    found = (held.unionByName(asking).repartition(*meeting).sortWithinPartitions(*meeting, "asks")
             .mapInArrow(_ranker(top), "query_id long, vec_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def _placer(books: tuple[np.ndarray, np.ndarray]):
    half = books[0].shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"])
                cells = [pa.array(assign(part, book).astype(np.int32)) for part, book in zip((x[:, :half], x[:, half:]), books, strict=True)]
                yield pa.record_batch([batch["vec_id"], batch["vector"], *cells], names=["vec_id", "vector", "a", "b"])

    return place


def _walker(books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, wanted: float):
    half = books[0].shape[1]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                x = matrix(rows["vector"])
                near = x[:, :half] @ books[0].T, x[:, half:] @ books[1].T
                steps = [(i, a, bits) for i, pair in enumerate(zip(*near, strict=True)) for a, bits in walk_cells(*pair, sizes, wanted).items()]
                if not steps:
                    continue
                own, a, bits = (pa.array(values, kind) for values, kind in zip(zip(*steps, strict=True), (pa.int64(), pa.int32(), pa.int64()), strict=True))
                yield pa.record_batch([rows["vec_id"].take(own), rows["vector"].take(own), a, bits], names=["vec_id", "vector", "a", "bits"])

    return walk


def _ranker(top: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, entries = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("a", "split", "block", "asks")], axis=1)
            edges = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True]))) if len(keys) else []
            for at, end in zip(edges[:-1], edges[1:], strict=True):
                rows, key = batch.slice(at, end - at), tuple(keys[at, :3])
                if key != part:
                    part, held, entries = key, [], None
                if not keys[at, 3]:
                    held.append(rows)
                elif held:
                    entries = entries or _Part(pa.Table.from_batches(held), top)
                    for some in range(0, len(rows), _AT_ONCE):
                        yield entries.nearest(rows.slice(some, _AT_ONCE))

    return rank


class _Part:
    """Entries of one part, ordered by cell."""

    def __init__(self, rows: pa.Table, top: int) -> None:
        ids, x, cells = rows["vec_id"].to_numpy(), matrix(rows["vector"]), rows["bits"].to_numpy()
        order = np.argsort(cells, kind="stable")
        self.ids, self.x, self.top = ids[order], x[order], top
        self.cells, self.starts = np.unique(cells[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        ids, q, bits = queries["vec_id"].to_numpy(), matrix(queries["vector"]), queries["bits"].to_numpy()
        scores = np.full((len(ids), len(self.ids)), -np.inf)
        for cell, start, end in zip(self.cells, self.starts, self.ends, strict=True):
            asks = np.flatnonzero(bits >> cell & 1)
            scores[asks, start:end] = q[asks] @ self.x[start:end].T
        scores[ids[:, None] == self.ids] = -np.inf
        least = np.partition(scores, -self.top, axis=1)[:, -self.top] if len(self.ids) > self.top else np.full(len(ids), -np.inf)
        # Products of a whole matrix round differently by position: leave room, then score the few that remain one by one.
        least = np.where(np.isfinite(least), least - 1e-9 * np.abs(least) - 1e-300, least)
        own, at = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", q[own], self.x[at])
        order = np.lexsort((self.ids[at], -exact, own))
        own, at, exact = own[order], at[order], exact[order]
        best = np.arange(len(own)) - np.searchsorted(own, own) < self.top
        return pa.record_batch([ids[own[best]], self.ids[at[best]], exact[best]], names=["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all `embeddings` to every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
