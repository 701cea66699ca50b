"""Grouping of linked rows: union-find within a task, star contraction across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

#: Tasks that the neighbours of one node are dealt to.
SALTS = 16


class UnionFind:
    """Disjoint sets over 0..n-1; the smallest member stands for each set."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))], dtype=np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches sorted by `key` so that each table holds all rows of its keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of undirected links: one row (node, component) per linked node.

    `component` is the smallest node reachable. Each pass hooks a node's larger
    neighbours to its smallest one (large star), then its smaller neighbours
    (small star); the number of passes grows with the logarithm of the longest
    chain. Every pass is written to the shared scratch folder; the driver sees
    one checksum a pass. Links with a null end are ignored.
    """
    path = scratch_path(links.sparkSession, "components")
    stars = write_and_read(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), f"{path}/0")
    before, step = None, 0
    while (now := _checksum(stars)) != before:
        before, step = now, step + 1
        stars = write_and_read(_small_star(_large_star(stars)), f"{path}/{step}")
    return stars


def _checksum(stars: DataFrame) -> tuple:
    code = F.xxhash64("node", "component")
    return tuple(stars.agg(F.count("*"), F.bit_xor(code), F.sum(code % 1_000_003)).first())


def _with_lowest(rows: DataFrame, lowest: DataFrame) -> DataFrame:
    """Give each row its node's `lowest`. A node's rows are dealt to several tasks, as one node may have most of them."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("component"), F.lit(SALTS)).cast("int"))
    copies = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["node", "salt"]).drop("salt")


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node"))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    return (_with_lowest(both.where("component > node"), lowest)
            .select(F.col("component").alias("node"), F.least("node", "lowest").alias("component")))


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = _with_lowest(stars, lowest).where("component != lowest").select("component", "lowest")
    return moved.union(lowest).toDF("node", "component").distinct()
