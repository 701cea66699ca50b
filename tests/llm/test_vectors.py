"""Near-duplicate vectors and nearest neighbours against comparisons of all pairs."""

from __future__ import annotations

import numpy as np

from meterline.llm.multi_index import nearest_neighbours
from meterline.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def _rows(seed: int = 3) -> list[tuple]:
    """Groups of close vectors, copies, and odd rows."""
    draws, rows = np.random.default_rng(seed), []
    for group in range(40):
        centre = draws.normal(size=16)
        for _ in range(int(draws.integers(1, 9))):
            rows.append((len(rows), [float(v) for v in centre + draws.normal(size=16) * 0.2], group % 3, "x"))
    rows += [(1000 + i, rows[5][1], rows[5][2], None) for i in range(30)]
    rows += [(2000, None, 1, "x"), (2001, [0.0] * 16, 1, "x"), (2002, [float("nan")] * 16, 1, "x"), (2003, [1.0, 2.0], 1, "x"), (2004, [], 1, "x"),
             (2005, [None] + [1.0] * 15, 1, "x"), (2006, rows[5][1], None, "x"), (2007, [float("inf")] * 16, 1, "x")]
    return rows


def _sound(rows: list[tuple]) -> dict[int, np.ndarray]:
    found = {}
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == 16 and None not in vector:
            x = np.array(vector, dtype=np.float32).astype(float)
            if np.isfinite(x).all() and x.any():
                found[vec_id] = x
    return found


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rows = _rows()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    sound, labels = _sound(rows), {r[0]: r[2] for r in rows}
    near = {a: [b for b in sound if b != a and labels[a] is not None and labels[a] == labels[b]
                and sound[a] @ sound[b] >= 0.93 * np.linalg.norm(sound[a]) * np.linalg.norm(sound[b])] for a in sound}
    assert len(got) == len(rows) and sum(map(len, near.values())) > 900
    for vec_id, *_ in rows:
        reached, new = {vec_id}, [vec_id]
        while new:
            new = [b for a in new for b in near.get(a, []) if b not in reached]
            reached.update(new)
        assert got[vec_id] == (len(near.get(vec_id, [])), min(reached), min(reached) == vec_id)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    from meterline.llm import near_vectors

    vectors = spark.createDataFrame(_rows(), SCHEMA)
    whole = sorted(near_duplicate_vectors(vectors).collect())
    monkeypatch.setattr(near_vectors, "PART_VECTORS", 3)
    assert sorted(near_duplicate_vectors(vectors).collect()) == whole


def test_exact_search_equals_all_pairs_with_ties_to_smaller_ids(spark):
    rows = _rows()
    vectors, sound = spark.createDataFrame(rows, SCHEMA), _sound(rows)
    got: dict[int, list] = {}
    for r in nearest_neighbours(vectors.where("vec_id % 5 = 0"), vectors, top=7, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    assert set(got) == {i for i in sound if i % 5 == 0}
    for query, found in got.items():
        scores = sorted((-round(float(np.sum(sound[query] * x)), 9), i) for i, x in sound.items() if i != query)[:7]
        assert found == [(rank, i, -score) for rank, (score, i) in enumerate(scores, start=1)]


def test_search_of_part_of_the_entries_finds_most_neighbours(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    queries = vectors.where("vec_id % 20 = 0")
    found, exact = ({(r.query_id, r.vec_id) for r in nearest_neighbours(queries, vectors, share=share).collect()} for share in (0.6, 1.0))
    assert len(found & exact) >= 0.9 * len(exact)


def test_a_very_common_vector_hides_no_neighbours(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    copies = vectors.where("vec_id = 7").selectExpr("explode(sequence(1000001L, 1002000L)) AS vec_id", "embedding")
    table, queries = vectors.union(copies), vectors.where("vec_id % 20 = 0")
    found, exact = ({(r.query_id, r.vec_id) for r in nearest_neighbours(queries, table, share=share).collect()} for share in (0.6, 1.0))
    assert len(found & exact) >= 0.9 * len(exact)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (2, [0.5, 0.5], 1, "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, few).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    none = few.where("vec_id < 0")
    assert nearest_neighbours(none, none).count() == near_duplicate_vectors(none).count() == 0
    assert nearest_neighbours(few, none).count() == 0
