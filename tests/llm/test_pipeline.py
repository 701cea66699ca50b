"""The corpus pipeline's stages on small rows with missing and shared ids."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from meterline.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, evidence double, taken_parts string, key long"


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Documents of the test data, of which one toxic and one clean text come again without an id and under one id."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = spark.read.parquet(f"{sf001}/documents.parquet").join(labels, "doc_id", "left").collect()
    found = {r.doc_id for r in score_toxicity(spark.read.parquet(f"{sf001}/documents.parquet"), labels).where("predicted = 1").collect()}
    rude = next(f"You: {r.text}" for r in rows if r.toxic == 1 and r.doc_id in found and len(r.text) > 500)
    made = [(r.doc_id, r.text, r.lang, r.source, r.n_chars, 1.0, "x", 1) for r in rows]
    # Texts made up for the test.
    kind = " ".join(f"the quiet river{i} of day{i * 7 % 50}" for i in range(60))
    odd = [(None, rude), (None, kind), (90_001, rude + "x"), (90_001, kind.replace("river", "lake")), (None, None), (90_002, ""), (90_003, kind + " end"), (None, kind)]
    return spark.createDataFrame([*made, *((i, text, "en", "s", len(text or ""), 1.0, "x", 1) for i, text in odd)], SCHEMA).cache()


def test_clean_rows_without_an_id_or_with_a_shared_one_stay(spark, docs, sf001):
    kept = pipeline.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns
    texts = [(r.doc_id, (r.text or "")[:3]) for r in kept.where("doc_id is null or doc_id > 90000").collect()]
    assert sorted(texts, key=str) == sorted([(None, "the"), (None, "the"), (90_001, "the"), (None, ""), (90_002, ""), (90_003, "the")], key=str)
    assert kept.count() > 0.9 * docs.count()


def test_one_document_of_each_group_stays(spark, docs, sf001):
    odd = docs.where("doc_id is null or doc_id > 90000")
    kept = pipeline.drop_near_duplicates(spark, odd, sf001)
    assert kept.columns == docs.columns
    # Of the copies of one text the one with an id stays; other texts under a shared id are their own.
    assert sorted(((r.doc_id, (r.text or "")[:14 if (r.text or "").startswith("the") else 5]) for r in kept.collect()), key=str) == sorted(
        [(90_001, "You: "), (90_001, "the quiet lake"), (90_003, "the quiet rive"), (None, ""), (90_002, "")], key=str)


def test_all_stages(spark, docs, sf001, scratch):
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.count() > 500
    assert docs.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]


def test_long_clean_texts_are_judged_like_short_ones(spark, sf001):
    rows, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    clean = [r.text for r in rows.join(labels.where("toxic = 0"), "doc_id").orderBy("doc_id").collect()]
    joined = [(1_000_000 + at, "\n".join((clean[at::7] + clean)[:600])) for at in range(7)] if len(clean) > 300 else []
    scored = score_toxicity(rows.select("doc_id", "text").union(spark.createDataFrame(joined, "doc_id long, text string")), labels).where("doc_id >= 1000000").collect()
    assert len(scored) == 7 and not any(r.predicted for r in scored) and max(r.score for r in scored) < 0.2
