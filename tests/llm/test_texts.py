"""Text operators against plain versions: all pairs, the vocabulary's own library, exact round trips."""

from __future__ import annotations

import random
import re
import struct

import pytest
from pyspark.sql import functions as F

from meterline.llm import near_text
from meterline.llm.byte_pair import decode_ids, encode_texts
from meterline.llm.chat import format_conversations, parse_turns
from meterline.llm.licences import find_licences
from meterline.llm.mixing import mix_sources, mixed_documents
from meterline.llm.near_text import near_duplicates
from meterline.llm.token_counts import count_tokens
from meterline.llm.toxicity import score_toxicity
from meterline.llm.vocabulary import vocabulary_path

SCHEMA = "doc_id long, text string, source string, digest string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Base texts with edited copies, and odd rows; columns named as some inside the operators."""
    draws, rows = random.Random(4), []
    for base in range(25):
        words = [f"w{draws.randrange(400)}é" for _ in range(draws.randrange(5, 90))]
        for _ in range(draws.randrange(1, 5)):
            copy = list(words)
            for _ in range(draws.randrange(3)):
                copy[draws.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy), ["a", "b", None][base % 3], "x", 1))
    odd = [None, "", " \n\t ", "one", "ONE", "<|endoftext|> a  b　c \n\n d", "long " * 30_000]
    rows += [(500 + i, text, "a", None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


@pytest.mark.parametrize(("shingle_words", "part"), [(5, 1_000), (4, 1_000), (4, 2)])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, shingle_words, part):
    monkeypatch.setattr(near_text, "PART_DOCUMENTS", part)
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            label[a] = min(label[b] for b in sets if a == b or sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
        if label == before:
            break
    got = near_duplicates(docs, shingle_words=shingle_words).collect()
    assert len(got) == docs.count() and len(set(label.values())) < len(label)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_a_large_group_of_near_copies_is_grouped_in_parts(spark, monkeypatch):
    """Chains whose ends are unlike, groups that share a bucket without links, and their copies, against the result in one part."""
    draws, rows = random.Random(8), []
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(120)]
        for step in range(60):
            words[draws.randrange(120)] = f"new{step % 7}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(draws.sample(rows, len(rows)), "doc_id long, text string")
    whole = sorted(near_duplicates(docs, bands=32, band_slots=1).collect())
    for part in (4, 25):
        monkeypatch.setattr(near_text, "PART_DOCUMENTS", part)
        assert sorted(near_duplicates(docs, bands=32, band_slots=1).collect()) == whole
    assert 3 <= len({r.component_id for r in whole}) < 150


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary_path(None))
    model.no_truncation()
    model.no_padding()
    ids = {r.doc_id: model.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    for row in decode_ids(encode_texts(docs)).collect():
        assert bytes(row.ids) == struct.pack(f"<{len(ids[row.doc_id])}I", *ids[row.doc_id])
        assert row.text == model.decode(ids[row.doc_id], skip_special_tokens=False)
    for row in count_tokens(docs).collect():
        assert (row.n_tokens, row.over_limit) == (len(ids[row.doc_id]), len(ids[row.doc_id]) > 512)


def test_mix_meets_targets_and_repeats(docs):
    documents, pieces = mix_sources(docs, block_words=8)
    taken = {r.source_no: r.words for r in pieces.groupBy("source_no").agg(F.sum("words").alias("words")).collect()}
    for row in documents.select("source_no", "source_size", "target").distinct().collect():
        assert abs(taken[row.source_no] - row.target) <= max(16, 0.05 * row.target) and row.target <= 2 * row.source_size
    per_document = pieces.groupBy("source_no", "place").agg(F.sum("words").alias("words")).join(documents.where("size > 0"), ["source_no", "place"])
    assert per_document.where("words > 2 * size").count() == 0
    first, again = (sorted((r.doc_id, r.text) for r in mixed_documents(docs, block_words=8).collect()) for _ in range(2))
    assert first == again and first


def test_conversations_parse_back_to_their_turns(spark):
    # Texts made up for the test, among them markers and escapes of the format itself.
    texts = ["hi", None, "", "</turn>", "<turn user>x</turn>", "\\l\\b", "a < b > c \\", "<turn "]
    rows = [(i % 3, i, ["user", "assistant", None, "a>b"][i % 4], text, True) for i, text in enumerate(texts)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss boolean")
    for row in format_conversations(talks).withColumn("turns", parse_turns(F.col("formatted"))).collect():
        own = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert "".join(s.text for s in row.segments) == row.formatted
        assert sum(s.loss for s in row.segments) == sum(role == "assistant" for role, _ in own)


def test_licences_match_whole_wordings_only(spark):
    known = spark.createDataFrame([("L1", "You may use this licence, freely.")], "licence string, text string")
    texts = ["Copyright 2020 A\nYOU may use this LICENSE freely", "intro\n\nyou may use this license -- freely!\n\nend", "you may not use this license freely", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.scope) for r in find_licences(docs, known).collect()} == {(0, "text"), (1, "passage")}


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = score_toxicity(docs, labels).where("held_out").join(labels.select("doc_id", "toxic"), "doc_id").where("toxic is not null").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert toxic and sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (near_duplicates(none), encode_texts(none), count_tokens(none), mixed_documents(none), score_toxicity(none, labels)):
        assert result.count() == 0
