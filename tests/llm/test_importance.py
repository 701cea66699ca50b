"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from meterline.llm import importance
from meterline.llm.importance import resample, text_features

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> tuple[int, Counter]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), Counter(zlib.crc32(f.encode()) % 10000 for f in found)


def _plain(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    counted = [(doc_id, *_features(text)) for doc_id, text in docs]
    s, t = sum((c for _, _, c in counted), Counter()), sum((_features(text)[1] for text in target), Counter())
    size, aim = s.total() + 10000, t.total() + 10000
    rows = []
    for doc_id, words, counts in counted:
        gains = sum(n * math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b, n in counts.items())
        weight = gains // counts.total() if counts else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0], r[2], r[3]))
    ranks = {id(r): i for i, r in enumerate(able[: 25 * len(able) // 100], start=1)}
    return Counter((r[0], *r[2:], ranks.get(id(r))) for r in rows)


def _texts() -> list[str | None]:
    draws = random.Random(3)
    texts = [" ".join(draws.choice(["The", "é", "naïve", "x1", "w%d" % draws.randrange(40), "q" * 70, "-", "a_b", "漢字"]) for _ in range(draws.randrange(90)))
             for _ in range(120)]
    return texts + [None, "", " \n ", "z" * 900, "word " * 5000, "x y" * 400, "ab"]


@pytest.mark.parametrize("block", [importance.BLOCK_BYTES, 300, 7])
def test_features_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK_BYTES", block)
    texts = _texts()
    words, buckets = Counter(), [Counter() for _ in texts]
    for words_of, texts_of, found in text_features(pa.array(texts)):
        words.update(words_of.tolist())
        for i, bucket in zip(texts_of.tolist(), found.tolist()):
            buckets[i][bucket] += 1
    assert [(words[i], b) for i, b in enumerate(buckets)] == list(map(_features, texts))


def test_equals_plain_version(spark):
    texts = _texts()
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, texts[5])]
    target = [texts[1], None, "the naïve W1 w2"]
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, higher string")
    got = resample(rows.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, got.collect())) == _plain(docs, target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert resample(docs.where("false"), docs).count() == 0
    assert [r.rank for r in resample(docs, docs.where("false")).collect()] == [None, None]
