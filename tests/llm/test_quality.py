"""Quality rules against a plain version, and against labelled documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from meterline.llm.quality import COMMON_WORDS, divergence, judge_quality


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, lines = Counter(runs), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = len({i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(3)})
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_counts_equal_plain_version(spark):
    draws = random.Random(5)
    texts = [None, "", " \n\t\n ", "a", "a a a a", "é# 漢字&| \x1f <b>\x0b\x0c c d", "x\ny\nx \nx\n\n\nx", "a b c a b c d " * 9000]
    texts += ["".join(draws.choice(["ab", "c", "É", "#", "|", "7"]) + draws.choice([" ", "\n", "", "\r", "  "]) for _ in range(draws.randrange(250))) for _ in range(60)]
    docs = [(i, text, ["en", "fr", None][i % 3], "x", 1) for i, text in enumerate([*texts, texts[9]])] + [(None, texts[9], None, None, None)]
    rows = judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, words string, of int")).collect()
    assert Counter(map(lambda r: tuple(r)[:7], rows)) == Counter((i, *_plain(text)) for i, text, *_ in docs)
    assert not any(r.kept and r.base_failed for r in rows)


def test_divergence_is_the_jensen_shannon_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.2, 0.7]
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    plain = math.sqrt(sum(a * math.log2(a / m) for x in (p, q) for a, m in zip(x, mean) if a) / 2)
    row = spark.createDataFrame([(p, q)], "p array<double>, q array<double>").select(divergence("p", "q").alias("far"), divergence("p", "p").alias("same")).first()
    assert abs(row.far - plain) < 1e-12 and row.same == 0 and COMMON_WORDS > 1


def test_labelled_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = judge_quality(docs).where("not base_failed").join(labels.select("doc_id", "quality"), "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.quality == quality] for quality in (1, 0))
    assert bad and sum(bad) <= 0.05 * len(bad) and sum(good) >= 0.99 * len(good)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
