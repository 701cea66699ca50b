"""The Merkle manifest against a plain version."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from meterline.llm import manifest
from meterline.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, got string, start int, path string"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree, and each node's siblings before and behind it, level by level."""
    below, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, below):
            first = at - at % 8
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        nodes, below = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in below]
    return nodes[0], paths


def _plain(docs: list[tuple]) -> Counter:
    def leaf(doc_id, source, lang, n_chars, text):
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    langs = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted(((d[0] is not None, d[0] or 0, leaf(*d[:5]), leaf(*d[:4], d[5]), d[0]) for d in docs if d[2] == lang)) for lang in langs]
    trees = [_tree([row[2] for row in group]) for group in groups]
    root, outer = _tree([top for top, _ in trees])
    rows = Counter()
    for group, (subroot, paths), above in zip(groups, trees, outer):
        for (_, _, own, node, doc_id), path in zip(group, paths):
            for before, after in path + above:
                node = _digest(before, node, after)
            rows[(doc_id, own, subroot, root, _digest(*(b + a for b, a in path + above)), node, node == root)] += 1
    return rows


def _docs(count: int) -> list[tuple]:
    # Languages of one row, of one run and of many; every fifth text was changed on the way.
    langs = ["en"] * 12 + ["é", "zh", None]
    docs = [(i * 7 % 1000, "s", langs[i % len(langs)] if i > 9 else f"l{i}", i, f"Text {i} é", f"Text {i} é" if i % 5 else None, 1, "x") for i in range(count)]
    return [*docs, docs[20], (None, None, "en", None, None, None, None, None), (None, None, "en", None, None, None, None, None), (5, None, None, 3, "", "", 0, "")]


def test_equals_plain_version(spark):
    docs = _docs(700)
    got = prove_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), "got").collect()
    assert Counter(map(tuple, got)) == _plain(docs)


def test_trees_of_several_superblocks(spark):
    docs = [(i, "s", "en" if i % 9 else "fr", i, "t", "t" if i % 4 else "T", 1, "x") for i in range(9_500)]
    got = prove_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), "got").collect()
    assert Counter(map(tuple, got)) == _plain(docs)


@pytest.mark.parametrize("docs", [[], [(1, "s", "en", 1, "a", "b", 1, "x")]])
def test_smallest_tables(spark, docs):
    assert Counter(map(tuple, prove_documents(spark.createDataFrame(docs, SCHEMA), "got").collect())) == (_plain(docs) if docs else Counter())
    assert manifest.SUPERBLOCK == 4096
