"""Licence texts in the forms that files and pages give them."""

from __future__ import annotations

import textwrap

import pytest

from meterline.llm.licence_texts import LICENCE_TEXTS
from meterline.llm.licences import find_licences, known_licences

SCHEMA = "doc_id long, text string, licence string, words int, length int"


def _text(licence: str) -> str:
    return next(text for name, text in LICENCE_TEXTS if name == licence)


def _wrapped(text: str, width: int, mark: str = "") -> str:
    return "\n".join(mark + line for part in text.split("\n\n") for line in [*textwrap.wrap(part, width), ""])


# Made-up files: licences as they stand in repositories and on pages.
CASES = {
    "titled": ("MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + _text("MIT"), {("MIT", "text", 1)}),
    "other title": ("The MIT License (MIT)\nCopyright © 2013-2015 Jane Doe\n" + _text("MIT"), {("MIT", "text", 1)}),
    "inside a document": ("Some words first. " + _text("MIT") + " And more words.", {("MIT", "passage", 1)}),
    "one line": ("Copyright 2020 Jane Doe " + " ".join(_text("MIT").split()), {("MIT", "text", 1)}),
    "wrapped at 80": (_wrapped(_text("MIT"), 80), {("MIT", "text", 1)}),
    "isc at 75": (_wrapped(_text("ISC"), 75), {("ISC", "text", 1)}),
    "isc at 78 in a comment": ("/*\n" + _wrapped(_text("ISC"), 78, " * ") + "\n */\nint main() {}", {("ISC", "passage", 1)}),
    "notice after a copyright": ("Copyright 2020 X. Released under the MIT License.", {("MIT", "text", 1)}),
    "own name in the clause": ("Copyright (c) 2001, Example Corp.\nAll rights reserved.\n\n" + _text("BSD-3-Clause").replace("the copyright holder nor", "Example Corp. nor"),
                               {("BSD-3-Clause", "text", 1)}),
    "bullets": (_text("BSD-2-Clause").replace("1. ", "* ").replace("2. ", "* "), {("BSD-2-Clause", "text", 1)}),
    "long": (_text("GPL-3.0"), {("GPL-3.0", "text", 1)}),
    "apache with a name": (_text("Apache-2.0").replace("[yyyy] [name of copyright owner]", "2019 Example Corp"), {("Apache-2.0", "text", 1)}),
    "two": (_text("Apache-2.0")[:3000] + "\n" + _text("ISC") + "\n" + _text("Zlib") + "\n" + _text("ISC"), {("ISC", "passage", 2), ("Zlib", "passage", 1)}),
    "one word differs": (_text("MIT").replace("free of charge", "free of any charge"), set()),
    "breaks off": (_text("ISC")[:-20], set()),
    "longer last word": ("Released under the MIT Licensed", set()),
    "null": (None, set()), "empty": ("", set()), "no words": (" \n--", set()),
    "very long": ("permission is hereby granted free " * 20_000, set()),
}


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, text, "x", 1, 1) for i, (text, _) in enumerate(CASES.values())], SCHEMA)
    rows = find_licences(docs, known_licences(spark)).collect()
    return {name: {(r.licence, r.scope, r.found) for r in rows if r.doc_id == i} for i, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_known_licences_are_found_whole(found, case):
    assert found[case] == CASES[case][1]


def test_empty_tables(spark):
    docs, known = spark.createDataFrame([(1, "Released under GPLv3.", "x", 1, 1)], SCHEMA), known_licences(spark)
    assert find_licences(docs.where("doc_id < 0"), known).count() == find_licences(docs, known.where("licence = ''")).count() == 0


def test_repeated_rows_and_rows_without_an_id_count_together(spark):
    docs = spark.createDataFrame([(None, "Released under GPLv3.", "x", 1, 1)] * 2, SCHEMA)
    assert [tuple(r) for r in find_licences(docs, known_licences(spark)).collect()] == [(None, "GPL-3.0", "text", 2)]
