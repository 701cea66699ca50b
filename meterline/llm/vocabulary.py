"""A byte-level BPE vocabulary file on the driver, and its tokenizer in each Python worker."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

#: Unicode white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Runs of other characters, each with the white space before it. No token reaches across them, so a text has the tokens of its pieces.
PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_LOADED: dict[str, Tokenizer] = {}


def vocabulary_path(path: str | None) -> str:
    """`path`, or else the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def share_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the vocabulary file, a few MB, so that executors need no copy of it."""
    with open(vocabulary_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer(vocabulary: str) -> Tokenizer:
    """The worker's tokenizer for a vocabulary, without truncation or padding and on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        made = Tokenizer.from_str(vocabulary)
        made.no_truncation()
        made.no_padding()
        _LOADED[key] = made
    return _LOADED[key]
