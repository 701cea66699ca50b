"""Byte-pair encoding of whole texts with reuse of repeated passages, and decoding.

A rolling hash over the last bytes cuts texts into chunks wherever its low bits
are zero, so a passage is cut alike in every text that holds it. A worker
encodes a chunk once and reuses its ids. A cut may fall anywhere, also within a
token, so each join is encoded anew: from the cut outwards, until both ends
reach white space after another character. There pre-tokenisation always
starts a new token, whatever stands around it, and the joined ids agree exactly
with those of the whole text. Chunks that are new are encoded word by word, as
most of their words are not.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .vocabulary import PIECES, share_vocabulary, tokenizer
from .words import groups, rolling_hashes, text_bytes, tidy

#: Bytes that the rolling hash sees, and the mean distance of its cuts (a power of two).
WINDOW = 24
CHUNK_BYTES = 256
#: Bytes of chunks and ids, and number of words, that a worker remembers.
REMEMBERED_BYTES = 48_000_000
REMEMBERED_WORDS = 300_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes after which a token may take in white space: white space itself, and the last bytes of white space beyond ASCII.
_OPEN = _SPACE.copy()
_OPEN[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def encode_texts(docs: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """Encode `text` as the vocabulary's own library does, without added special tokens.

    Returns the rows of `docs` as doc_id and ids: token ids as little-endian
    unsigned 32-bit integers. Special strings within a text become their ids.
    Null texts count as empty. Other columns are ignored.
    """
    file = share_vocabulary(docs.sparkSession, vocabulary)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_encoder(file), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """Decode `ids` of encode_texts; returns doc_id, ids and text. Null ids give an empty text."""
    file = share_vocabulary(encoded.sparkSession, vocabulary)
    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(_decoder(file), f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


class _Words:
    """Encodes chunks, each distinct word once while it is remembered."""

    def __init__(self, model: Tokenizer) -> None:
        self.model = model
        self.known: dict[str, bytes] = {}

    def encode(self, chunks: list[str]) -> list[bytes]:
        words = [PIECES.findall(chunk) for chunk in chunks]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list(set().union(*words).difference(self.known))
        for word, encoding in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = struct.pack(f"<{len(encoding)}I", *encoding.ids)
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


class _Chunks:
    """Ids of chunks met before; the older half goes when memory is used up."""

    def __init__(self) -> None:
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.size = 0

    def get(self, chunk: bytes) -> bytes | None:
        return self.new.get(chunk) or self.old.get(chunk)

    def put(self, chunk: bytes, ids: bytes) -> None:
        self.new[chunk] = ids
        self.size += len(chunk) + len(ids) + 150
        if self.size > REMEMBERED_BYTES // 2:
            self.new, self.old, self.size = {}, self.new, 0


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to part texts into chunks and the joins between them, texts' own edges included."""
    cuts = np.flatnonzero(rolling_hashes(data, WINDOW) % np.uint64(CHUNK_BYTES) == 0)
    safe = _SPACE[data]
    safe[1:] &= ~_OPEN[data[:-1]]
    safe[:1] = False
    fixed = np.zeros(len(data) + 1, dtype=bool)
    fixed[1:-1] = safe[1:]
    fixed[offsets] = True
    edges = np.flatnonzero(fixed)
    after = np.searchsorted(edges, cuts, side="right")
    return np.unique(np.concatenate((offsets, edges[after - 1], edges[after])))


def _encoder(file):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chunks = _Words(tokenizer(file.value)), _Chunks()
        for batch in batches:
            for at, texts in groups(batch["text"]):
                yield pa.record_batch([batch["doc_id"].slice(at, len(texts)), pa.array(_encode(texts, words, chunks), pa.binary())], names=["doc_id", "ids"])

    return tidy(encode)


def _encode(texts: pa.Array, words: _Words, chunks: _Chunks) -> list[bytes]:
    data, offsets = text_bytes(texts)
    if not len(data):
        return [b""] * len(texts)
    edges, raw = chunk_edges(data, offsets), data.tobytes()
    parts = [raw[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    known = {part: ids for part in set(parts) if (ids := chunks.get(part))}
    missing = [part for part in dict.fromkeys(parts) if part not in known]
    for part, ids in zip(missing, words.encode([part.decode() for part in missing]), strict=True):
        known[part] = ids
        chunks.put(part, ids)
    first = np.searchsorted(edges, offsets).tolist()
    return [b"".join([known[part] for part in parts[a:b]]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _decoder(file):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(file.value)
        for batch in batches:
            for some in range(0, batch.num_rows, 256):
                rows = batch.slice(some, 256)
                ids = [np.frombuffer(i or b"", dtype="<u4").tolist() for i in rows["ids"].to_pylist()]
                yield pa.record_batch([rows["doc_id"], rows["ids"], pa.array(model.decode_batch(ids, skip_special_tokens=False), pa.string())],
                                      names=["doc_id", "ids", "text"])

    return tidy(decode)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{tables}/documents.parquet")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
