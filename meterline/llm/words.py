"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of bytes outside 0x20 and 0x09-0x0D; A-Z count as a-z. Both
rules look at single bytes below 0x80, so they hold for UTF-8 text as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

#: Texts are taken in groups of about this many bytes, which bounds the arrays built for them.
GROUP_BYTES = 250_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """Give memory back when a task ends: Spark keeps its Python workers, and later stages run beside them."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, GROUP_BYTES)
            steps = np.full((2, size), 1, dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
            self.up, self.down = np.multiply.accumulate(steps, axis=1)


_POWERS = _Powers()


def _running_sums(data: np.ndarray) -> np.ndarray:
    """Hash sums of all prefixes; the difference of two, scaled by where it starts, is the hash of what lies between."""
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _POWERS.up[: len(data)], out=sums[1:])
    return sums


def rolling_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Hash of the `window` bytes before each position; near the beginning, of fewer bytes."""
    sums = _running_sums(data)
    starts = np.maximum(np.arange(len(data)) - window, 0)
    return mix((sums[:-1] - sums[starts]) * _POWERS.down[starts])


@dataclass
class Words:
    """Words of a group of texts: `first[i]:first[i + 1]` are the words of text i."""

    data: np.ndarray  # lower-cased bytes of all texts, one after another
    starts: np.ndarray  # byte range of each word within data
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        sums = _running_sums(self.data)
        return mix((sums[self.ends] - sums[self.starts]) * _POWERS.down[self.starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offsets that part them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(data, *(np.zeros(0, dtype=np.int64) for _ in "se"), np.zeros(len(texts) + 1, dtype=np.int64))
    inside = ~_GAP[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return Words(_LOWER[data], starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of texts of about `size` bytes, each with the index of its first text."""
    ends = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield at, texts.slice(at, upto - at)
        at = upto
