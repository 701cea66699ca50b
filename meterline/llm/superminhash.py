"""Word shingles of texts and their SuperMinHash signatures.

SuperMinHash gives every shingle one pseudorandom permutation of the signature
slots. On level j the shingle offers the value j + r, r in [0, 1), to the j-th
slot of its permutation, and each slot keeps its smallest offer. The ranks are
correlated, which makes the estimate less variable than independent minima, and
a text is done once every slot holds a value of a level already passed: texts
of a few hundred shingles stop after one or two levels.
"""

from __future__ import annotations

import numpy as np

from .words import Words, mix

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_UNFILLED = np.uint64(2**64 - 1)
#: Shingles whose permutations are held at once while later levels run.
_ACTIVE = 200_000


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the offsets that part the texts.

    Texts with fewer than `length` words have their whole sequence as one
    shingle; texts without words have none.
    """
    hashes, counts = words.hashes(), words.counts
    n = len(hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the end of the text
    for k in range(length):
        part = np.zeros(n, dtype=np.uint64)
        part[: n - k] = hashes[k:]
        part[left <= k] = 0
        rolled = mix(rolled * _GOLDEN + part + np.uint64(k + 1))
    own = left >= length
    own[words.first[:-1][counts > 0]] = True
    sets, sizes = [], np.zeros(len(counts), dtype=np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if b > a:
            found = np.sort(rolled[a:b][own[a:b]])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            sets.append(found)
            sizes[i] = len(found)
    return np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64), np.concatenate(([0], np.cumsum(sizes)))


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash of each set: an array of `slots` values per text; sets without shingles keep the largest value."""
    n = len(first) - 1
    found = np.full((n, slots), _UNFILLED, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(first))
    _offer(found, owner, shingles, 0, _slot(shingles, 0, slots))
    for a, b in _runs(np.where(found.max(axis=1) > np.uint64(2**32 - 1), np.diff(first), 0)):
        _later_levels(found, owner[first[a] : first[b]], shingles[first[a] : first[b]], slots)
    return found


def _runs(sizes: np.ndarray):
    """Runs of neighbouring texts that together hold about _ACTIVE shingles still at work."""
    total, a = 0, 0
    for b, size in enumerate(sizes.tolist()):
        if total and total + size > _ACTIVE:
            yield a, b
            total, a = 0, b
        total += size
    if total:
        yield a, len(sizes)


def _draw(shingles: np.ndarray, level: int) -> np.ndarray:
    return mix(shingles + np.uint64((level + 1) * int(_GOLDEN) % 2**64))


def _slot(shingles: np.ndarray, level: int, slots: int) -> np.ndarray:
    low = _draw(shingles, level) & np.uint64(0xFFFFFFFF)
    return ((low * np.uint64(slots - level)) >> np.uint64(32)).astype(np.int64) + level


def _offer(found: np.ndarray, owner: np.ndarray, shingles: np.ndarray, level: int, slot: np.ndarray) -> None:
    value = (_draw(shingles, level) >> np.uint64(32)) | np.uint64(level << 32)
    np.minimum.at(found.reshape(-1), owner * found.shape[1] + slot, value)


def _later_levels(found: np.ndarray, owner: np.ndarray, shingles: np.ndarray, slots: int) -> None:
    open_ = found.max(axis=1) > np.uint64(2**32 - 1)
    keep = open_[owner]
    owner, shingles = owner[keep], shingles[keep]
    order = np.tile(np.arange(slots, dtype=np.int16), (len(owner), 1))
    rows = np.arange(len(owner))
    picked = _slot(shingles, 0, slots)
    order[rows, picked], order[rows, 0] = 0, picked
    for level in range(1, slots):
        open_ = found.max(axis=1) >= np.uint64(level << 32)
        keep = open_[owner]
        if not keep.any():
            return
        if not keep.all():
            owner, shingles, order = owner[keep], shingles[keep], order[keep]
            rows = np.arange(len(owner))
        picked = _slot(shingles, level, slots)
        chosen = order[rows, picked].astype(np.int64)
        order[rows, picked] = order[rows, level]
        order[rows, level] = chosen
        _offer(found, owner, shingles, level, chosen)
