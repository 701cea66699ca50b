"""Class-conditional Kneser-Ney models over the bytes of words.

Two models, toxic and ordinary, predict each byte of a word from the bytes
before it. Both back off to the same counts for the shortest contexts, so a
spelling that neither class has seen is judged alike by both and says nothing.
A gram of up to seven bytes is held as one integer, last byte lowest; grams
start at the gap before their word at the earliest.
"""

from __future__ import annotations

import numpy as np

from .words import Words

ORDER = 7
SHARED_ORDERS = 2
DISCOUNT = 0.75
_GAP = 0x20


def _low_bytes(codes: np.ndarray, count: int) -> np.ndarray:
    return codes & np.int64((1 << 8 * count) - 1)


def grams(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest gram that ends at each byte of the picked words and at the gap after them.

    Returns the grams, their lengths and the offsets that part the words.
    """
    sizes = words.ends[picked] - words.starts[picked] + 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    at = np.repeat(words.starts[picked], sizes) + place
    data = np.concatenate((words.data, [_GAP])).astype(np.int64)
    last = np.repeat(sizes, sizes) - 1 == place
    codes = np.where(last, _GAP, data[at])
    for back in range(1, ORDER):
        earlier = np.where(place > back - 1, data[at - back], np.where(place == back - 1, _GAP, 0))
        codes |= earlier << np.int64(8 * back)
    return codes, np.minimum(place + 2, ORDER), first


class WordModel:
    """Log-likelihood ratios of words, learned from counts of their longest grams.

    Each level holds, for the grams of one length, log p(last byte | toxic) -
    log p(last byte | ordinary), and for their contexts the difference of the
    two models' backoff weights. A byte takes the value of the longest gram
    known, plus the weights of the longer contexts passed on the way down.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """`counts`: one row per gram, with its occurrences in ordinary and in toxic texts."""
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        by_length = [(np.zeros(0, dtype=np.int64), np.zeros((0, 2), dtype=np.int64))]
        for length in range(ORDER, 0, -1):
            # A shorter gram counts by how many bytes come before it; at the start of a word none does, and occurrences count.
            longer, seen = by_length[-1]
            own = (codes >= 1 << 8 * (length - 1)) & (codes < 1 << 8 * length)
            grams_, at = np.unique(np.concatenate((_low_bytes(longer, length), codes[own])), return_inverse=True)
            sums = np.zeros((len(grams_), 2), dtype=np.int64)
            np.add.at(sums, at, np.concatenate((seen > 0, counts[own])))
            by_length.append((grams_, sums))
        self.levels = []
        chance, shorter = np.full((1, 2), 1 / 256), np.zeros(1, dtype=np.int64)
        for length, (grams_, seen) in enumerate(by_length[:0:-1], start=1):
            if length <= SHARED_ORDERS:
                seen = np.repeat(seen.sum(axis=1, keepdims=True), 2, axis=1)
            contexts, at = np.unique(grams_ >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), 2))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            below = chance[np.searchsorted(shorter, _low_bytes(grams_, length - 1))]
            chance = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[at], 1) + backoff[at] * below
            shorter = grams_
            self.levels.append((grams_, _log_ratio(chance), contexts, _log_ratio(backoff)))

    def evidence(self, words: Words, picked: np.ndarray) -> np.ndarray:
        """log p(word | toxic) - log p(word | ordinary) of each picked word."""
        codes, lengths, first = grams(words, picked)
        ratio = np.zeros(len(codes))
        going = np.arange(len(codes))
        for length in range(ORDER, 0, -1):
            grams_, values, contexts, backoff = self.levels[length - 1]
            if not len(grams_):
                continue
            long = lengths[going] >= length
            gram = _low_bytes(codes[going], length)
            at, known = _find(grams_, gram)
            known &= long
            ratio[going[known]] += values[at[known]]
            lost = np.flatnonzero(long & ~known)
            at, held = _find(contexts, gram[lost] >> 8)
            ratio[going[lost[held]]] += backoff[at[held]]
            going = going[~known]
        return np.add.reduceat(ratio, first[:-1]) if len(picked) else np.zeros(0)


def _log_ratio(pairs: np.ndarray) -> np.ndarray:
    return (np.log(pairs[:, 1]) - np.log(pairs[:, 0])).astype(np.float32)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
