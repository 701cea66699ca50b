"""Cross-polytope hashing after fast Hadamard rotations, with several probes.

A rotation is three rounds of random signs and a Hadamard transform. A vector's
hash is the axis it then lies closest to, with its direction; close vectors
mostly share it. Each table joins the hashes of two rotations, and a vector's
further probes take the second-best axis where it is nearly as good.
"""

from __future__ import annotations

import numpy as np

PROBES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the row length is a power of two."""
    size, step = x.shape[1], 1
    while step < size:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), size)
        step *= 2
    return x / np.sqrt(size)


def _two_axes(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two axes each rotated row lies closest to, and how much closer the first one is."""
    for sign in signs:
        x = hadamard(x * sign)
    rows, length = np.arange(len(x)), np.abs(x)
    axes = np.empty((len(x), 2), dtype=np.int64)
    best = np.empty((len(x), 2))
    for turn in range(2):
        axis = length.argmax(axis=1)
        best[:, turn] = length[rows, axis]
        axes[:, turn] = 2 * axis + (x[rows, axis] > 0)
        length[rows, axis] = -1
    return axes, best[:, 0] - best[:, 1]


def probe_keys(x: np.ndarray, tables: int, seed: int = 5) -> np.ndarray:
    """Keys of each row's buckets: an array (rows, tables, PROBES), a table's best bucket first."""
    size = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 2, 3, size))
    keys = np.empty((len(x), tables, PROBES), dtype=np.int32)
    for table in range(tables):
        (a, lead_a), (b, lead_b) = (_two_axes(x, s) for s in signs[table])
        other_a, other_b = a[:, 1] * 2 * size + b[:, 0], a[:, 0] * 2 * size + b[:, 1]
        keys[:, table, 0] = a[:, 0] * 2 * size + b[:, 0]
        keys[:, table, 1] = np.where(lead_a < lead_b, other_a, other_b)
        keys[:, table, 2] = np.where(lead_a < lead_b, other_b, other_a)
    return keys
