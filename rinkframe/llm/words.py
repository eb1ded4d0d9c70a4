"""Hashing all words of many texts at once, on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BYTE_HASH = np.random.default_rng(17).integers(0, 1 << 63, size=256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_bytes(apart: bytes) -> np.ndarray:
    """For each byte whether it belongs to a word; those in `apart` set words off."""
    table = np.ones(256, dtype=bool)
    table[list(apart)] = False
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with all bits depending on all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def places_within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2... for each of the groups of `sizes`, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Distinct values in order. `np.unique` may hash them first, which takes far longer for many values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if values.size else values


def ordered_hash(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each group of neighbouring `values`, which depends on their order."""
    if not sizes.size:
        return values[:0]
    powers = np.cumprod(np.full(sizes.max(), _STEP))
    return mixed(np.add.reduceat(values * powers[places_within(sizes)], np.cumsum(sizes) - sizes))


def hashed_words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in `data`."""
    inside = table[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, ordered_hash(_BYTE_HASH[data[inside]], ends - starts)
