"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse."""
    steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def earlier_equals(keys: np.ndarray) -> np.ndarray:
    """For each entry, how many entries before it are equal."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.flatnonzero(new)
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - starts[np.cumsum(new) - 1]
    return out


def byte_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes those runs of ``data``."""
    power, inverse = _powers(1 << len(data).bit_length())
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUE[data] * power[: len(data)], dtype=np.uint64)])
    return lambda starts, ends: (total[ends] - total[starts]) * inverse[starts]


def text_slices(texts: pa.Array, size: int = 1 << 18) -> Iterator[list[bytes]]:
    """UTF-8 texts in order, null as empty, in lists of about ``size`` bytes."""
    some, total = [], 0
    for text in texts.cast(pa.binary()):
        some.append(text.as_py() or b"")
        total += len(some[-1])
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Distinct hashes of each text's runs of ``words`` words, ascending.

    Words are what white space (ASCII) parts, with A-Z in lower case.  A text of
    fewer words has its whole sequence as the one shingle; one without words has
    an empty set.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    if not len(data):
        return []
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    word = mixed(byte_sums(_LOWER[data])(starts, stops))
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        run = run * _STEP + word[k : k + len(run)]
    run = mixed(run)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(run[a : b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = whole * _STEP + word[k : k + 1]
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
