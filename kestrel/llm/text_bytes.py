"""Numpy views of Arrow text columns and constant-time hashes of their byte ranges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, letters and every byte of a non-ASCII character.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column end to end, and where each text begins (one bound more than
    texts). A null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return (
        np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)]),
        np.cumprod(np.r_[np.uint64(1), np.full(length, inverse, np.uint64)]),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is much faster here than ``np.unique``'s hash table."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of any byte ranges of one array, each in constant time.

    Keeps prefix sums of a polynomial modulo 2**64; the base is odd, so a range can be moved to
    the origin by multiplying with a power of the base's inverse.
    """

    def __init__(self, data: np.ndarray):
        fits = PIECE_BYTES + 4096  # most pieces; one table serves them all
        powers, self._inverses = _powers(fits if len(data) <= fits else 1 << len(data).bit_length())
        terms = (data.astype(np.uint64) + np.uint64(0x1F3)) * powers[: len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return scramble((self._sums[stops] - self._sums[starts]) * self._inverses[starts])


class Words(NamedTuple):
    data: np.ndarray  # lower-cased bytes of the piece
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray  # the text that each word belongs to


def words(data: np.ndarray, bounds: np.ndarray, piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """Word positions of all texts, in pieces of about ``piece_bytes``; no word is cut or joined
    across texts, and A-Z is lower-cased."""
    at = 0
    while at < len(data):
        end = min(at + piece_bytes, len(data))
        while end < len(data) and _IN_WORD[data[end - 1]]:
            rest = np.flatnonzero(~_IN_WORD[data[end : end + piece_bytes]])
            end = end + int(rest[0]) + 1 if len(rest) else min(end + piece_bytes, len(data))
        piece = _LOWER[data[at:end]]
        inside = _IN_WORD[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        breaks = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "left")] - at
        first[breaks] = inside[breaks]
        last[breaks - 1] = inside[breaks - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Words(piece, starts, stops, np.searchsorted(bounds, starts + at, "right") - 1)
        at = end
