"""Numpy views of text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_MIX1, _MIX2 = _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C13
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _MIX1
    x = (x ^ (x >> _U(27))) * _MIX2
    return x ^ (x >> _U(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches so that each slice holds about ``max_bytes`` of text (a longer text stands alone).

    Yields the slice and its texts, nulls read as empty.  Only one slice's texts are Python strings at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for i, n in enumerate([*sizes, max_bytes]):
            if i > start and size + n > max_bytes or i == len(sizes) > start:
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, size = i, 0
            size += n


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, b in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            p = np.full(max(n, 1 << 20), b, _U)
            p[0] = 1
            _powers[k] = np.cumprod(p, dtype=_U)
    return _powers[0][:n], _powers[1][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every range, from one running sum."""
    p, inverse = _power_tables(len(values))
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * p, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[np.minimum(starts, len(values) - 1)]
               + (ends - starts).astype(_U))


def runs_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edge[::2], edge[1::2]


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in UTF-8 with A-Z read as a-z, each followed by a line end, and where each begins."""
    raw = [t.encode("utf-8") for t in texts]
    begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)))
    return LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)], begins


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, A-Z read as a-z, and each text's bounds in them."""
    data, begins = joined_bytes(texts)
    starts, ends = runs_of(~SPACE[data])
    return range_hashes(BYTE_CODE[data], starts, ends), np.searchsorted(starts, begins)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer words than ``size`` has its whole word sequence as its
    one shingle, a text without words none.
    """
    words, bounds = word_hashes(texts)
    runs = np.zeros(len(words), _U)
    for j in range(size):
        runs[:len(words) - j] = mix(runs[:len(words) - j] * _U(3) + words[j:] + _U(j + 1))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            h = np.zeros(1, _U)
            for w in words[a:b]:
                h = mix(h * _U(5) + w + _U(b - a))
            out.append(h)
        else:
            out.append(words[:0])
    return out
