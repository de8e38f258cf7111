"""Vectorized 64-bit hashes of words and word shingles over whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z hash as a-z
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64; kept between calls."""
    base = _INVERSE if inverse else _BASE
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 18), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span. ``fold``: A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTES)[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, wherever the span lies."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def text_slices(texts: pa.Array, size: int = 1 << 18, rows: int = 1 << 10) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text boundaries of consecutive texts, about ``size`` bytes and at most ``rows``
    texts at a time, so that copies and temporary arrays stay small. Null is the empty text."""
    for begin in range(0, len(texts), rows):
        some = texts.slice(begin, rows).cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(some.buffers()[1], np.int64)[some.offset : some.offset + len(some) + 1]
        data = np.frombuffer(some.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(some):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its words (runs without ASCII white space, A-Z as a-z)."""
    for data, bounds in text_slices(texts):
        ink = np.zeros(len(data) + 2, bool)
        ink[1:-1] = ~_SPACE[data]
        begins, stops = ink[1:-1] & ~ink[:-2], ink[1:-1] & ~ink[2:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text ends
        begins[inner] = ink[inner + 1]
        stops[inner - 1] = ink[inner]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        words = span_hashes(prefix_sums(data, fold=True), starts, ends) + (ends - starts).astype(np.uint64)
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield words[a:b]


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; fewer words make one shingle, none make none."""
    width = min(size, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k : k + len(total)] * _PLACES[k]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for words in word_hashes(texts):
        yield np.unique(shingles(words, size))
