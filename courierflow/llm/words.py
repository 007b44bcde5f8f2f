"""Words and shingles of texts as 64-bit hashes, computed on Arrow batches with numpy.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased, unless other tables are given.
Two different words share a hash with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Random numbers of the bytes: every letter with its own, and with A-Z counting as a-z.
CASED = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE = CASED.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=_U)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about SLICE_BYTES.

    Yields (first row, end row, bytes, offsets of the rows in them).  Null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the range of its words (len(rows) + 1 bounds).

    `between` marks the byte values that separate words.
    """
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _BYTE) -> np.ndarray:
    """The hash of the bytes in every span; `letters` holds the number of each byte value."""
    if not len(starts):
        return np.zeros(0, _U)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(letters[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each row the range of its words."""
    starts, ends, bounds = word_spans(data, offsets, between)
    return span_hashes(data, starts, ends), bounds


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive words; empty when there are fewer."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, _U)
    total = np.zeros(size, _U)
    for i in range(n):
        total = total * _U(_BASE) + words[i : i + size]
    return mix(total + _U(n))


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every text its distinct n-word shingles, as sorted hashes.

    A text of fewer than n words gives its whole word sequence as one shingle; one without words gives none.
    """
    for _, _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        grams = ngrams(words, n)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= n:
                yield distinct(grams[a : b - n + 1])
            else:
                yield ngrams(words[a:b], b - a) if b > a else np.zeros(0, _U)
