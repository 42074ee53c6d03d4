"""Hashed word shingles of whole texts, computed on the texts' bytes with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
"""Bytes hashed at a time."""
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
STEPS = [np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                                0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3, 0x2D358DCCAA6C78A5)]

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
"""Bytes that stand between words: white space."""
WHITE_OR_MARK = WHITE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
"""White space and ASCII punctuation."""

_powers: list[np.ndarray] = []


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE + 1)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                      for x in (BASE, INVERSE)]
    return _powers[0], _powers[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, with A-Z lower-cased, and where each text's words begin.

    ``bounds`` holds the texts' first bytes and, last, the end of the data.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    ink = ~breaks[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    inner = bounds[(bounds > 0) & (bounds < n)]  # words end with their text
    first[inner], last[inner - 1] = ink[inner], ink[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _tables(n + 1)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * power[:n], out=total[1:])
    hashes = (total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * STEPS[7]
    return _mixed(hashes), np.searchsorted(starts, bounds)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words; a shorter text is one shingle."""
    k = min(size, len(words))
    if k == 0:
        return words
    out = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        out += words[i:len(words) - k + 1 + i] * STEPS[i]
    return np.unique(_mixed(out))


def text_words(texts: pa.Array, breaks: np.ndarray = WHITE) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; null texts have none."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        bounds = offsets[at:stop + 1] - offsets[at]
        if bounds[-1] > SLICE:
            yield np.concatenate(list(_long_text(data[offsets[at]:offsets[stop]], breaks)))
        else:
            words, begin = word_hashes(data[offsets[at]:offsets[stop]], bounds, breaks)
            for a, b in zip(begin[:-1], begin[1:]):
                yield words[a:b]
        at = stop


def _long_text(data: np.ndarray, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """A long text's words, slice by slice; slices end at white space."""
    at = 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and not breaks[data[end]]:
            end += 1
        yield word_hashes(data[at:end], np.array([0, end - at]), breaks)[0]
        at = end
