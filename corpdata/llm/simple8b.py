"""Simple-8b coding of non-negative integers, vectorised over blocks.

Values are cut into blocks of :data:`BLOCK`.  A 64-bit word holds a 4-bit
selector and 60 bits of payload: the selector says how many values of how many
bits are packed.  A value of more than 60 bits is escaped: selector 15 says that
the next word is the value itself.  Each block starts at a known word, so blocks
can be encoded side by side and decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
"""Values in a word, by selector; 14 is not used."""
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 64])
ESCAPE = 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the place of each block's first word."""
    n = len(values)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    kind = next(k for k in (np.uint16, np.uint32, np.uint64) if int(values.max()) <= np.iinfo(k).max)
    # a block's last word may run over its end; readers stop there
    flat = np.concatenate([values.astype(kind), np.zeros(COUNTS.max(), kind)])
    best = _selectors(flat)
    first = np.arange(0, n, BLOCK)
    end = np.minimum(first + BLOCK, n)
    at, lanes, steps = first, np.arange(len(first)), []
    while len(lanes):  # one word of every unfinished block at a time
        chosen = best[at]
        steps.append((lanes, at, chosen))
        at = at + COUNTS[chosen]
        going = at < end[lanes]
        lanes, at = lanes[going], at[going]
    start = np.concatenate([s[1] for s in steps])
    selector = np.concatenate([s[2] for s in steps])
    order = np.argsort(start)
    start, selector = start[order], selector[order]
    size = 1 + (selector == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        packed = np.full(len(of), int(s) << 60, np.uint64)
        if s == ESCAPE:
            words[place[of] + 1] = flat[start[of]]
        else:
            for k in range(COUNTS[s]):
                packed |= flat[start[of] + k].astype(np.uint64) << np.uint64(k * BITS[s])
        words[place[of]] = packed
    return words, place[np.searchsorted(start, first)].astype(np.uint32)


def _selectors(flat: np.ndarray) -> np.ndarray:
    """For each value, the selector that packs most values from there on."""
    best = np.full(len(flat), ESCAPE, np.uint8)
    size, largest = 1, flat
    for s in range(13, -1, -1):
        while size < COUNTS[s]:  # the maximum of each window of COUNTS[s] values
            apart = min(size, COUNTS[s] - size)
            largest = _over_two(largest, apart)
            size += apart
        bits = int(BITS[s])
        fits = largest < flat.dtype.type(1 << bits) if bits < 8 * flat.dtype.itemsize else np.ones(len(flat), bool)
        best[fits] = s
        if s < 13 and np.count_nonzero(fits) < 0.01 * len(flat):
            break  # longer runs of smaller values are rarer still
    return best


def _over_two(windows: np.ndarray, apart: int) -> np.ndarray:
    out = windows.copy()
    np.maximum(windows[:-apart], windows[apart:], out=out[:-apart])
    return out


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of the blocks that start at ``offsets`` in ``words``, as uint64."""
    out = np.zeros(n, np.uint64)
    if n == 0:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = _escaped(selector)
    count = np.where(raw, 0, COUNTS[selector])
    block = np.zeros(len(words), np.int64)
    block[offsets[1:].astype(np.int64)] = 1
    block = np.cumsum(block)
    before = np.cumsum(count) - count
    inside = before - before[offsets.astype(np.int64)][block]
    start = block * BLOCK + inside
    end = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector[~raw]):
        of = np.flatnonzero((selector == s) & ~raw)
        if s == ESCAPE:
            out[start[of]] = words[of + 1]
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            fits = of[start[of] + k < end[of]]
            out[start[fits] + k] = (words[fits] >> np.uint64(k * BITS[s])) & mask
    return out


def _escaped(selector: np.ndarray) -> np.ndarray:
    """Which words are raw values: the word behind an escape, unless that is raw itself."""
    raw = np.zeros(len(selector), bool)
    marks = np.flatnonzero(selector == ESCAPE)
    for i in marks:
        if not raw[i]:
            raw[i + 1] = True
    return raw
