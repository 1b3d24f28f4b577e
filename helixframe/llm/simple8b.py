"""Simple-8b coding: as many small integers in each 64-bit word as fit."""

from __future__ import annotations

import numpy as np

#: The top four bits of a word select how many integers it holds, of how many bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
#: This selector's word holds a place in the list of integers of over 60 bits.
ESCAPE = 14


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escaped integers for an array of unsigned integers."""
    values = values.astype(np.uint64)
    n = len(values)
    large = np.flatnonzero(values >> np.uint64(60))
    escaped = values[large]
    values[large] = (1 << 60) - 1  # as wide as a word
    # The widest choice of every place, from its largest neighbours so far.
    selector = np.full(n, 13, np.int8)
    most, reach = np.append(values, np.zeros(60, np.uint64)), 1
    for choice in range(12, -1, -1):
        while reach < COUNTS[choice]:
            most = np.maximum(most[:-1], np.append(values, np.zeros(60, np.uint64))[reach:])
            reach += 1
        fits = most[:n] < np.uint64(1 << int(BITS[choice]))
        if not fits.any():
            break
        selector[fits] = choice
    selector[large] = ESCAPE
    step, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts] if n else selector
    values[large] = np.arange(len(large), dtype=np.uint64)
    values = np.append(values, np.zeros(60, np.uint64))
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen).tolist():
        own = np.flatnonzero(chosen == choice)
        for i in range(COUNTS[choice]):
            words[own] |= values[starts[own] + i] << np.uint64(i * BITS[choice])
    return words, escaped


def decode(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` integers of ``words``, all words of a selector at once."""
    chosen = (words >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[chosen]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for choice in np.unique(chosen).tolist():
        own = np.flatnonzero(chosen == choice)
        low = np.uint64((1 << int(BITS[choice])) - 1)
        for i in range(COUNTS[choice]):
            part = (words[own] >> np.uint64(i * BITS[choice])) & low
            values[starts[own] + i] = escaped[part.astype(np.int64)] if choice == ESCAPE else part
    return values[:n]
