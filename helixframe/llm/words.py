"""Word hashing over blocks of whole texts, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_UPPER = bytes(range(ord("A"), ord("Z") + 1))

#: Lower-cases A-Z; words are then what ``bytes.split`` finds between white space.
SPACED_WORDS = bytes.maketrans(_UPPER, _UPPER.lower())

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
PLAIN_WORDS = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))

#: A byte that UTF-8 never uses stands as a word of its own between two texts.
_BORDER = b"\xff"
BORDER_HASH = np.uint64(xxh3_64_intdigest(_BORDER))

#: Bytes of text that a task turns into words at a time; a longer text goes alone.
BLOCK_BYTES = 2_000_000


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``limit`` bytes, each with the index of its first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def word_hashes(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in one array, and each text's start
    and end in it. One border hash lies between neighbours."""
    words = (b" " + _BORDER + b" ").join(texts).translate(table).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    borders = np.flatnonzero(hashes == BORDER_HASH)
    return hashes, np.concatenate([[0], borders + 1]), np.concatenate([borders, [len(hashes)]])


_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIERS[-1]
    return x ^ (x >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, in order."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * _MULTIPLIERS[i % 60]
    return mixed(total)
