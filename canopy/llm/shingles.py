"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20)
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
PLACES = _random.integers(0, 1 << 63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@functools.lru_cache(2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    rows = [np.full(length, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for r in rows:
        r[0] = 1
    return np.cumprod(rows[0]), np.cumprod(rows[1])


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each range, modulo 2^64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[ends] - total[starts]


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, sizes): each text's distinct shingles in ascending order, laid end to end.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer than five words has its whole sequence as one shingle; a
    text without words has none. Shingles are 64-bit hashes.
    """
    parts = [t.encode() for t in texts]
    data = b" ".join([*parts, b""]).translate(LOWER)
    if not data:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    chars = np.frombuffer(data, np.uint8)
    blank = BLANK[chars]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(21, len(data).bit_length()))
    words = mix(sums(BYTES[chars] * up[: len(chars)], starts, ends) * down[starts])
    borders = np.cumsum([len(p) + 1 for p in parts])
    last = np.searchsorted(starts, borders)  # words up to the end of each text
    counts = np.diff(last, prepend=0)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = max(0, len(words) - WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(WORDS):
        rolled += words[k : k + n] * PLACES[k]
    whole = owner[:n] == owner[WORDS - 1 :]
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    few = [(words[last[i] - counts[i] : last[i]] * PLACES[: counts[i]]).sum(dtype=np.uint64) for i in short]
    owner = np.concatenate([owner[:n][whole], short])
    found = mix(np.concatenate([rolled[whole], np.array(few, np.uint64) + PLACES[WORDS] * counts[short].astype(np.uint64)]))
    if len(short):
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(texts)).astype(np.int64)
