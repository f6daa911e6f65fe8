"""Sets of word shingles of texts, as 64-bit hashes computed for many texts at once."""

from __future__ import annotations

import numpy as np

WIDTH = 5
AT_ONCE = 1 << 19  # bytes of text whose letters are hashed in one step, each taking some 40 bytes of memory
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.default_rng(20240229)
_ODD = lambda n: _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER = np.where(_SPACE, np.uint64(0), _ODD(256))
_PLACE, _SHORT, _BASE = _ODD(WIDTH), _ODD(WIDTH), _ODD(1)[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, one text after the other, and the number each text has.

    A-Z are lower-cased; words are what white space (blank, 0x09-0x0D) separates; a shingle is
    five words in a row. A text of one to four words has one shingle, all its words; a text
    without words, or a null one, has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    gap = np.concatenate([[True], _SPACE[data]])
    first = np.flatnonzero(gap[:-1] & ~gap[1:])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash is a polynomial in its bytes; white space counts as nothing.
    length = np.diff(np.append(first, len(data)))
    power = np.cumprod(np.full(length.max(), _BASE, np.uint64))
    words = np.empty(len(first), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(first[0], len(data), AT_ONCE)), len(first))).tolist()
    for a, b in zip(cuts, cuts[1:]):
        at, size = first[a:b] - first[a], length[a:b]
        letters = _LETTER[data[first[a] : first[a] + size.sum()]]
        letters *= power[np.arange(len(letters)) - np.repeat(at, size)]
        words[a:b] = np.add.reduceat(letters, at)
    words = mix(words)
    ends = np.searchsorted(first, np.cumsum([len(p) for p in parts]))
    counts = np.diff(np.append(0, ends))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        rolled[: len(words) - k] += words[k:] * _PLACE[k]
    rolled = mix(rolled)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= WIDTH:
            sets.append(np.unique(rolled[end - n : end - WIDTH + 1]))
        else:
            sets.append(mix((words[end - n : end] * _SHORT[:n]).sum(keepdims=True) + np.uint64(n))[: min(n, 1)])
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)
