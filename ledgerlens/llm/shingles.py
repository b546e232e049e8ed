"""Word shingles as sets of 64-bit hashes, for whole batches of texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower case; a shingle is a run of
``WORDS`` words. A text with fewer words has one shingle, its whole sequence; without words it has none.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
BLOCK = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Value of each byte in a word's hash; 0 marks white space.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = (_powers(b, BLOCK * 2) for b in (int(_PRIME), pow(int(_PRIME), -1, 2**64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in UTF-8 ``data``. Works in blocks, so a long text needs little room."""
    hashes, starts, at = [], [], 0
    raw = np.frombuffer(data, dtype=np.uint8)
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw) and _BYTES[raw[end]]:  # to the end of the word
            end += 1
        values = _BYTES[raw[at:end]]
        inside = np.concatenate([[False], values != 0, [False]])
        first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        if len(first):
            up, down = (_UP, _DOWN) if end - at <= len(_UP) else (_powers(int(_PRIME), end - at), _powers(pow(int(_PRIME), -1, 2**64), end - at))
            totals = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values * up[:end - at])])
            hashes.append(mix((totals[last] - totals[first]) * down[first] + (last - first).astype(np.uint64)))
            starts.append(first + at)
        at = end
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    n = len(words) - length + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * _PRIME + words[i:i + n]
    return mix(total)


def shingle_set(text: str) -> np.ndarray:
    """The text's distinct shingles, ascending."""
    words = word_hashes(text.encode("utf-8", "replace"))[0]
    if not len(words):
        return words
    return np.unique(runs(words, min(WORDS, len(words))))
