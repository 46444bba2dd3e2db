"""Word splitting and rolling word-window hashes over the UTF-8 bytes of one text.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
None of these bytes occurs inside a multi-byte UTF-8 character, so the words
are those of the decoded text.  Everything is computed with array operations:
no Python code runs per word.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multipliers of the two independent hashes of a window.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_WORDS_AT_A_TIME = 1 << 14


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    edges = np.zeros(len(text) + 2, dtype=np.int8)
    edges[1:-1] = ~_SPACE[np.frombuffer(text, dtype=np.uint8)]
    turns = np.flatnonzero(np.diff(edges))
    return turns[::2], turns[1::2]


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions; equal contents have equal hashes wherever they stand."""
    up, down = _powers.get(base, (np.zeros(0), np.zeros(0)))
    if len(up) <= len(values):
        size = 2 * len(values) + 1
        up, down = (np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        _powers[base] = up, down
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """One 64-bit hash per word, computed for some thousand words at a time."""
    found = [np.zeros(0, dtype=np.uint64)]
    data = np.frombuffer(text, dtype=np.uint8)
    for i in range(0, len(starts), _WORDS_AT_A_TIME):
        first, last = starts[i : i + _WORDS_AT_A_TIME], ends[i : i + _WORDS_AT_A_TIME]
        part = data[first[0] : last[-1]].astype(np.uint64) + np.uint64(1)
        found.append(mix(range_hashes(part, first - first[0], last - first[0], base)))
    return np.concatenate(found)


def doubled(windows: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hashes of all windows of twice ``length`` words, from those of ``length``."""
    if len(windows) <= length:
        return windows[:0]
    return windows[:-length] * np.uint64(pow(base, length, 1 << 64)) + windows[length:]


def window_hashes(words: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hashes of all windows of ``length`` words, starting at each word that has enough after it."""
    if length == 1:
        return words
    windows = doubled(window_hashes(words, length // 2, base), length // 2, base)
    if length % 2:
        windows = windows[:-1] * np.uint64(base) + words[length - 1 :]
    return windows
