"""Hashes of word shingles, computed on whole texts with array operations.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_SPACE = 32
_CHUNK = 1 << 18
_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_STEP, 2 * _CHUNK)
_INVERSE = _powers(pow(_STEP, -1, 1 << 64), 2 * _CHUNK)


def normalised(text: bytes | None) -> bytes:
    """The words of a UTF-8 text in lower case, one space between them."""
    return b" ".join((text or b"").lower().split())


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _piece_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a normalised text: each is a difference of one running sum."""
    chars = np.frombuffer(text, np.uint8)
    n = len(chars)
    if n <= len(_POWER):
        power, inverse = _POWER, _INVERSE
    else:  # one word longer than a chunk
        power, inverse = _powers(_STEP, n), _powers(pow(_STEP, -1, 1 << 64), n)
    total = np.cumsum(_BYTE[chars] * power[:n])
    gaps = np.flatnonzero(chars == _SPACE)
    ends = np.append(gaps, n) - 1
    starts = np.append(0, gaps + 1)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return _mixed((total[ends] - before) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a normalised text of any length, worked off in chunks."""
    if not text:
        return np.empty(0, np.uint64)
    parts, start = [], 0
    while len(text) - start > _CHUNK:
        end = text.find(b" ", start + _CHUNK)
        if end < 0:
            break
        parts.append(_piece_hashes(text[start:end]))
        start = end + 1
    parts.append(_piece_hashes(text[start:]))
    return np.concatenate(parts)


def shingle_sequence(text: bytes) -> np.ndarray:
    """A hash per run of five words, in order; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    size = min(n, WORDS)
    out = words[: n - size + 1] * _PLACE[0]
    for k in range(1, size):
        out += words[k : n - size + 1 + k] * _PLACE[k]
    return _mixed(out + np.uint64(size))


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingle hashes of a normalised text, in rising order."""
    return np.unique(shingle_sequence(text))
