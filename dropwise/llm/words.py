"""Words, word hashes and word shingles of texts, vectorised over a batch inside a task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: ASCII white space separates words; with `fold`, ASCII punctuation does as well.
_SPACE = b"\t\n\x0b\x0c\r "
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_FOLD = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACE)] = True

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, size=256, dtype=np.uint64)
_CHUNK = 1 << 17
_POWERS: dict[int, np.ndarray] = {}


def folded(text: str | None) -> bytes:
    """Lower-cased UTF-8 text with ASCII punctuation turned into spaces; a null text has no bytes."""
    return (text or "").lower().encode("utf-8", "replace").translate(_FOLD)


def folded_words(text: str | None) -> list[bytes]:
    return folded(text).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    if base not in _POWERS:
        steps = np.full(2 * _CHUNK, base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base]


def _hash_chunk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash data[starts:ends] of each word: differences of one running sum, brought to the same power."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_RADIX)[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and where each text's words begin (one entry more than texts).

    Hashes depend on the word's bytes alone, so tasks and runs agree on them. Memory beyond the result is
    bounded by chunks of _CHUNK bytes, unless a single word is longer.
    """
    texts = list(texts)
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    parts, at = [], 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, side="right")))
        base, top = int(starts[at]), int(ends[upto - 1])
        if top - base > 2 * _CHUNK:  # one giant word: fold its pieces
            pieces = np.arange(base, top, _CHUNK)
            sub = [_hash_chunk(data[a : min(a + _CHUNK, top)], np.array([0]), np.array([min(_CHUNK, top - a)])) for a in pieces]
            value = np.zeros(1, dtype=np.uint64)
            for piece in sub:
                value = mix(piece + value * np.uint64(31))
            parts.append(value)
        else:
            parts.append(_hash_chunk(data[base:top], starts[at:upto] - base, ends[at:upto] - base))
        at = upto
    hashes = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` neighbouring words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; a text of 1 to width - 1 words is one shingle of all its words."""
    if 0 < len(hashes) < width:
        return windows(hashes, len(hashes))
    return np.unique(windows(hashes, width))
