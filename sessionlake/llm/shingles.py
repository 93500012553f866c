"""Word and shingle hashes of whole texts, computed for many texts at once.

A word is a run of bytes other than separators, with A-Z lowered.  Its hash is
a polynomial over a table of random 64-bit values, read from one running sum
over the buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII that is neither letter nor digit separates words.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240312)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                                for x in (_BASE, _BASE_INVERSE))
        return cls.up, cls.down


def _hash_chunk(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data`` and where each text's words begin."""
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    starts_here[cuts] = inside[cuts]
    ends_here = np.zeros(len(data) + 1, bool)
    ends_here[1:] = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > offsets[:-1]]
    ends_here[last] = inside[last - 1]
    start, end = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets)


def word_hashes(texts: pa.Array, separators: bytes = SPACES) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; a null text has no words."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        own = offsets[at:upto + 1]
        hashes, first = _hash_chunk(data[own[0]:own[-1]], own - own[0], separators)
        for i in range(upto - at):
            yield hashes[first[i]:first[i + 1]]
        at = upto


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words make one run of them all."""
    if not len(words):
        return words
    n = min(size, len(words))
    count = len(words) - n + 1
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out += words[k:k + count] * _PLACE[k]
    return mix(out)
