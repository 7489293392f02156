"""Sets of word shingles as 64-bit hashes, computed on the bytes of whole batches."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from marquee.llm.word_hashes import mix

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, *range(9, 14)]] = False
_random = np.random.default_rng(20240811)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
# A-Z count as a-z.
_BYTE[65:91] = _BYTE[97:123]
_WORD_OF_SHINGLE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once, so that a very long text needs little more memory than its words.
_SPAN = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, dtype=np.uint64))


def _word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word; no word reaches across a cut."""
    inside = _IN_WORD[data]
    before, after = np.concatenate(([False], inside[:-1])), np.concatenate((inside[1:], [False]))
    before[cuts] = False
    after[cuts[cuts > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    # A polynomial in the bytes; dividing by the power of the first byte makes it the same wherever the word stands.
    size = max(_SPAN, 1 << int(len(data) - 1).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, size)[:len(data)], dtype=np.uint64)))
    return starts, mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), size)[starts])


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted hashes.

    A-Z are lower-cased and words are runs of characters other than the six
    ASCII white-space characters.  A text with fewer words than a shingle has
    its whole sequence as one; a null text or one without words has none.
    """
    if not 0 < shingle_words <= len(_WORD_OF_SHINGLE):
        raise ValueError("a shingle has 1 to 64 words")
    data, bounds = _buffers(texts)
    places, hashes, lo = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while lo < len(data):
        hi = min(lo + _SPAN, len(data))
        if hi < len(data) and _IN_WORD[data[hi]]:
            # Move the end back to the last space, or on to the next one.
            spaces = np.flatnonzero(~_IN_WORD[data[lo:hi]])
            later = np.flatnonzero(~_IN_WORD[data[hi:]])[:1] if not len(spaces) else ()
            hi = lo + int(spaces[-1]) + 1 if len(spaces) else hi + int(later[0]) if len(later) else len(data)
        inner = bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi)] - lo
        starts, words = _word_hashes(data[lo:hi], inner)
        places.append(starts + lo)
        hashes.append(words)
        lo = hi
    words, first = np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)
    end = np.repeat(first[1:], np.diff(first))
    joined, at = np.zeros(len(words), dtype=np.uint64), np.arange(len(words))
    for k in range(min(shingle_words, len(words))):
        inside = at[:len(words) - k] + k < end[:len(words) - k]
        joined[:len(words) - k] += words[k:] * _WORD_OF_SHINGLE[k] * inside
    joined = mix(joined)
    return [np.unique(joined[a:max(b - shingle_words + 1, min(a + 1, b))]) for a, b in zip(first[:-1], first[1:])]
