"""Words of many texts as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Letters, digits and every byte of a non-ASCII character belong to a word.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
# Bytes of words hashed at once, so that a very long text needs no more memory.
_SPAN = 1 << 20


@dataclass
class Words:
    """Words of a run of texts in order; text ``i`` has ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def split_words(texts: list[str | None]) -> Words:
    """Lower-cased words of each text; null counts as empty."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]) or b"\n", dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    bounds = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)))
    return Words(data, edges[::2], edges[1::2], np.searchsorted(edges[::2], bounds))


def hash_words(words: Words, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A hash of every word, then one of its first ``n`` bytes for each prefix length."""
    out = [np.empty(len(words.starts), dtype=np.uint64) for _ in (0, *prefixes)]
    lo = 0
    while lo < len(words.starts):
        hi = max(lo + 1, int(np.searchsorted(words.starts, words.starts[lo] + _SPAN)))
        lengths = words.ends[lo:hi] - words.starts[lo:hi]
        begin = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
        values = _BYTE[words.data[place + np.repeat(words.starts[lo:hi], lengths)]] * _PLACE[place & 255]
        out[0][lo:hi] = np.add.reduceat(values, begin)
        for k, size in enumerate(prefixes, 1):
            out[k][lo:hi] = np.add.reduceat(np.where(place < size, values, np.uint64(0)), begin) + np.uint64(size)
        lo = hi
    return [mix(x) for x in out]


def in_chunks(texts: Iterable[str | None], characters: int = 1 << 19) -> Iterator[list[str | None]]:
    """Cut a batch of texts into runs of about so many characters."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text or "") + 1
        if size >= characters:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
