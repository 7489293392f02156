"""64-bit SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
# Hashes counted at once, so that a very long text needs no more memory.
_CHUNK = 1 << 16


def _set_bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, highest bit first."""
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer.

    A-Z are lower-cased and words are runs of characters other than the six
    ASCII white-space characters.  Every run of ``shingle_words`` words,
    repeats included, is hashed; a bit of the fingerprint is set if more than
    half of the hashes have it.  A shorter text is hashed whole.  A null text
    or one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(first), _CHUNK):
        counts += _set_bits([digest(joined[s:e], SEED)
                             for s, e in zip(first[lo:lo + _CHUNK], last[lo:lo + _CHUNK])])
    return int.from_bytes(np.packbits(2 * counts > len(first)).tobytes(), "big")


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)
