"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import sys
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.word_hashes import in_chunks
from marquee.session import materialize, release

# Pieces of text whose alignment a Python worker remembers, and the longest worth remembering.
_REMEMBERED, _LONGEST = 400_000, 20
# Id pairs whose counts are broadcast at a time, 17 bytes each.
SLICE_PAIRS = 4 << 20
# A single space between visible Latin characters: both tokenizers begin a token there.
_VISIBLE = "[!-~À-ÿ]"
_CUT = re.compile(f"(?<={_VISIBLE}) (?={_VISIBLE})")
_OTHER_SPACE = re.compile(f"(?<!{_VISIBLE}) | (?!{_VISIBLE})")
_ID_BITS = 32


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters stand for themselves; the other bytes take the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes behind every id of a byte-level tokenizer."""
    alphabet, vocabulary = _byte_alphabet(), tokenizer.get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
    return out


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes behind every id of a piece model; its low line stands for a space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


def align(lengths_a: list[int], lengths_b: list[int]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Groups of tokens between two places where tokens of both sides end.

    The lengths are those of the tokens in bytes.  Each side's ends are keys
    of a dictionary that leads to the token.  The keys that both have, in
    order, cut the tokens into groups.  Returns for each group where it ends
    on either side and its links: the pairs of tokens whose bytes overlap.
    """
    ends_a = dict(zip(accumulate(lengths_a), range(1, len(lengths_a) + 1)))
    ends_b = dict(zip(accumulate(lengths_b), range(1, len(lengths_b) + 1)))
    groups, i, j = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_i, to_j = ends_a[end], ends_b[end]
        links = [(i, j)]
        if to_i - i + to_j - j > 2:
            at_a, at_b, p, q = lengths_a[i], lengths_b[j], i, j
            # Inside a group no ends agree, so each step moves on the side that ends first.
            while p + 1 < to_i or q + 1 < to_j:
                if at_a < at_b:
                    p += 1
                    at_a += lengths_a[p]
                else:
                    q += 1
                    at_b += lengths_b[q]
                links.append((p, q))
        groups.append((to_i, to_j, links))
        i, j = to_i, to_j
    return groups


class Aligner:
    """Aligns whole texts, word by word.

    Neither tokenizer joins characters across a single space between visible
    characters, so the words between such spaces are aligned once and
    remembered.  ``a`` reads a space and the text, ``b`` adds that space itself.
    """

    def __init__(self, a: Tokenizer, b: SentencePieceProcessor):
        self.a, self.b = a, b
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = byte_level_tokens(a), piece_tokens(b)
        # Words can only be aligned by themselves if no piece reaches past a word's end.
        self.apart = not any(b" " in piece.lstrip(b" ") for piece in self.bytes_b)
        self.known: dict[str, tuple[bytes, bytes, int, int] | None] = {}

    def _aligned(self, word: str, ids_a: list[int], ids_b: list[int]) -> tuple[bytes, bytes, int, int] | None:
        """Groups as text, linked id pairs and token counts; None if bytes are not those of the text."""
        parts_a, parts_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        joined = b"".join(parts_a)
        if joined != b"".join(parts_b) or joined != b" " + word.encode():
            return None
        shown_a, shown_b = [str(i) for i in ids_a], [str(i) for i in ids_b]
        shown, pairs, i, j = [], [], 0, 0
        for to_i, to_j, links in align([len(part) for part in parts_a], [len(part) for part in parts_b]):
            shown.append(f"{','.join(shown_a[i:to_i])}|{','.join(shown_b[j:to_j])}")
            for p, q in links:
                pairs.append(ids_b[q] << _ID_BITS | ids_a[p])
            i, j = to_i, to_j
        return ";".join(shown).encode(), struct.pack(f"<{len(pairs)}q", *pairs), len(ids_a), len(ids_b)

    def _words(self, text: str) -> list[str]:
        if not self.apart:
            return [text]
        return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")

    def __call__(self, texts: list[str | None]) -> list[tuple[bytes, np.ndarray, int, int] | None]:
        """For each text its groups, the id pair of every link and the two token counts; None without tokens."""
        cut = [self._words(text) if text else [] for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            of_a = self.a.encode_batch_fast([" " + word for word in new], add_special_tokens=False)
            of_b = self.b.encode(new, num_threads=1)
            self.known.update((w, self._aligned(w, x.ids, y)) for w, x, y in zip(new, of_a, of_b))
        out = []
        for words in cut:
            found = [self.known[word] for word in words]
            if not found or None in found:
                out.append(None)
                continue
            groups, pairs, n_a, n_b = zip(*found)
            out.append((b";".join(groups), np.frombuffer(b"".join(pairs), dtype="<i8"), sum(n_a), sum(n_b)))
        full = len(self.known) > _REMEMBERED
        for word in new:
            if full or len(word) > _LONGEST:
                del self.known[word]
        return out


def _worker_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each Python worker and pair of tokenizers, kept from task to task."""
    # Spark runs a worker per core; threads of the tokenizer's own only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    store = sys.modules.setdefault("_marquee_aligners", ModuleType("_marquee_aligners")).__dict__
    key = f"{zlib.crc32(definition.encode())} {zlib.crc32(model)}"
    if key not in store:
        store[key] = Aligner(Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model))
    return store[key]


def _counted(pairs: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(pairs, return_inverse=True)
    return values, np.bincount(place, weights=times, minlength=len(values)).astype(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *rows]))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: links of each id pair in the corpus, and whether no other pair of its B id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = _counted(_flat(batch.column("pairs"))[0], _flat(batch.column("times"))[0])
            yield pa.record_batch([pa.array(values), pa.array(counts)], ["pair", "n"])

    counts = materialize(aligned.select("pairs", "times").mapInArrow(count, "pair long, n long")
                         .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b_id = F.shiftright("pair", _ID_BITS)
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return counts.join(most, b_id == F.col("b_id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(documents: DataFrame, byte_level_json: str, piece_model: bytes,
                     slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece model (B) line up in each document.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose id pair is the most frequent one of its B id in
    the whole corpus, ties included), ``count_sum`` (links of the same id pair
    in the corpus, summed over the document's links) and ``groups_sha256``,
    a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor do texts that one tokenizer
    doesn't give back byte for byte: their numbers are 0 and the digest is ''.
    Repeated rows count as often as they occur.

    The id pairs of the corpus are counted before their counts go back to the
    documents.  They are broadcast in slices of at most ``slice_pairs``, so
    neither the table of pairs nor the documents are held or shuffled whole.
    """
    context = documents.sparkSession.sparkContext
    given = context.broadcast((byte_level_json, piece_model))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*given.value)
        for batch in batches:
            done = 0
            for texts in in_chunks(batch.column("text").to_pylist()):
                rows, pairs, times = [], [], []
                for found in aligner(texts):
                    groups, linked, n_a, n_b = found or (b"", np.empty(0, np.int64), 0, 0)
                    digest = hashlib.sha256(groups).hexdigest() if found else ""
                    rows.append((n_a, n_b, groups.count(b"|"), digest))
                    values, counts = _counted(linked)
                    pairs.append(values)
                    times.append(counts)
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), *map(pa.array, zip(*rows)),
                                       _lists(pairs), _lists(times)], columns)
                done += len(texts)

    aligned = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(tokens, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                            "pairs array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(_pair_counts(aligned), "pairs")
    slices = -(-counts.count() // slice_pairs) or 1

    def looked_up(table):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, numbers, best = table.value
            for batch in batches:
                (pairs, row), (times, _) = _flat(batch.column("pairs")), _flat(batch.column("times"))
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                hit = np.flatnonzero(keys[at] == pairs) if len(keys) else np.empty(0, np.int64)
                at, row, times = at[hit], row[hit], times[hit]
                n_best, sums = np.zeros((2, batch.num_rows), dtype=np.int64)
                np.add.at(n_best, row, times * best[at])
                np.add.at(sums, row, times * numbers[at])
                yield pa.record_batch([batch.column("row"), pa.array(n_best), pa.array(sums)], ["row", "n_best", "count_sum"])
        return look_up

    parts = []
    for k in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        table = context.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "n", "best")))
        parts.append(materialize(aligned.select("row", "pairs", "times").mapInArrow(
            looked_up(table), "row long, n_best long, count_sum long"), "linked"))
        table.unpersist()
    release(counts)
    sums = reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                                   F.sum("count_sum").alias("count_sum"))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    return aligned.withColumn("n_links", n_links).join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
