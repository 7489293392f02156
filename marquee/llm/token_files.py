"""Token ids of a corpus as flat binary files that can be memory-mapped.

A folder of token files holds one or more files per range of document ids, each
small enough to be read as one row.  A file is laid out as

====================  =====================================================
token ids             unsigned little-endian integers, 2 or 4 bytes each,
                      every document followed by the end id
padding               zero bytes up to a multiple of 8
document ids          one 64-bit integer per document
document ends         one 64-bit integer per document: ids up to its end
trailer               three 64-bit integers: bytes per id, documents, ids
====================  =====================================================

Files follow one another in the order of their names.  Where a file begins in
the whole corpus is the sum of the ids in the files before it.
"""

from __future__ import annotations

import glob
import os
import sys
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.word_hashes import in_chunks

# A document without an id is stored under the smallest 64-bit integer.
NO_ID = np.iinfo(np.int64).min
# Words whose ids a Python worker remembers, and the longest word worth remembering.
_REMEMBERED, _LONGEST = 250_000, 12
# Records in a file, the last one its table, and the characters of texts in a record.
_RECORDS, _CHARACTERS = 256, 1 << 19
# Signs that may follow a word.
_AFTER = ".,;:!?#$%&*"


@dataclass
class TokenFile:
    """One token file: ids, and where each document ends in them."""

    ids: np.ndarray
    doc_ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def parse(cls, data: np.ndarray) -> TokenFile:
        """Views into the bytes of a file; nothing is copied."""
        if not len(data):
            return cls(np.empty(0, "<u2"), np.empty(0, "<i8"), np.empty(0, "<i8"))
        width, documents, ids = (int(x) for x in data[-24:].view("<i8"))
        table = data[len(data) - 24 - 16 * documents:len(data) - 24].view("<i8")
        return cls(data[:ids * width].view(f"<u{width}"), table[:documents], table[documents:])

    @classmethod
    def open(cls, path: str) -> TokenFile:
        """Memory-map a file on a mounted disk."""
        return cls.parse(np.memmap(path, dtype=np.uint8, mode="r") if os.path.getsize(path) else np.empty(0, np.uint8))

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def open_folder(folder: str) -> tuple[list[TokenFile], np.ndarray]:
    """Every file of a mounted folder in order, and the position of its first id in the corpus."""
    files = [TokenFile.open(p) for p in sorted(glob.glob(os.path.join(glob.escape(folder), "part-*")))]
    return files, np.cumsum([0, *(len(f.ids) for f in files)])[:len(files)]


def _worker_state(definition: str, kind: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer and the words this Python worker has encoded before, kept from task to task."""
    # Spark runs a worker per core; threads of the tokenizer's own only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    store = sys.modules.setdefault("_marquee_encoders", ModuleType("_marquee_encoders")).__dict__
    key = f"{zlib.crc32(definition.encode())} {kind}"
    if key not in store:
        store[key] = Tokenizer.from_str(definition), {"": b""}
    return store[key]


class _Encoder:
    """Ids of whole texts as bytes.

    The tokenizer never joins characters across a space or a line break, so
    each piece between them is encoded once and remembered.  Where it also
    keeps letters apart from the signs after them, the word and the signs are
    looked up by themselves.  Where it lower-cases, plain ASCII texts are
    lower-cased beforehand, so that fewer words are new.  Other texts stay as
    written: the tokenizer composes characters first, and some capitals with a
    mark have no composed form while their small letters do.
    """

    def __init__(self, definition: str, kind: str, end_id: int):
        self.tokenizer, self.known = _worker_state(definition, kind)
        self.kind = kind
        self.end = np.array([end_id], dtype=kind).tobytes()
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normal is not None and normal.normalize_str("AÉ") == "aé"
        # Tokens such as an end mark are found in the text as written, so their case counts.
        self.marks = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = split is not None and all(
            len(split.pre_tokenize_str(letter + sign)) == 2 for letter in "aé" for sign in _AFTER)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # Whether an id ends a word; None if the vocabulary doesn't tell.
        self.ends_word = None
        if suffix and split is not None and len(split.pre_tokenize_str("aé b")) == 2:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _stem(self, piece: str) -> str:
        stem = piece.rstrip(_AFTER) if self.parts else piece
        last = stem[-1:]
        if last and not last.isascii() and self.tokenizer.normalizer is not None:
            # Some letters become a letter and a mark, which stays with the sign after it.
            last = self.tokenizer.normalizer.normalize_str(last)[-1:]
        return stem if last.isalpha() else piece

    def _ids(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece.

        Words of letters are encoded as one text where ids tell the ends of
        words, which takes a third of the time of encoding each by itself.
        """
        found = {}
        words = [p for p in pieces if p.isalpha()] if self.ends_word is not None else []
        if words:
            joined, = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            ids = np.array(joined.ids, dtype=self.kind)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            # Letters the tokenizer doesn't know as such would cut a word in two.
            if len(ends) == len(words):
                data = ids.tobytes()
                found = {word: data[a:b] for word, a, b in zip(words, [0, *ends], ends)}
        others = [p for p in pieces if p not in found]
        if others:
            encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            found |= {p: np.array(e.ids, dtype=self.kind).tobytes() for p, e in zip(others, encoded)}
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cut = []
        for text in texts:
            text = (text or "").replace("\n", " ")
            if self.lowers and text.isascii():
                lowered = text.lower()
                if not any(mark in lowered for mark in self.marks):
                    text = lowered
            cut.append(text.split(" "))
        missing = set().union(*cut).difference(self.known)
        stems = {piece: self._stem(piece) for piece in missing}
        signs = {piece[len(stem):] for piece, stem in stems.items()}
        new = self._ids({*stems.values(), *signs}.difference(self.known))
        for piece, stem in stems.items():
            if piece not in new:
                sign = piece[len(stem):]
                new[piece] = (new[stem] if stem in new else self.known[stem]) + (
                    new[sign] if sign in new else self.known[sign])
        full = len(self.known) >= _REMEMBERED
        self.known.update(new)
        encoded = [b"".join([*map(self.known.__getitem__, pieces), self.end]) for pieces in cut]
        for piece in new:
            if full or len(piece) > _LONGEST:
                del self.known[piece]
        return encoded


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      records: int = _RECORDS, characters: int = _CHARACTERS) -> None:
    """Encode every document and write token files in ascending doc_id order.

    ``tokenizer_json`` is the content of a tokenizer definition.  It must split
    at spaces and line breaks, as tokenizers that drop white space do.  Ids
    take 2 bytes where the vocabulary allows, else 4.  Null texts count as
    empty and have the end id alone.  Documents without an id come first;
    repeated ids follow one another, ordered by a hash of their text.

    A file ends after ``records`` records of about ``characters`` characters
    each, or of one longer text, however much a partition holds.

    Spark's own writer commits the files, so failed or repeated tasks leave no
    trace, and any file system Spark knows will do.  It ends each row with a
    separator; every record here ends in a zero byte, which is that separator.
    """
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    width = 2 if max(size, end_id + 1) <= 1 << 16 and end_id < 1 << 8 else 4
    if end_id >= 1 << 24:
        raise ValueError("the end id must be below 2**24")
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def record(data: bytes) -> pa.RecordBatch:
        return pa.record_batch([pa.array([data[:-1]], pa.binary())], ["record"])

    def table(doc_ids: list[int], ends: list[int]) -> pa.RecordBatch:
        numbers = np.array([*doc_ids, *ends[1:], width, len(doc_ids), ends[-1]], dtype="<i8")
        return record(b"\0" * (-ends[-1] * width % 8) + numbers.tobytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(definition.value, f"<u{width}", end_id)
        waiting: deque[int] = deque()

        def texts() -> Iterator[str | None]:
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    few = batch.slice(at, 64)
                    waiting.extend(few.column("doc_id").fill_null(NO_ID).to_pylist())
                    yield from few.column("text").to_pylist()

        chunks = in_chunks(texts(), characters)
        while chunk := next(chunks, None):
            doc_ids, ends = [], [0]
            for chunk in chain([chunk], islice(chunks, records - 2)):
                encoded = encoder(chunk)
                doc_ids += [waiting.popleft() for _ in chunk]
                ends += (ends[-1] + np.cumsum([len(ids) // width for ids in encoded])).tolist()
                yield record(b"".join(encoded))
            yield table(doc_ids, ends)

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", records).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, and ``ids_crc32``, the CRC-32 of its ids as
    little-endian 32-bit integers.  Files are read by Spark, each in one task.
    """
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file = TokenFile.parse(np.frombuffer(content.as_buffer(), dtype=np.uint8))
                lengths = np.diff(file.ends, prepend=0)
                sums = [zlib.crc32(file.document(i).astype("<u4")) for i in range(len(lengths))]
                yield pa.record_batch([pa.array([path] * len(sums), pa.string()),
                                       pa.array(file.doc_ids, pa.int64(), mask=file.doc_ids == NO_ID),
                                       pa.array(file.ends - lengths), pa.array(lengths),
                                       pa.array(sums, pa.int64())], schema=schema)

    rows = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content")
            .mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"))
    # One row per file: the ids in all files before it.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
