"""Benchmark passages inside documents, found by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.word_hashes import Words, hash_words, in_chunks, mix, split_words

# Shortest tile in words, and the share of an item's words that tiles must cover.
TILE_WORDS = 5
COVERAGE = 0.8
# Words of an item that are a leak whatever their share, in tiles twice the shortest length or longer.
COPIED_WORDS = 25
# Shorter items are found whole: inside other text from so many words on, else only as the whole text.
SHORTEST_INSIDE = 3
# Places where a text and an item share a window that are listed at once.
LISTED = 1 << 18
# Characters of benchmark text that one pass over the documents looks for.
PASS_CHARACTERS = 64 << 20


def _windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and first word of every run of ``size`` words inside one text.

    The fingerprint is a polynomial in the words' hashes, as in Karp and
    Rabin's search.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(0x100000001B3) + hashes[k:k + count]
    owner = words.text_of_word()
    inside = np.flatnonzero(owner[:count] == owner[size - 1:])
    return mix(rolled[inside]), inside


class Benchmark:
    """Benchmark items with an index of their word windows."""

    def __init__(self, item_ids: list[int], texts: list[str | None], tile_words: int = TILE_WORDS):
        words = split_words(texts)
        self.item_ids, self.tile_words, self.first = np.array(item_ids, dtype=np.int64), tile_words, words.first
        self.hashes, = hash_words(words)
        seeds, at = _windows(self.hashes, words, tile_words)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at = seeds[order], at[order]
        self.item = words.text_of_word()[self.at]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.seeds >> np.uint64(42)] = True
        lengths = np.diff(words.first)
        self.short = {}
        for size in range(1, tile_words):
            whole, start = _windows(self.hashes, words, size)
            item = words.text_of_word()[start]
            of_size = lengths[item] == size
            if of_size.any():
                self.short[size] = whole[of_size], item[of_size]

    def tiles(self, text: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Tiles ``(start in text, start in benchmark, words)`` of one item in one text.

        ``seeds`` are the places where the two share a window.  Seeds in step
        join into maximal matches.  The longest is marked first; what a marked
        tile overlaps is cut down to its unmarked rest and waits its turn
        again, until no match of the shortest length is left.
        """
        runs, last = [], {}
        for p, q in seeds:
            run = last.get(p - q)
            if run and run[0] + run[2] - self.tile_words + 1 == p:
                run[2] += 1
            else:
                last[p - q] = run = [p, q, self.tile_words]
                runs.append(run)
        # Equal fingerprints are checked word by word.
        waiting = [(-n, p, q) for p, q, n in runs if np.array_equal(text[p:p + n], self.hashes[q:q + n])]
        heapq.heapify(waiting)
        in_text, in_item, found = set(), set(), []
        while waiting:
            n, p, q = heapq.heappop(waiting)
            free = [p + i not in in_text and q + i not in in_item for i in range(-n)]
            if all(free):
                found.append((p, q, -n))
                in_text.update(range(p, p - n))
                in_item.update(range(q, q - n))
                continue
            edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for lo, hi in zip(edges[::2], edges[1::2]):
                if hi - lo >= self.tile_words:
                    heapq.heappush(waiting, (lo - hi, p + lo, q + lo))
        return found

    def long_tiles(self, text: np.ndarray, start: int, item: int) -> list[tuple[int, int, int]]:
        """:meth:`tiles` of a text and an item that share too many windows to list them.

        Each pass over the text keeps, for every word of the item, how long the
        match is that ends there, and marks the longest match found.  Memory
        follows the lengths of the two, not their product.
        """
        first = int(self.first[item])
        words = self.hashes[first:self.first[item + 1]]
        free_text, free_item, found = np.ones(len(text), dtype=bool), np.ones(len(words), dtype=bool), []
        while True:
            best, last, run = (self.tile_words - 1, 0, 0), -1, np.zeros(len(words) + 1, dtype=np.int64)
            for p in np.flatnonzero(free_text & np.isin(text, words[free_item])):
                if p != last + 1:
                    run[:] = 0
                last = p
                run[1:] = np.where((words == text[p]) & free_item, run[:-1] + 1, 0)
                longest = int(run.max())
                if longest > best[0]:
                    best = longest, int(p) + 1 - longest, int(run.argmax()) - longest
            n, p, q = best
            if n < self.tile_words:
                return found
            found.append((start + p, first + q, n))
            free_text[p:p + n] = False
            free_item[q:q + n] = False

    def _whole_items(self, hashes: np.ndarray, words: Words) -> set[tuple[int, int]]:
        """``(text, item)`` of items shorter than a tile."""
        lengths, owner, found = np.diff(words.first), words.text_of_word(), set()
        for size, (whole, items) in self.short.items():
            windows, at = _windows(hashes, words, size)
            hit = np.isin(windows, whole)
            if size < SHORTEST_INSIDE:
                hit &= lengths[owner[at]] == size
            for window, text in zip(windows[hit], owner[at[hit]]):
                found |= {(int(text), int(item)) for item in items[whole == window]}
        return found

    def matches(self, texts: list[str | None], coverage: float = COVERAGE) -> list[tuple[int, int, float, int]]:
        """``(text, item_id, share of the item covered, tiles)`` for each match."""
        words = split_words(texts)
        hashes, = hash_words(words)
        found = [(text, int(self.item_ids[item]), 1.0, 1) for text, item in sorted(self._whole_items(hashes, words))]
        windows, at = _windows(hashes, words, self.tile_words)
        near = np.flatnonzero(self.maybe[windows >> np.uint64(42)])
        windows, at = windows[near], at[near]
        near = np.flatnonzero(np.searchsorted(self.seeds, windows) < np.searchsorted(self.seeds, windows, "right"))
        windows, at = windows[near], at[near]
        owner = np.searchsorted(words.first, at, "right") - 1
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(at)] if len(at) else []):
            text = int(owner[lo])
            for item, tiles in self._tiled(hashes, words.first[text:text + 2], windows[lo:hi], at[lo:hi], coverage):
                length = self.first[item + 1] - self.first[item]
                share = sum(n for *_, n in tiles) / length
                copied = sum(n for *_, n in tiles if n >= 2 * self.tile_words)
                if share >= coverage or copied >= COPIED_WORDS:
                    found.append((text, int(self.item_ids[item]), float(share), len(tiles)))
        return found

    def _tiled(self, hashes: np.ndarray, text: np.ndarray, windows: np.ndarray, at: np.ndarray,
               coverage: float) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """The items that may be in a text, each with its tiles."""
        # Each window of the text is looked up once, however often it occurs.
        distinct, times = np.unique(windows, return_counts=True)
        lo, hi = np.searchsorted(self.seeds, distinct), np.searchsorted(self.seeds, distinct, "right")
        counts = hi - lo
        entry = np.repeat(lo, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(self.item[entry], kind="stable")
        entry, times = entry[order], np.repeat(times, counts)[order]
        items, first = np.unique(self.item[entry], return_index=True)
        for item, a, b in zip(items.tolist(), first, [*first[1:], len(entry)]):
            shared = int(times[a:b].sum())
            # Tiles cover no more of the item than its shared windows do.
            if shared * self.tile_words < min(coverage * (self.first[item + 1] - self.first[item]), COPIED_WORDS):
                continue
            if shared > LISTED:
                yield item, self.long_tiles(hashes[text[0]:text[1]], int(text[0]), item)
                continue
            seeds = self.seeds[entry[a:b]]
            low, high = np.searchsorted(seeds, windows), np.searchsorted(seeds, windows, "right")
            n = high - low
            place = entry[a:b][np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            yield item, self.tiles(hashes, list(zip(np.repeat(at, n).tolist(), self.at[place].tolist())))


def _passes(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[int], list[str]]]:
    """The distinct benchmark items in runs of at most ``limit`` characters, or one item."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if ids and size + len(row["text"]) > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield ids, texts


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS,
                      coverage: float = COVERAGE, pass_characters: int = PASS_CHARACTERS) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.  A document
    contains an item when non-overlapping shared runs of at least
    ``tile_words`` words cover the share ``coverage`` of the item's words, in
    any order, so shuffled passages are found too.  Of a long item,
    ``COPIED_WORDS`` words in longer runs are enough.  Case and punctuation don't
    count.  Items of fewer than ``tile_words`` words must occur whole, and those
    of one or two words must be the whole text.  Null texts match nothing.  A repeated document row gives repeated pairs.

    Memory follows the lengths of text and benchmark, also where both repeat
    the same few words.  Documents are read where they lie and never shuffled.  The index of the
    benchmark is broadcast; a benchmark above ``pass_characters`` is looked for
    in several passes over the documents, so the broadcast stays bounded.
    """
    context = documents.sparkSession.sparkContext
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])

    def finder(index):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, done, rows = batch.column("doc_id").to_pylist(), 0, []
                for chunk in in_chunks(batch.column("text").to_pylist()):
                    rows += [(ids[done + i], *rest) for i, *rest in index.value.matches(chunk, coverage)]
                    done += len(chunk)
                columns = list(zip(*rows)) or [[], [], [], []]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        return find

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [texts.mapInArrow(finder(context.broadcast(Benchmark(ids, items, tile_words))),
                              "doc_id long, item_id long, coverage double, tiles int")
             for ids, items in _passes(benchmark, pass_characters)]
    if not found:
        return texts.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, tiles int")
    return reduce(DataFrame.unionByName, found)


def _contains_item(text: Column, index, coverage: float) -> Column:
    @F.pandas_udf("boolean")
    def contains(texts: pd.Series) -> pd.Series:
        hit, done = np.zeros(len(texts), dtype=bool), 0
        for chunk in in_chunks(texts.tolist()):
            for i, *_ in index.value.matches(chunk, coverage):
                hit[done + i] = True
            done += len(chunk)
        return pd.Series(hit)

    return contains(text)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS,
                      coverage: float = COVERAGE, pass_characters: int = PASS_CHARACTERS) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they were.

    See :func:`benchmark_matches` for what counts as containing one.
    """
    context = documents.sparkSession.sparkContext
    for ids, items in _passes(benchmark, pass_characters):
        index = context.broadcast(Benchmark(ids, items, tile_words))
        documents = documents.where(~_contains_item(F.col("text"), index, coverage))
    return documents
