"""Spelling variants: words one edit apart, grouped under their common form."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.word_automaton import Acceptor, one_edit_pairs
from marquee.session import materialize, release

# Words that one task holds as an automaton.
TASK_WORDS = 100_000
# Different words a task counts before it passes the counts on.
_COUNTED = 500_000


def _letters() -> bytes:
    """Latin-1 bytes with A-Z lower-cased and all but letters, from U+00C0 on any character, as spaces."""
    return bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


LETTERS = _letters()


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in a text, in Latin-1 with only A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` of the words in all texts that are long and frequent enough.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z lower-cased.  Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= min_length]
            counts.clear()
            return pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                   ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) >= _COUNTED:
                    yield counted()
        yield counted()

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _dealt(words: DataFrame) -> DataFrame:
    """Words with the first half that sends them to a task, read forwards and backwards.

    The half is that of the longer word of a pair, so each word is sent as the
    longer one (``longer``) and as one that a letter may be added to (``other``).
    """
    size = F.length("word")

    def sent(backwards: bool, longer: bool, other: bool, half):
        read = F.reverse("word") if backwards else F.col("word")
        return F.struct(F.lit(backwards).alias("backwards"), F.lit(longer).alias("longer"), F.lit(other).alias("other"),
                        F.substring(read, F.lit(1), half.cast("int")).alias("half"))

    below, above = F.floor(size / 2), F.floor((size + 1) / 2)
    once = F.array(*[sent(b, True, True, below) for b in (False, True)])
    twice = F.array(*[sent(b, longer, not longer, below if longer else above) for b in (False, True) for longer in (True, False)])
    return words.select("word", "n", F.explode(F.when(size % 2 == 0, once).otherwise(twice)).alias("to")).select("word", "n", "to.*")


def _near_words(table: pa.Table, backwards: bool) -> list[pa.Array]:
    """Every word that has near ones, with their number, the most frequent of them and its count."""
    rows: dict[str, list] = {}
    for word, n, longer, other in zip(*(table.column(c).to_pylist() for c in ("word", "n", "longer", "other"))):
        row = rows.setdefault(word, [n, False, False])
        row[1] |= longer
        row[2] |= other
    words = sorted(rows)
    rank = np.arange(len(words))
    if backwards:
        rank = np.array(sorted(range(len(words)), key=lambda i: words[i][::-1]), dtype=np.int64)
    read = [words[i][::-1] for i in rank] if backwards else words
    n, longer, other = (np.array([rows[w][k] for w in words])[rank] for k in range(3))
    size = np.array([len(w) for w in read])
    i, j = one_edit_pairs(Acceptor.of(read), backwards)
    # Pairs that share a longer half meet in another task too; each counts where its own half was sent.
    here = longer[i] & np.where(size[i] == size[j], longer[j], other[j])
    word, near = np.concatenate((i[here], j[here])), np.concatenate((j[here], i[here]))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    _, first, counts = np.unique(word, return_index=True, return_counts=True)
    return [pa.array([words[rank[k]] for k in word[first]], pa.string()), pa.array(counts, pa.int64()),
            pa.array([words[rank[k]] for k in near[first]], pa.string()), pa.array(n[near[first]], pa.int64())]


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` of the words that have others one edit away.

    An edit inserts, deletes or replaces one code point.  ``near`` is the most
    frequent near word, the first in code-point order at a tie.

    Two words one edit apart agree in the half before or in the half after the
    edit.  So each task takes the words of some first halves, which are the
    initial states of its part of the search, builds their minimal acceptor,
    and composes it with a one-edit transducer and itself.  Words written
    backwards give the other half of the pairs.
    """
    dealt = _dealt(words)
    tasks = -(-3 * words.count() // task_words) or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held) if held else None
        for backwards in (False, True):
            part = table and table.filter(pa.compute.equal(table.column("backwards"), backwards))
            if part:
                yield pa.record_batch(_near_words(part, backwards), ["word", "n_near", "near", "near_n"])

    found = dealt.repartition(tasks, "backwards", "half").mapInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where a chain of forms ends.

    Each pass doubles how far a word has followed its forms.  A form is more
    frequent than its word, so chains end.
    """
    reached = materialize(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root").select("word", F.col("next").alias("root"),
                                                                 (F.col("next") != F.col("root")).alias("moved")), "roots")
        release(reached)
        reached = moved
        if moved.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2, task_words: int = TASK_WORDS) -> DataFrame:
    """Each word's usual form and the form its variants come from.

    ``words`` has distinct words as ``word`` and how often each occurs as
    ``n``.  A word's ``form`` is its most frequent near word (see
    :func:`near_words`) if that occurs at least ``ratio`` times as often, else
    null.  ``root`` is where following forms ends: the word itself if it has
    none.  Also returns ``n``, ``n_near`` (near words) and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or chains may not end")
    words = materialize(words.where("word is not null and word != ''").select("word", "n"), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = materialize(words.join(near_words(words, task_words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    return forms.join(_last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
