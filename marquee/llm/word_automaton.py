"""Minimal acceptors of word lists, and their composition with a one-edit transducer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marquee.llm.word_hashes import mix

_SYMBOL_BITS = 21
_FINAL = np.uint64(0x5851F42D4C957F2D)
_RANDOM = np.random.default_rng(20240813).integers(1, 2**63, 2, dtype=np.uint64) | np.uint64(1)
# Composed states that are followed at once, so that memory doesn't grow with the word list.
_SPAN = 1 << 18


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Acceptor:
    """The smallest deterministic automaton that accepts a list of words and nothing else.

    Arcs are sorted by state and symbol; those of state ``s`` are
    ``first[s]:first[s + 1]``, and ``key`` has state and symbol of each as one
    number.  ``skip`` counts the words accepted before an
    arc is taken, so its sum along a path is the word's place in the sorted
    list.  State ``start`` reads the first symbol.
    """

    start: int
    first: np.ndarray
    key: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skip: np.ndarray
    final: np.ndarray
    least_left: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Acceptor:
        """The acceptor of distinct non-empty words in code-point order.

        Prefixes that the same endings may follow are one state.  Endings are
        known by a 64-bit hash of each, summed over the prefix's words.
        """
        text = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        lengths = np.array([len(w) for w in words])
        begin = np.cumsum(lengths) - lengths
        # Hash of every ending, built from its last symbol to its first.
        ending = np.empty(len(text) + len(words), dtype=np.uint64)
        at = begin + np.arange(len(words))
        left, hashes = lengths.copy(), np.full(len(words), _FINAL)
        ending[at + left] = hashes
        rows = np.arange(len(words))
        while len(rows):
            left[rows] -= 1
            symbols = text[begin[rows] + left[rows]].astype(np.uint64)
            hashes[rows] = mix(hashes[rows] * _RANDOM[0] + (symbols + np.uint64(1)) * _RANDOM[1])
            ending[at[rows] + left[rows]] = hashes[rows]
            rows = rows[left[rows] > 0]
        # Prefixes depth by depth; words that share one stand together.
        keys, accepts, words_of, shortest = [], [], [], []
        arcs, node_of, rows, depth, total = [], np.zeros(len(words), np.int64), np.arange(len(words)), 0, 0
        opens = np.zeros(len(words), dtype=bool)
        opens[0] = True
        while len(rows):
            heads = np.flatnonzero(opens)
            node = total + np.cumsum(opens) - 1
            if depth:
                arcs.append((node_of[rows[heads]], text[begin[rows[heads]] + depth - 1], node[heads]))
            node_of[rows] = node
            keys.append(np.add.reduceat(ending[at[rows] + depth], heads))
            accepts.append(lengths[rows[heads]] == depth)
            words_of.append(np.diff(np.append(heads, len(rows))))
            shortest.append(np.minimum.reduceat(lengths[rows] - depth, heads))
            total += len(heads)
            longer = lengths[rows] > depth
            group = node[longer]
            rows = rows[longer]
            symbols = text[begin[rows] + depth]
            opens = np.ones(len(rows), dtype=bool)
            opens[1:] = (group[1:] != group[:-1]) | (symbols[1:] != symbols[:-1])
            depth += 1
        _, one, state = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        source, symbol, target = (np.concatenate([a[k] for a in arcs]) for k in range(3))
        key, kept = np.unique(state[source] << _SYMBOL_BITS | symbol, return_index=True)
        source, symbol, target = state[source[kept]], symbol[kept], state[target[kept]]
        accepts, words_of = np.concatenate(accepts)[one], np.concatenate(words_of)[one]
        first = np.searchsorted(source, np.arange(len(one) + 1))
        earlier = np.concatenate(([0], np.cumsum(words_of[target])))
        skip = earlier[:-1] - earlier[first[source]] + accepts[source]
        return cls(int(state[0]), first, key, symbol, target, skip, accepts, np.concatenate(shortest)[one])

    def arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every arc of every given state, and the place of its state among those given."""
        counts = self.first[states + 1] - self.first[states]
        return np.repeat(self.first[states], counts) + _within(counts), np.repeat(np.arange(len(states)), counts)

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The arc with the symbol from each state, or -1."""
        sought = states << _SYMBOL_BITS | symbols
        at = np.minimum(np.searchsorted(self.key, sought), len(self.key) - 1)
        return np.where(self.key[at] == sought, at, -1)


def _endings(acceptor: Acceptor, p, q, i, j, barred, most: int) -> list[np.ndarray]:
    """Words both states still accept, in at most ``most`` symbols, after the edit was made.

    ``barred`` is a symbol that may not come next, or -1.
    """
    found = []
    for left in range(most, -1, -1):
        both = acceptor.final[p] & acceptor.final[q]
        found.append(np.stack((i[both], j[both])))
        if not left or not len(p):
            break
        arc, row = acceptor.arcs(p)
        other = acceptor.follow(q[row], acceptor.symbol[arc])
        on = (other >= 0) & (acceptor.symbol[arc] != barred[row])
        arc, row, other = arc[on], row[on], other[on]
        p, q, i, j = acceptor.target[arc], acceptor.target[other], i[row] + acceptor.skip[arc], j[row] + acceptor.skip[other]
        on = np.maximum(acceptor.least_left[p], acceptor.least_left[q]) < left
        p, q, i, j = p[on], q[on], i[on], j[on]
        barred = np.full(len(p), -1)
    return found


def one_edit_pairs(acceptor: Acceptor, reverse: bool = False) -> np.ndarray:
    """Two rows of word numbers: pairs one edit apart, the edit in the second half of the longer word.

    The acceptor is composed with a transducer that copies symbols and once
    replaces or deletes one, and with the acceptor again.  Until the edit both
    copies are in one state; after it they must go on alike.  A deletion
    inside a run of one symbol counts as that of the run's last, so every
    pair is accepted once, with the longer word first.

    With ``reverse`` the words are taken to be written backwards.  Then the
    edits are those in the first half, so the two calls together find every pair.
    """
    found = [np.empty((2, 0), np.int64)]
    states, numbers, last = np.array([acceptor.start]), np.zeros(1, np.int64), np.array([-1])
    depth = 0
    while len(states):
        following = []
        most = depth - 1 if reverse else depth
        for lo in range(0, len(states), _SPAN):
            state, number, before = (x[lo:lo + _SPAN] for x in (states, numbers, last))
            arc, row = acceptor.arcs(state)
            target, number_to, symbol = acceptor.target[arc], number[row] + acceptor.skip[arc], acceptor.symbol[arc]
            following.append((target, number_to, symbol))
            if most < 0:
                continue
            near = acceptor.least_left[target] <= most
            # Replaced: two arcs of one state.
            arc_near = np.flatnonzero(near)
            later = np.searchsorted(row[arc_near], row[arc_near], "right") - np.arange(len(arc_near)) - 1
            a = np.repeat(arc_near, later)
            b = arc_near[np.repeat(np.arange(len(arc_near)), later) + 1 + _within(later)]
            found += _endings(acceptor, target[a], target[b], number_to[a], number_to[b], np.full(len(a), -1), most)
            # Deleted: one copy takes the arc, the other stays.
            d = np.flatnonzero(near & (acceptor.least_left[state[row]] <= most) & (not reverse or symbol != before[row]))
            found += _endings(acceptor, target[d], state[row[d]], number_to[d], number[row[d]],
                              np.full(len(d), -1) if reverse else symbol[d], most)
        states, numbers, last = (np.concatenate(x) for x in zip(*following))
        depth += 1
    return np.concatenate(found, axis=1)
