"""A minimal acyclic transducer from frequent words to their token ids.

Words are added in byte order and finished states with equal futures are
merged at once, so the automaton shares suffixes as well as prefixes. Each
transition knows how many words sort before those it leads to; summed along a
path, this gives the word's rank, which addresses its ids. All of it is one
flat integer array, which tasks memory-map.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: list[tuple[bytes, list[int]]]) -> np.ndarray:
    """The transducer of distinct, non-empty ``(word, ids)`` pairs as one array."""
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((label, target), ...)) of merged states
    words_below: list[int] = []

    def settle(final: bool, arcs: list[list[int]]) -> int:
        state = (final, tuple(map(tuple, arcs)))
        if state not in register:
            register[state] = len(states)
            states.append(state)
            words_below.append(final + sum(words_below[target] for _, target in arcs))
        return register[state]

    path: list[tuple[list[bool], list[list[int]]]] = [([False], [])]
    previous = b""
    for word, _ in [*entries, (b"", [])]:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        while len(path) > shared + 1:
            final, arcs = path.pop()
            path[-1][1][-1][1] = settle(final[0], arcs)
        for label in word[shared:]:
            path[-1][1].append([label, -1])
            path.append(([False], []))
        path[-1][0][0] = bool(word)
        previous = word
    root = settle(False, path[0][1])

    keys, targets, ranks = [], [], []
    for number, (final, arcs) in enumerate(states):
        before = int(final)
        for label, target in arcs:
            keys.append(number << 8 | label)
            targets.append(target)
            ranks.append(before)
            before += words_below[target]
    ends = np.cumsum([0, *(len(ids) for _, ids in entries)])
    finals = [int(final) for final, _ in states]
    parts = [keys, targets, ranks, finals, ends, [i for _, ids in entries for i in ids]]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, *sizes = (int(x) for x in flat[:7])
        parts = np.split(flat[7:], np.cumsum(sizes)[:-1])
        self.keys, self.targets, self.ranks, self.finals, self.ends, self.ids = parts

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1 where the lexicon lacks it."""
        found = np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        at = np.flatnonzero(lengths > 0) if len(self.keys) else np.empty(0, np.int64)
        state, rank, depth = np.full(len(at), self.root), np.zeros(len(at), np.int64), 0
        while len(at):
            key = state << 8 | letters[starts[at] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes = self.keys[arc] == key
            at, arc = at[goes], arc[goes]
            state, rank, depth = self.targets[arc], rank[goes] + self.ranks[arc], depth + 1
            over = lengths[at] == depth
            known = over & (self.finals[state] == 1)
            found[at[known]] = rank[known]
            at, state, rank = at[~over], state[~over], rank[~over]
        return found

    def ids_at(self, rank: int) -> np.ndarray:
        """The ids of the word of this rank."""
        return self.ids[self.ends[rank] : self.ends[rank + 1]]
