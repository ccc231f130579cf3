"""A double-array trie of word sequences that follows all places of a text at once."""

from __future__ import annotations

import numpy as np

ROW = 256  # places that the children of one node can take
CROWDED = 8  # nodes with more children get a row of their own
FREE, TAKEN = -1, -2


class DoubleArray:
    """Equally long sequences of numbers, and where each one is in a text.

    Numbers are spelled with bytes. State s goes on with byte b to the state
    ``base[s] + b`` if ``owner`` says that this one belongs to s.
    """

    def __init__(self, sequences: np.ndarray, values: np.ndarray):
        """``sequences`` has a row for each sequence, which stands for its value."""
        self.words = sequences.shape[1]
        self.bytes = max(1, -(-int(sequences.max(initial=0)).bit_length() // 8))
        spelled = sequences.astype(">u4").view(np.uint8).reshape(len(sequences), self.words, 4)[:, :, 4 - self.bytes:]
        self.base, self.owner = np.zeros(1, np.int32), np.full(1, TAKEN, np.int32)
        rng = np.random.default_rng(1)
        state = np.zeros(len(sequences), np.int64)
        for byte in spelled.reshape(len(sequences), self.words * self.bytes).T:
            children, place = np.unique(state << 8 | byte, return_inverse=True)
            state = self._add(children >> 8, children & 255, rng)[place]
        self.value = np.full(len(self.base), -1, np.int64)
        self.value[state] = values

    def _add(self, parents: np.ndarray, byte: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Find places for the children of ``parents``, which are in rising order."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        size = np.diff(np.append(first, len(parents)))
        node = np.repeat(np.arange(len(first)), size)
        crowded = size > CROWDED
        base = len(self.base) + ROW * (np.cumsum(crowded) - 1)
        room = ROW * (int(crowded.sum()) + 1) + 4 * len(parents)
        self.base = np.append(self.base, np.zeros(room, np.int32))
        self.owner = np.append(self.owner, np.full(room, FREE, np.int32))
        alone = crowded[node]
        self.owner[(base[node] + byte)[alone]] = parents[alone]
        left = np.flatnonzero(~alone)
        while len(left):  # the others share the gaps, at random until they fit
            tried = rng.integers(0, len(self.base) - ROW, len(first))
            slot = tried[node[left]] + byte[left]
            clash = np.ones(len(left), bool)
            clash[np.unique(slot, return_index=True)[1]] = False
            failed = np.zeros(len(first), bool)
            failed[node[left][clash | (self.owner[slot] != FREE)]] = True
            fits = ~failed[node[left]]
            self.owner[slot[fits]] = parents[left[fits]]
            base[node[left[fits]]] = tried[node[left[fits]]]
            left = left[~fits]
        self.base[parents[first]] = base
        return base[node] + byte

    def find(self, text: np.ndarray) -> np.ndarray:
        """The value of the sequence that starts at each place of ``text``, or -1.
        Numbers below 0 are in no sequence."""
        found = np.full(len(text), -1, np.int64)
        known = (text >= 0) & (text < 1 << 8 * self.bytes)
        places = np.arange(max(len(text) - self.words + 1, 0))
        for i in range(self.words):
            places = places[known[places + i]]
        state = np.zeros(len(places), np.int64)
        for i in range(self.words):
            for shift in reversed(range(0, 8 * self.bytes, 8)):
                after = self.base[state] + (text[places + i] >> shift & 255)
                goes_on = self.owner[after] == state
                places, state = places[goes_on], after[goes_on]
        found[places] = self.value[state]
        return found
