"""Sets of word shingles, hashed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerloom.llm.texts import utf8

SHINGLE = 5
RADIX = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(RADIX, -1, 2**64)
BYTES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PLACES = np.random.default_rng(6).integers(1, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of the first word of each text
    (with the end of the last). A-Z count as a-z."""
    inside = np.append(~SPACE[data], False)
    before = np.append(False, inside[:-1])
    before[offsets] = False  # a text's first word starts anew
    starts = np.flatnonzero(inside & ~before)
    closes = ~inside
    closes[offsets[1:]] = True
    closes = np.flatnonzero(closes)
    ends = closes[np.searchsorted(closes, starts + 1)]
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * _powers(RADIX, len(data))))
    hashes = mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in rising order, and where each
    text's start (with the end of the last).

    A shingle is five words in a row. A shorter text is one shingle, and one
    without words has none.
    """
    words, first = _words(*utf8(texts))
    counts = np.diff(first)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    hashes = np.zeros(len(words), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][text] - np.arange(len(words))  # words from here to the text's end
    for i in range(SHINGLE):
        hashes += np.where(left > i, padded[i:i + len(words)], np.uint64(i)) * PLACES[i]
    kept = (left >= SHINGLE) | ((counts[text] < SHINGLE) & (left == counts[text]))
    hashes, text = mixed(hashes[kept]), text[kept]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))
