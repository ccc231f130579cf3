"""The words of whole batches of texts: stretches without white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerloom.llm.texts import utf8

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def split_words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACE) -> tuple[pa.Array, np.ndarray]:
    """All words of UTF-8 texts that lie one after another, and the byte at which
    each one starts. ``outside`` tells for each byte whether it parts words."""
    inside = ~outside[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = inside[first]  # a text's first word starts anew
    starts = np.flatnonzero(starts)
    letters = data[inside]
    ends = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)), starts


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts; a number for each, equal for equal words of one
    text; the first word of each text (with the end of the last); and the byte
    at which each word starts. A null text has no words."""
    data, offsets = utf8(texts)
    words, starts = split_words(data, offsets)
    first = np.searchsorted(starts, offsets)
    found = words.dictionary_encode()
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return words, text * len(found.dictionary) + found.indices.to_numpy(), first, starts
