"""Fingerprints of documents by context-triggered piecewise hashing.

A rolling hash of the last few bytes decides where a chunk of text ends, so
boundaries move along with the text around an edit. Each chunk adds one
character to the signature. The block size, a power of two, is the expected
length of a chunk and the smallest that gives at most 64 of them. A fingerprint
holds the signatures at its block size and at the next larger one, and two
fingerprints are compared by edit distance at a block size that both have.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts, utf8

WINDOW, MOST_CHUNKS = 7, 64
CHARS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _signature(sums: np.ndarray, ends: np.ndarray) -> str:
    """A character for each chunk, from the sum of the hashes inside it."""
    ends = np.unique(np.append(ends, len(sums) - 2)) + 1
    chunks = _mixed(sums[ends] - sums[np.append(0, ends[:-1])])
    return CHARS[(chunks >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(data: np.ndarray) -> str:
    """The fingerprint of a text's UTF-8 bytes: block size as a power of two,
    signature, signature at twice the block size."""
    if not len(data):
        return "0::"
    values = np.append(np.zeros(WINDOW - 1, np.uint64), BYTE_VALUES[data])
    rolling = np.zeros(len(data), np.uint64)
    for i in range(WINDOW):
        rolling = rolling * np.uint64(0x100000001B3) + values[i:i + len(data)]
    rolling = _mixed(rolling)
    sums = np.append(np.uint64(0), np.cumsum(rolling))
    ends, power = np.arange(len(data)), 0

    def at_next() -> np.ndarray:
        return ends[(rolling[ends] >> np.uint64(power)) & np.uint64(1) == 1]

    while len(ends) >= MOST_CHUNKS:
        ends, power = at_next(), power + 1
    return f"{power}:{_signature(sums, ends)}:{_signature(sums, at_next())}"


def _fingerprints(columns: list[str], batch: pa.RecordBatch) -> pa.RecordBatch:
    arrays = [batch.column(i) for i in range(len(batch.schema)) if batch.schema.names[i] not in columns]
    names = [n for n in batch.schema.names if n not in columns]
    for column in columns:
        data, offsets = utf8(batch.column(column))
        arrays.append(pa.array([fingerprint(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                               pa.string()))
    return pa.RecordBatch.from_arrays(arrays, [*names, *(f"{c}_fingerprint" for c in columns)])


def add_fingerprints(docs: DataFrame, *columns: str) -> DataFrame:
    """Replace text columns by their fingerprints, named ``<column>_fingerprint``.

    Whole texts count, and equal texts have equal fingerprints. A null text has
    that of an empty one.
    """
    rest = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest),
                        *(f"`{c}_fingerprint` string" for c in columns)])
    return map_texts(docs, partial(_fingerprints, list(columns)), schema, columns[0])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal): one minus the edit
    distance of their signatures, as a share of the longer one. It is 0 where
    the block sizes are further apart than one step."""
    (size_a, one_a, two_a), (size_b, one_b, two_b) = (
        [F.split(x, ":")[i] for i in range(3)] for x in (a, b))
    step = size_a.cast("int") - size_b.cast("int")

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (F.when(a == b, 1.0).when(step == 0, alike(one_a, one_b)).when(step == 1, alike(one_a, two_b))
            .when(step == -1, alike(two_a, one_b)).otherwise(0.0))
