"""Packing of tokenized documents into training sequences.

Best fit in bulk. Documents are range-sorted by length, the longest first, so
those of one length form a run of consecutive positions; open gaps of one size
form runs of consecutive sequences. A sweep matches each run of documents with
its successor, the run of the smallest gaps that are large enough. Where more
documents want a gap than it can hold, their rank in the run decides, and the
rest go on to the next larger gaps, at last to new sequences. Then the gaps
are updated and the next length follows.

There are at most as many lengths and gap sizes as a sequence has tokens.
The sweeps therefore need only the number of documents of each length, and the
matches they yield number some ten thousands at most, whatever the corpus
holds. Documents find their sequence by their position, each on its executor.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import JsonBpe
from ledgerloom.llm.storage import stored
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.workers import WorkerValue, map_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def _cut(shared: WorkerValue, capacity: int, end_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenizer = shared.get()
    rows = []
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        ids = array("I", tokenizer.ids(text or ""))
        ids.append(end_id)
        start, stop = 0, len(ids) % capacity or capacity
        piece = 0
        while start < len(ids):
            rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            start, stop, piece = stop, stop + capacity, piece + 1
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the end token included.

    Only longer documents are cut, with the shorter piece first. A null or
    empty text is the end token alone. ``ids_crc32`` is over the piece's ids as
    little-endian 32-bit numbers.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        tokenizer = WorkerValue(docs.sparkSession, file.read(), JsonBpe)
    return map_texts(docs.select("doc_id", "text"), partial(_cut, tokenizer, capacity, end_id), PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of documents with runs of gaps.

    ``counts`` has the number of documents of each length from 1 to
    ``capacity``. Returns rows (position, sequence, per_sequence, offset):
    from this position in the order of falling length on, ``per_sequence``
    documents go to each sequence, counted from ``sequence`` on, and the first
    of them starts at ``offset``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    matches, position, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]

        def fill(gap: int, first: int, sequences: int) -> tuple[int, int]:
            """Fill a run of gaps; returns the run of those not needed."""
            nonlocal position, left
            fit = gap // length
            full = min(sequences, left // fit)
            for many, each in ((full, fit), (1, left % fit if full < sequences else 0)):
                if many and each:
                    matches.append((position, first, each, capacity - gap))
                    gaps[gap - each * length].append((first, many))
                    position, left = position + many * each, left - many * each
                    first, sequences = first + many, sequences - many
            return first, sequences

        for gap in range(length, capacity):
            while left and gaps[gap]:
                first, unused = fill(gap, *gaps[gap].pop())
                if unused:
                    gaps[gap].append((first, unused))
            if not left:
                break
        if left:
            needed = -(-left // (capacity // length))
            fill(capacity, opened, needed)
            opened += needed
    return np.array(matches, np.int64).reshape(-1, 4)


def _place(plan: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches, before = plan.value
    for batch in batches:
        place = batch.column("place").to_numpy()
        position = before[place >> 33] + (place & (2**33 - 1)) if len(place) else place
        match = matches[np.searchsorted(matches[:, 0], position, side="right") - 1]
        rank = position - match[:, 0]
        offset = match[:, 3] + rank % match[:, 2] * batch.column("length").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(match[:, 1] + rank // match[:, 2]), pa.array(offset)],
            [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (``token_pieces``) a sequence and an offset in it.

    Sequences are filled from 0 on without gaps. Pieces of equal length are
    taken by doc_id and piece; repeated rows are separate pieces. An empty
    table stays empty.
    """
    # Positions must not change when a lost task is run again, so they are written down.
    by_length = [F.desc("length"), F.col("doc_id"), F.col("piece")]
    ordered = stored(pieces.repartitionByRange(*by_length).sortWithinPartitions(*by_length)
                     .withColumn("place", F.monotonically_increasing_id()), "packing-order")
    parts = {r[0]: r[1] for r in ordered.groupBy(F.shiftright("place", 33)).count().collect()}
    before = np.zeros(max(parts, default=0) + 2, np.int64)
    for part, count in parts.items():
        before[part + 1] = count
    counts = {r[0]: r[1] for r in ordered.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(
        (best_fit(counts, capacity), np.cumsum(before)))
    return map_batches(ordered, partial(_place, plan), PLACED)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack documents: one row for each piece."""
    return pack(stored(token_pieces(docs, tokenizer_json, capacity), "packing-pieces"), capacity)
