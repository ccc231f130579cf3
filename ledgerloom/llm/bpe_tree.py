"""Byte-level BPE encoding and decoding of texts by tree reduction.

Encodings form a monoid: the encodings of two neighbouring texts join into the
encoding of both. A text is halved until its parts are short, the parts are
encoded on their own, and neighbours are joined up the tree. Only tokens near
the seam can change when two parts meet. The join re-encodes a window around
the seam that grows on either side until it ends where no token can depend on
what lies beyond: before a space that is followed by anything but white space.
The split pattern always starts a new match there, and what it matches on one
side is the same whatever stands on the other.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerloom.llm.byte_bpe import PATTERN, read_ranks
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.workers import WorkerValue

LEAF_CHARS = 2048
SETTLED = re.compile(r" (?=\S)")
ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class TreeCodec:
    """Encoder and decoder for a vocabulary of byte-level BPE ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = leaf_chars
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.digits = {rank: str(rank) for rank in self.tokens}
        self.leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int,
              left: list[int], right: list[int]) -> list[int]:
        """Join the ids of text[start:middle] and text[middle:end]."""
        window_start = middle - 1
        while window_start > start and not (window_start < middle - 1
                                            and SETTLED.match(text, window_start, middle)):
            window_start = max(text.rfind(" ", start, window_start), start)
        found = SETTLED.search(text, middle, end)
        window_end = found.start() if found else end
        keep = len(left) - self._count(reversed(left), text[window_start:middle])
        skip = self._count(right, text[middle:window_end])
        return left[:keep] + self.leaf(text[window_start:window_end]) + right[skip:]

    def _count(self, ids, covered: str) -> int:
        """How many of the first ids make up a text."""
        size, count = len(covered.encode()), 0
        for i in ids:
            if size <= 0:
                break
            size -= len(self.tokens[i])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ids: those of both halves, one after the other."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _round_trip(shared: WorkerValue, batch: pa.RecordBatch) -> pa.RecordBatch:
    codec = shared.get()
    counts, ids_sha, decoded_sha = [], [], []
    for text in batch.column(1).to_pylist():
        ids = codec.encode(text or "")
        counts.append(len(ids))
        ids_sha.append(hashlib.sha256(" ".join(map(codec.digits.__getitem__, ids)).encode()).hexdigest())
        decoded_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
         pa.array(decoded_sha, pa.string())],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _encoded(shared: WorkerValue, batch: pa.RecordBatch) -> pa.RecordBatch:
    codec = shared.get()
    ids = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                      ["doc_id", "ids"])


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of every document; a null or empty text has none."""
    codec = WorkerValue(docs.sparkSession, read_ranks(ranks_file), TreeCodec)
    return map_texts(docs.select("doc_id", "text"), partial(_encoded, codec),
                     "doc_id long, ids array<int>")


def verify_round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    ``ids_sha256`` is over the decimal ids joined by a space,
    ``decoded_sha256`` over the decoded bytes. A null text counts as empty.
    """
    codec = WorkerValue(docs.sparkSession, read_ranks(ranks_file), TreeCodec)
    return map_texts(docs.select("doc_id", "text"), partial(_round_trip, codec), ROUND_TRIP)
