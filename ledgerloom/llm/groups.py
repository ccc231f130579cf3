"""Groups of rows, gathered from partitions that are sorted by their keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.workers import map_batches


def _key(batch: pa.RecordBatch, keys: list[str], row: int) -> list:
    return [batch.column(k)[row].as_py() for k in keys]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never end within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and _key(held[-1], keys, -1) != _key(batch, keys, 0):
            yield pa.Table.from_batches(held)
            held = []
        last = _key(batch, keys, batch.num_rows - 1)
        same = pc.equal(batch.column(keys[0]), last[0])
        for k, value in zip(keys[1:], last[1:], strict=True):
            same = pc.and_(same, pc.equal(batch.column(k), value))
        start = pc.index(same, True).as_py()
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply ``function`` to tables of whole groups, each sorted by ``keys``.
    Keys must not be null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from function(table.combine_chunks())

    return map_batches(df.repartition(*keys).sortWithinPartitions(*keys), run, schema)
