"""Exact self-join of documents by the Jaccard similarity of their shingles.

One minus the Jaccard similarity is a metric, so documents within a radius of
each other can be found region by region:

1. Texts with equal sets are one point. Each shingle is dealt to the partition
   of its hash, which finds those that several sets have. A set can only have
   a neighbour if most of its shingles are shared; few texts are left.
2. The rarest shared shingles are the first pivots. A set of n shingles is
   nearest to its rarest one, and a neighbour has lost at most n/5 of them, so
   its window holds the n/5 + 1 rarest. Neighbours have a pivot in common, and
   sets that are connected by pivots form a region.
3. Within a region, some of the sets are pivots. Every set belongs to the
   nearest one, and by the triangle inequality its neighbours are at most twice
   the radius further from that pivot than from their own. Cells with such
   windows are joined again in the same way until they are small, and then all
   of their pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.groups import map_groups
from ledgerloom.llm.shingles import mixed, shingle_sets
from ledgerloom.llm.storage import stored
from ledgerloom.llm.texts import slices
from ledgerloom.llm.workers import map_batches

PERCENT = 80  # of the union must be common
RADIUS = 1 - PERCENT / 100
BATCH_BYTES = 1 << 20
SHARE = 1 << 23  # shingles that a task holds at a time
BLOCK = 2048  # sets of a region that a task joins with as many others
LEAF, PIVOTS = 256, 8


def _set_ids(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each set: equal for equal sets, 0 for empty ones."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(keys + np.uint64(1))))
    size = np.diff(offsets)
    ids = mixed(sums[offsets[1:]] - sums[offsets[:-1]] + size.astype(np.uint64)).astype(np.int64)
    return np.where(size > 0, ids, 0)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", BATCH_BYTES):
            keys, offsets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_set_ids(keys, offsets))],
                ["doc_id", "n_shingles", "set_id"])


PARTED = "part int, ids binary, sizes binary, counts binary, keys binary"


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """One of ``parts`` for evenly scattered 64-bit numbers."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _parcels(parts: int, part: np.ndarray, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
             **values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack shingles into one row for each partition they go to. ``owner``, in
    rising order, points to the number and size of the shingle's set."""
    order = np.argsort(part, kind="stable")
    owner, ends = owner[order], np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(ends)):
        span = slice(ends[p], ends[p + 1])
        new = np.flatnonzero(np.r_[True, owner[span][1:] != owner[span][:-1]])
        who = owner[span][new]
        rows.append([int(p), ids[who].tobytes(), sizes[who].astype(np.int32).tobytes(),
                     np.diff(np.append(new, ends[p + 1] - ends[p])).astype(np.int32).tobytes(),
                     *(v[order[span]].tobytes() for v in values.values())])
    if rows:
        part, *blobs = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)],
                                         ["part", "ids", "sizes", "counts", *values])


def _unpacked(batches: Iterator[pa.RecordBatch], **types: type) -> tuple[np.ndarray, ...]:
    """All parcels of a partition: the different sets' numbers and sizes, and
    for each shingle its set's place there and its ``types`` values."""
    blobs: dict[str, list[bytes]] = {name: [] for name in ("ids", "sizes", "counts", *types)}
    for batch in batches:
        for name, blob in blobs.items():
            blob += batch.column(name).to_pylist()
    kinds = {"ids": np.int64, "sizes": np.int32, "counts": np.int32, **types}
    ids, sizes, counts, *values = (np.frombuffer(b"".join(blobs.pop(name)), kind) for name, kind in kinds.items())
    sets, place = np.unique(ids, return_inverse=True)
    size = np.zeros(len(sets), np.int64)
    size[place] = sizes
    return sets, size, np.repeat(place.astype(np.int32), counts), *values


def _deal(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each set, by the partition of their hash. Sets that this
    task has seen before are left out."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for piece in slices(batch, "text", BATCH_BYTES):
            keys, offsets = shingle_sets(piece.column("text"))
            ids, size = _set_ids(keys, offsets), np.diff(offsets)
            fresh = np.zeros(len(ids), bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= ~np.isin(ids, seen) & (size > 0)
            seen = np.union1d(seen, ids)
            owner = np.repeat(np.arange(len(ids)), size)
            keep = fresh[owner]
            keys, owner = keys[keep], owner[keep]
            yield from _parcels(parts, _part(keys, parts), owner, ids, size, keys=keys)


def _shared(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of this partition that several sets have, with their number
    of sets (``held``), by the partition of each set."""
    sets, size, owner, keys = _unpacked(batches, keys=np.uint64)
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    del order
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[:len(keys)]
    held = np.diff(np.append(first, len(keys))).astype(np.int32)
    held = np.repeat(held, held)
    common = np.flatnonzero(held > 1)
    common = common[np.argsort(owner[common], kind="stable")]
    owner = owner[common]
    to = _part(mixed(sets.astype(np.uint64)), parts)[owner]
    yield from _parcels(parts, to, owner, sets, size, keys=keys[common], held=held[common])


def _needed(size: int) -> int:
    """How many shingles a set must have in common with any neighbour."""
    return -(-size * PERCENT // 100)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets that share enough shingles, with their windows of pivots."""
    sets, size, owner, keys, held = _unpacked(batches, keys=np.int64, held=np.int32)
    keys = keys[np.lexsort((keys, held, owner))]
    ends = np.cumsum(np.bincount(owner, minlength=len(sets)))
    rows = []
    for k in np.flatnonzero(100 * np.diff(ends, prepend=0) >= PERCENT * size):
        own = keys[ends[k - 1] if k else 0:ends[k]]
        rows.append((sets[k], size[k], own.tobytes(), own[:len(own) - _needed(int(size[k])) + 1]))
    for start in range(0, len(rows), 1000):
        columns = zip(*rows[start:start + 1000], strict=True)
        types = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                                         ["set_id", "size", "keys", "pivots"])


class Region:
    """Sets that are joined with each other, or with those of another block."""

    def __init__(self, sizes: np.ndarray, keys: list[bytes], side: np.ndarray):
        self.sizes = sizes.astype(np.int64)
        self.side = side  # 0: in both blocks, 1 and 2: in one of two
        ends = np.cumsum([len(k) // 8 for k in keys])
        self.offsets = np.append(0, ends)
        self.keys = np.unique(np.frombuffer(b"".join(keys), np.int64), return_inverse=True)[1]
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of shingles that each of ``a`` has in common with each of ``b``."""
        total = np.zeros((len(a), len(b)), np.float32)
        columns = [np.concatenate([self.keys[self.offsets[i]:self.offsets[i + 1]] for i in x]) for x in (a, b)]
        rows = [np.repeat(np.arange(len(x)), self.offsets[x + 1] - self.offsets[x]) for x in (a, b)]
        both = np.intersect1d(*columns)
        for start in range(0, len(both), 4096):
            part = both[start:start + 4096]
            dense = []
            for x, column, row in zip((a, b), columns, rows, strict=True):
                place = np.minimum(np.searchsorted(part, column), len(part) - 1)
                hit = part[place] == column
                dense.append(np.zeros((len(x), len(part)), np.float32))
                dense[-1][row[hit], place[hit]] = 1
            total += dense[0] @ dense[1].T
        return total.astype(np.int64)

    def compare(self, members: np.ndarray) -> None:
        """Compare all pairs, some hundred sets at a time."""
        blocks = np.array_split(members, len(members) // (2 * LEAF) + 1)
        for i, a in enumerate(blocks):
            for b in blocks[i:]:
                common = self.common(a, b)
                union = self.sizes[a][:, None] + self.sizes[b] - common
                x, y = np.nonzero(100 * common >= PERCENT * union)
                x, y = a[x], b[y]
                real = (x != y) & ((self.side[x] != self.side[y]) | (self.side[x] == 0))
                self.links.append((x[real], y[real]))

    def join(self, members: np.ndarray) -> None:
        """Find all links among ``members``."""
        if len(members) <= LEAF:
            return self.compare(members)
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        common = self.common(members, pivots)
        distance = 1 - common / (self.sizes[members][:, None] + self.sizes[pivots] - common)
        nearest = distance.min(axis=1)
        far = 1 - RADIUS  # from here on, a neighbour may share nothing with any pivot
        cells = [nearest >= far - RADIUS - 1e-9] if (nearest >= far).any() else []
        cells += [(d <= nearest + 2 * RADIUS + 1e-9) & (d < 1) for d in distance.T]
        if sum(c.sum() ** 2 for c in cells) > 0.7 * len(members) ** 2:
            return self.compare(members)  # too close together to be divided
        for cell in cells:
            self.join(members[cell])
        return None


def _join(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The links within each region: for each set, the smallest linked one."""
    region, i, j, block = (table.column(c).to_numpy() for c in ("region", "i", "j", "block"))
    ids, sizes, keys = table.column("set_id").to_numpy(), table.column("size").to_numpy(), table.column("keys")
    new = np.flatnonzero(np.r_[True, (region[1:] != region[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])])
    for a, b in zip(new, np.append(new[1:], len(ids)), strict=True):
        side = np.zeros(b - a, np.int8) if i[a] == j[a] else np.where(block[a:b] == i[a], 1, 2)
        found = Region(sizes[a:b], keys[a:b].to_pylist(), side)
        found.join(np.arange(b - a))
        x, y = (np.concatenate(z) for z in zip(*found.links, strict=True))
        pairs = np.unique(np.sort(np.stack([x, y], axis=1), axis=1), axis=0)
        kept = _spanning(b - a, pairs)
        if len(kept):
            yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][kept[:, 0]]), pa.array(ids[a:b][kept[:, 1]])],
                                             ["a", "b"])


def _spanning(count: int, pairs: np.ndarray) -> np.ndarray:
    """As few of the links as connect the same sets."""
    leader, kept = list(range(count)), []

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for k, (x, y) in enumerate(pairs.tolist()):
        x, y = find(x), find(y)
        if x != y:
            leader[y] = x
            kept.append(k)
    return pairs[kept]


def similar_sets(docs: DataFrame, shingles: int) -> DataFrame:
    """Links between different shingle sets of ``docs``, by set number (a, b):
    as many as connect all sets that are linked directly or through others.
    ``shingles`` is the size of all sets together."""
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // SHARE)
    dealt = map_batches(docs.select("text"), partial(_deal, parts), PARTED)
    shared = map_batches(dealt.repartitionById(parts, F.col("part")), partial(_shared, parts),
                         PARTED + ", held binary")
    sets = stored(map_batches(shared.repartitionById(parts, F.col("part")), _candidates,
                              "set_id long, size int, keys binary, pivots array<long>"), "jaccard-sets")
    windows = sets.select("set_id", F.explode("pivots").alias("pivot"))
    homes = windows.groupBy("pivot").agg(F.min("set_id").alias("home"))
    regions = stored(components(windows.join(homes, "pivot").select(F.col("set_id").alias("a"),
                                                                    F.col("home").alias("b"))), "jaccard-regions")
    blocks = F.ceil(F.col("members") / BLOCK)
    members = regions.join(regions.groupBy("component").agg(F.count("*").alias("members")), "component")
    paired = (members.select(F.col("component").alias("region"), F.col("node").alias("set_id"),
                             F.pmod(F.xxhash64("node"), blocks).alias("block"),
                             F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
              .select("region", "set_id", "block", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j")))
    return map_groups(paired.join(sets.select("set_id", "size", "keys"), "set_id"), ["region", "i", "j"],
                      _join, "a long, b long")


def join_similar(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or
    more, directly or through others.

    Returns for every document ``n_shingles``, the size of its set, and
    ``component_id``, the smallest doc_id of its group. A null text or one
    without words has no shingles and is on its own.
    """
    found = stored(map_batches(docs.select("doc_id", "text"), _sizes,
                               "doc_id long, n_shingles long, set_id long"), "jaccard-documents")
    shingles = found.agg(F.sum("n_shingles")).first()[0] or 0
    linked = stored(components(similar_sets(docs, shingles)), "jaccard-groups")
    groups = (found.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
              .join(linked.toDF("set_id", "linked"), "set_id", "left")
              .withColumn("linked", F.coalesce("linked", "set_id")))
    smallest = groups.groupBy("linked").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "linked").select("set_id", "component_id")
    return found.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
