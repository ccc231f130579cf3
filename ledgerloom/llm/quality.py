"""Text quality by the perplexity of a Kneser-Ney model of trusted text.

An interpolated modified Kneser-Ney model over n-grams of whole characters is
counted on three quarters of the trusted documents; the others are held out. Its
table grows with the trusted text, so it is never gathered in one place. Documents
are dealt into blocks; each block's distinct n-grams are joined with the table, and
what they find there gives the perplexities of the block's whole texts. For each
language, quantiles of the trusted documents' perplexities give
the range that passes: junk lies above it, text that repeats itself below. Text
that the model hasn't seen is more perplexing, so held-out documents have
quantiles of their own, and the range covers those of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.language_id import held_out_of_learning
from ledgerloom.llm.storage import only_rows, stored
from ledgerloom.llm.texts import slices
from ledgerloom.llm.workers import map_batches, serve_package

ORDER = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
UNSEEN = 1 / 2**17  # the probability of any character before counting: Unicode has about so many

# Short texts vary more than long ones. Each text counts as if this many
# n-grams of average trusted text came with it.
PRIOR = 150

# Text in a block. Larger blocks share more n-grams, but a task holds a whole block.
BLOCK_BYTES = 64 << 20


def _windows(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts one after another, as a string and as code points, and where each
    text's n-grams start and end. Shorter texts have none."""
    own = [t or "" for t in texts.to_pylist()]
    text = "".join(own)
    ends = np.cumsum([len(t) for t in own], dtype=np.int64)
    starts = np.append(0, ends[:-1]) if own else ends
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), starts, np.maximum(ends - ORDER + 1, starts)


def _inside(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of all n-grams that lie within a text."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _keys(codes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """64-bit keys of the n-grams of some length at some places."""
    keys = np.full(len(places), length + 1, np.uint64)
    for i in range(length):
        keys *= MIX
        keys += codes[i:][places]
    return keys.view(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of each key, an order that brings equal keys together, and where new ones begin
    in it. Very rarely a key comes twice."""
    # Sorting numbers that end in their places is many times faster than argsort.
    low = (1 << len(keys).bit_length()) - 1
    order = np.sort(((keys.view(np.uint64) * MIX).view(np.int64) & ~low) | np.arange(len(keys))) & low
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return order[new], order, new


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            text, codes, starts, ends = _windows(part.column("text"))
            places = _inside(starts, ends)
            first, _, new = _distinct(_keys(codes, places, ORDER))
            counts = np.diff(np.flatnonzero(np.append(new, True)))
            grams = [text[i:i + ORDER] for i in places[first].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(counts, pa.int64())], ["gram", "n"])


def _order_tables(counts: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Discounted probabilities of the n-grams of one order, and the weight
    that each context leaves to the next lower order."""
    of = [F.count_if(F.col("n") == k).cast("double") for k in (1, 2, 3, 4)]
    n1, n2, n3, n4 = counts.agg(*of).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    less = [k - (k + 1) * y * b / a if a and b else y for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    less = [min(max(d, 0.05), k - 0.05) for k, d in enumerate(less, 1)]
    discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
    context = F.substring("gram", 1, order - 1).alias("context")
    counts = counts.select("gram", "n", context, discount.alias("discount"))
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("discounts"))
    seen = counts.join(totals, "context").select(
        "gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("p"))
    return seen, totals.select("context", (F.col("discounts") / F.col("total")).alias("weight"))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the model with keys instead of n-grams."""
    for batch in batches:
        grams = batch.column("gram").to_pylist()
        codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(g) for g in grams], np.int64)
        starts, keys = np.cumsum(lengths) - lengths, np.zeros(len(grams), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            keys[own] = _keys(codes, starts[own], length)
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("p"), batch.column("weight")],
                                         ["key", "p", "weight"])


def count_model(texts: DataFrame) -> DataFrame:
    """The model of some texts: for the key of each n-gram of any order, its discounted
    probability, and the weight that it leaves to lower orders as a context."""
    counts = stored(map_batches(texts, _count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                    "quality-counts")
    rows = None
    for order in range(ORDER, 0, -1):
        seen, left = _order_tables(counts, order)
        found = seen.select("gram", F.col("p").cast("float"), F.lit(None).cast("float").alias("weight")).unionByName(
            left.select(F.col("context").alias("gram"), F.lit(None).cast("float").alias("p"), F.col("weight").cast("float")))
        rows = found if rows is None else rows.unionByName(found)
        if order > 1:
            counts = stored(counts.groupBy(F.substring("gram", 2, order - 1).alias("gram")).agg(F.count("*").alias("n")),
                            "quality-counts")
    rows = rows.groupBy("gram").agg(F.max("p").alias("p"), F.max("weight").alias("weight"))
    return stored(map_batches(rows, _keyed, "key long, p float, weight float"), "quality-model")


def _packed(blocks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed parts of a table, each with the number of its block."""
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            rows = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_arrays([pa.array([crc32(rows) % blocks], pa.int64()), pa.array([rows], pa.binary())],
                                             ["block", "rows"])


def _unpacked(rows: pa.ChunkedArray | pa.Array) -> Iterator[pa.RecordBatch]:
    for packed in rows:
        for batch in pa.ipc.open_stream(packed.as_buffer()):
            yield from slices(batch, "text")


def _sorted_set(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(parts))
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys that each block needs from the model."""
    asked: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for i, block in enumerate(batch.column("block").to_pylist()):
            found = asked.setdefault(block, [])
            for part in _unpacked(batch.column("rows").slice(i, 1)):
                _, codes, starts, ends = _windows(part.column("text"))
                places = _inside(starts, ends)
                places = places[_distinct(_keys(codes, places, ORDER))[0]]
                for k in range(ORDER, -1, -1):  # shorter n-grams at the end and, as contexts, before it
                    keys = _keys(codes, places + ORDER - k, k)
                    if k < ORDER:
                        keys = np.append(keys, _keys(codes, places + ORDER - k - 1, k))
                    found.append(_sorted_set([keys]))
            if sum(map(len, found)) > 1 << 22:
                found[:] = [_sorted_set(found)]
    for block, found in asked.items():
        keys = _sorted_set(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys)], ["block", "key"])


class NgramModel:
    """The part of a model that one block needs."""

    def __init__(self, found: pa.Table):
        keys, p, weight = ((found[c].to_numpy() if found.num_rows else np.zeros(0, t))
                           for c, t in (("key", np.int64), ("p", np.float64), ("weight", np.float64)))
        keys = keys.view(np.uint64) * MIX
        order = np.argsort(keys)
        # The last row ends each search.
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.p = np.append(np.nan_to_num(p[order].astype(np.float64), nan=0.0), 0.0)
        self.weight = np.append(np.nan_to_num(weight[order].astype(np.float64), nan=1.0), 1.0)
        # Keys are spread evenly, so their first bits tell nearly where they are.
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def _look_up(self, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
        keys = keys.view(np.uint64) * MIX
        place = self.starts[keys >> self.shift]
        behind = np.flatnonzero(self.keys[place] < keys)
        while len(behind):
            place[behind] += 1
            behind = behind[self.keys[place[behind]] < keys[behind]]
        return np.where(self.keys[place] == keys, values[place], missing)

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The negative log probability of each whole text, and its n-grams."""
        _, codes, starts, ends = _windows(texts)
        places = _inside(starts, ends)
        first, order, new = _distinct(_keys(codes, places, ORDER))
        places, p = places[first], np.full(len(first), UNSEEN)
        for k in range(1, ORDER + 1):
            start = places + ORDER - k
            p = (self._look_up(self.p, _keys(codes, start, k), 0.0)
                 + self._look_up(self.weight, _keys(codes, start, k - 1), 1.0) * p)
        logs = np.empty(len(order))
        logs[order] = np.log(p)[np.cumsum(new) - 1]
        sums, count = np.append(0, np.cumsum(logs)), ends - starts
        after = np.cumsum(count)
        return sums[after - count] - sums[after], count


def score(docs: DataFrame, model: DataFrame, give: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
          schema: str) -> DataFrame:
    """What ``give`` makes of parts of ``docs``, their surprises and their numbers of n-grams."""
    serve_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Both uses of the blocks read all of their columns, so they share one shuffle.
    blocks = map_batches(docs, partial(_packed, size // BLOCK_BYTES + 1), "block long, rows binary").repartition("block")
    found = map_batches(blocks, _asked, "block long, key long").join(model, "key")

    def judge(own: pa.Table, needed: pa.Table) -> pa.Table:
        ngrams = NgramModel(needed)
        return pa.Table.from_batches([give(part, *ngrams.surprise(part.column("text")))
                                      for part in _unpacked(own["rows"])])

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(judge, schema)


@dataclass(frozen=True)
class Limits:
    """What trusted text of a language looks like: its mean surprise at an
    n-gram, and the lowest and highest perplexity that pass."""

    mean: float
    low: float
    high: float


def _judge(limits: dict[str | None, Limits], langs: pa.Array, surprise: np.ndarray, count: np.ndarray,
           blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Perplexities, and whether they pass. Texts without words don't.
    A language without trusted text has the widest of all limits."""
    known = limits.values() or [Limits(0.0, 0.0, np.inf)]
    other = Limits(float(np.mean([x.mean for x in known])), min(x.low for x in known), max(x.high for x in known))
    own = [limits.get(x, other) for x in langs.to_pylist()]
    mean, low, high = np.array([(x.mean, x.low, x.high) for x in own]).reshape(-1, 3).T
    found = np.exp((surprise + PRIOR * mean) / (count + PRIOR))
    return np.where(blank, np.nan, found), ~blank & (found >= low) & (found <= high)


def _blank(texts: pa.Array) -> np.ndarray:
    return np.array([not (t and t.strip()) for t in texts.to_pylist()], bool)


@dataclass(frozen=True)
class QualityModel:
    """A trained model, the limits of each language, and the scores of the documents
    that it was trained with. ``number`` is the column that numbers these, if any does."""

    ngrams: DataFrame
    limits: dict[str | None, Limits]
    docs: DataFrame
    scores: DataFrame
    number: str | None = None


SCORES = "doc_id long, lang string, number long, surprise double, n long, blank boolean"


def _scores(docs: DataFrame, ngrams: DataFrame, number: str | None = None) -> DataFrame:
    def give(part: pa.RecordBatch, surprise: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("lang"), part.column("number"), pa.array(surprise), pa.array(count),
             pa.array(_blank(part.column("text")))], ["doc_id", "lang", "number", "surprise", "n", "blank"])

    row = (F.col(number) if number else F.lit(None)).cast("long").alias("number")
    return score(docs.select("doc_id", "lang", row, "text"), ngrams, give, SCORES)


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some documents. Neighbouring ids share a row, so that their table is
    small enough to be broadcast up to large sizes, and texts stay in place."""
    group, place = F.shiftright("doc_id", 8), F.col("doc_id").bitwiseAND(255).cast("short")
    groups = stored(ids.groupBy(group.alias("group")).agg(F.collect_set(place).alias("places")), "trusted-documents")
    return (docs.select("text", group.alias("group"), place.alias("place")).join(groups, "group")
            .filter(F.array_contains("places", F.col("place"))).select("text"))


def train(docs: DataFrame, trusted: DataFrame, lowest: float, highest: float, slack: float,
          number: str | None = None) -> QualityModel:
    """Train on the documents whose doc_id is in ``trusted``.

    The quantiles ``lowest`` and ``highest`` of their perplexities, widened by
    the factor ``slack``, limit what passes in each language. ``number`` can name
    a column that numbers the rows from 0, see ``with_row_numbers``.
    """
    trusted = trusted.select("doc_id").distinct()
    ngrams = count_model(_texts_of(docs, trusted.filter(~held_out_of_learning())))
    # Scores are small, so all documents get one and the join needs no texts.
    every = stored(_scores(docs, ngrams, number), "quality-scores")
    scores = every.join(trusted, "doc_id", "left_semi")
    means = scores.groupBy(F.col("lang").alias("of")).agg((F.sum("surprise") / F.greatest(F.sum("n"), F.lit(1))).alias("mean"))
    perplexity = F.exp((F.col("surprise") + PRIOR * F.col("mean")) / (F.col("n") + PRIOR))
    limits = (scores.join(means, F.col("lang").eqNullSafe(F.col("of")))
              .groupBy("lang", "mean", held_out_of_learning().alias("held_out"))
              .agg(F.percentile_approx(perplexity, [lowest, highest], 100_000).alias("q"))
              .groupBy("lang", "mean").agg(F.min(F.col("q")[0]).alias("low"), F.max(F.col("q")[1]).alias("high")).collect())
    return QualityModel(ngrams, {r["lang"]: Limits(r["mean"], r["low"] / slack, r["high"] * slack) for r in limits},
                        docs, every, number)


def _verdicts(limits: dict[str | None, Limits], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        surprise, count, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("surprise", "n", "blank"))
        found, kept = _judge(limits, batch.column("lang"), surprise, count, blank)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), batch.column("number"), pa.array(found, from_pandas=True),
             pa.array(kept)], ["doc_id", "lang", "number", "perplexity", "kept"])


def _judged(scores: DataFrame, model: QualityModel) -> DataFrame:
    return map_batches(scores, partial(_verdicts, model.limits),
                       "doc_id long, lang string, number long, perplexity double, kept boolean")


def judge_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Perplexity and verdict of every document. The perplexity is null, and
    the verdict false, where a text is null, empty or blank."""
    # The documents that the model was trained with have their scores already.
    scores = model.scores if docs is model.docs else _scores(docs, model.ngrams)
    return _judged(scores, model).drop("number")


def keep_passing(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, columns unchanged. Those that the model was trained with
    aren't scored again if their rows are numbered, and their texts stay in place."""
    if docs is model.docs and model.number:
        kept = _judged(model.scores, model).filter("kept")
        return only_rows(docs, kept.select(F.col("number").alias(model.number)), model.number)
    limits = model.limits

    def give(part: pa.RecordBatch, surprise: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return part.filter(pa.array(_judge(limits, part.column("lang"), surprise, count, _blank(part.column("text")))[1]))

    return score(docs, model.ngrams, give, docs.schema)


def train_on_labels(docs: DataFrame, labels: DataFrame, lowest: float = 0.0005, highest: float = 0.9995,
                    slack: float = 1.02, number: str | None = None) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, quality) trusts with
    quality 1. Repeated labels count once."""
    return train(docs, labels.filter("quality = 1"), lowest, highest, slack, number)
