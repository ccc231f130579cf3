"""Stretches of text that repeat themselves, such as "buy now buy now buy now".

A run is a stretch of words with a period of q words: words that lie q apart are
equal. It is at least two periods and ``SHORTEST`` words long, q is its smallest
period, and no neighbouring word extends it.

The search uses a dictionary of basic factors, which names the stretches of 1, 2,
4, 8, ... words so that equal ones have equal names. A run with a period from
2b - 1 to 4b - 2 holds a stretch of b words that starts at a multiple of b and
occurs again one period later. So the later occurrences of such stretches propose
all periods. Those at a constant distance of b or less form an arithmetic
progression, whose further members are multiples of a shorter period and
propose nothing. Comparing names, longest first, extends each proposal to a whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.words import numbered_words

SHORTEST = 12


def _named(codes: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """A name for each of ``count`` places: equal for equal codes. Places
    whose code occurs once have a negative name of their own."""
    names = -1 - np.arange(count, dtype=np.int32)
    _, same, often = np.unique(codes, return_inverse=True, return_counts=True)
    repeated = often > 1
    number = (np.cumsum(repeated) - 1).astype(np.int32)
    kept = repeated[same]
    names[places[kept]] = number[same[kept]]
    return names


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words from each place, as far as
    any stretch occurs twice."""
    levels = [_named(words, np.arange(len(words)), len(words))]
    while (levels[-1] >= 0).any():
        names, step = levels[-1], 1 << (len(levels) - 1)
        places = np.flatnonzero(names[:-step] >= 0)
        places = places[names[places + step] >= 0]
        codes = names[places].astype(np.int64) * (names.max() + 1) + names[places + step]
        levels.append(_named(codes, places, len(words)))
    return levels[:-1]


def _proposals(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods (2 size - 1 to 4 size - 2) at which a stretch of
    ``size`` words occurs again."""
    places = np.flatnonzero(names >= 0)
    places = places[np.argsort(names[places], kind="stable")]
    span = len(names) + 4 * size
    keys = names[places].astype(np.int64) * span + places
    gaps = np.diff(keys, append=np.iinfo(np.int64).max)
    # The last member of the progression that goes on from each occurrence.
    breaks = np.flatnonzero(np.diff(gaps, append=-1))
    last = breaks[np.searchsorted(breaks, np.arange(len(places)))] + 1
    own = np.flatnonzero(places % size == 0)
    low = np.searchsorted(keys, keys[own] + 2 * size - 1)
    high = np.searchsorted(keys, keys[own] + 4 * size - 2, side="right")
    multiples = (gaps[own] <= size) & (low > own + 1)
    low = np.where(multiples, np.maximum(low, last[own] + 1), low)
    count = np.maximum(high - low, 0)
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(places[own], count)
    return start, places[np.repeat(low, count) + turn] - start


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in a sequence of numbers, by
    start, then period."""
    levels = basic_factors(words)
    proposed = [_proposals(names, 1 << level) for level, names in enumerate(levels)]
    start, period = (np.concatenate(x) for x in zip(*proposed, strict=True)) if proposed else np.zeros((2, 0), np.int64)
    end = start + period
    begin, stop = start.copy(), end.copy()
    for level in reversed(range(len(levels))):
        names, size = levels[level], 1 << level
        inside = stop + size <= len(words)
        stop += size * (inside & (names[np.where(inside, stop - period, 0)] == names[np.where(inside, stop, -1)]))
        inside = begin >= size
        before = np.where(inside, begin - size, 0)
        begin -= size * (inside & (names[before] == names[before + period]))
    long = stop - begin >= np.maximum(SHORTEST, 2 * period)
    begin, stop, period = begin[long], stop[long], period[long]
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])  # the smallest period of each stretch
    order = np.flatnonzero(new)[np.lexsort((period[new], begin[new]))]
    return begin[order], stop[order], period[order]


def _runs_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, numbers, first, _ = numbered_words(batch.column("text"))
    begin, stop, period = find_runs(numbers)  # words of different texts differ, so no run leaves its text
    text = np.searchsorted(first, begin, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (begin - first[text], stop - begin, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), runs)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, begin + period, 1)
    np.add.at(repeats, stop, -1)
    kept = np.cumsum(repeats)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[first]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), runs, pc.binary_join(left, " ")],
        ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and the text with only the first period of each.

    Returns one row per row of ``docs`` (doc_id, text; other columns are left
    out): ``n_words``, ``runs`` with the start (a word's number, from 0), length
    and period of each, by start, then period, and ``collapsed``, the remaining
    words joined by one space. A null or blank text has no runs and collapses to "".
    """
    return map_texts(docs.select("doc_id", "text"), _runs_of,
                     "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                     "collapsed string")


def summarize_runs(runs: DataFrame) -> DataFrame:
    """For each row of ``collapse_runs``, the number of runs, the longest one (of
    equal ones, the first; its exponent in thousandths), and digests."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
