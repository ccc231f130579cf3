"""Phrases whose words stand together more often than chance would have it.

A phrase can only be frequent if the phrases within it are. So the search goes from
words to pairs and on to longer phrases. The frequent phrases of one length are sent to
all tasks as double-array tries, which follow all places of the texts at once. Where
one begins at a word and another at the next word, they make up a phrase that is one
word longer. Tasks count these, and Spark adds the counts up.

Languages are counted apart: equal words of two languages are two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.double_array import DoubleArray
from ledgerloom.llm.storage import numbered, stored
from ledgerloom.llm.texts import slices, utf8
from ledgerloom.llm.words import split_words
from ledgerloom.llm.workers import WorkerValue, map_batches

BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
OUTSIDE = BREAKS | np.isin(np.arange(256), [ord(" "), ord("\t")])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 2 << 20  # text whose counts are gathered before they leave a task
PART = 1 << 18  # words or phrases that are sent to the tasks at a time


def _read_words(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """The language and spelling of the different words of some texts, which of them each
    word of the texts is, and the piece of text that it is in."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    words, starts = split_words(data, offsets, OUTSIDE)
    text = np.searchsorted(offsets, starts, side="right") - 1
    words, langs = words.dictionary_encode(), batch.column("lang").dictionary_encode()
    size = max(len(words.dictionary), 1)
    found, place = np.unique(langs.indices.to_numpy()[text].astype(np.int64) * size + words.indices.to_numpy(),
                             return_inverse=True)
    return (langs.dictionary.take(pa.array(found // size)), words.dictionary.take(pa.array(found % size)), place,
            np.cumsum(BREAKS[data], dtype=np.int64)[starts] + text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            langs, words, place, _ = _read_words(part)
            yield pa.RecordBatch.from_arrays([langs, words, pa.array(np.bincount(place, minlength=len(words)))],
                                             ["lang", "phrase", "n"])


def _keys(langs: pa.Array, words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(langs, words, "\n")  # no word holds a line break


def _spell(parts: list[WorkerValue], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as the numbers of their frequent words, with -1 where a piece of
    text ends or other words are. Words without a frequent neighbour are left out."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            langs, words, place, piece = _read_words(part)
            keys, numbers = _keys(langs, words), np.full(len(words), -1, np.int32)
            for dictionary in parts:
                first, known = dictionary.get()
                found = pc.index_in(keys, known)
                hit = found.is_valid().to_numpy(zero_copy_only=False)
                numbers[hit] = first + found.drop_null().to_numpy()
            moved = np.arange(len(place)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
            text = np.full(len(place) + len(np.unique(piece)) + 1, -1, np.int32)
            text[moved] = numbers[place]
            pair = (text[:-1] >= 0) & (text[1:] >= 0)
            kept = np.append(pair, False) | np.append(False, pair)
            text = np.where(kept, text, -1)[kept | np.append(False, kept[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array([text.tobytes()], pa.binary())], ["words"])


def _count_longer(parts: list[WorkerValue] | None,
                  batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count neighbouring phrases of one length: those in tries, or else words."""
    for batch in batches:
        for row in batch.column("words"):
            text = np.frombuffer(row.as_buffer(), np.int32).astype(np.int64)
            phrases = text if parts is None else np.full(len(text), -1)
            for trie in parts or []:
                phrases = np.maximum(phrases, trie.get().find(text))
            both = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
            found, place = np.unique(phrases[both] << 32 | phrases[both + 1], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(place, minlength=len(found)))],
                                             ["code", "n"])


def _in_parts(table: DataFrame, count: int, build) -> list[WorkerValue]:
    """Send the first ``count`` numbers of a table to the tasks, ``PART`` at a time."""
    return [build(table.filter(F.col("number").between(start, start + PART - 1)).toArrow())
            for start in range(0, count, PART)]


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """The number of all words of each language, and for each length from 1 the phrases
    that occur at least ``least`` times: ``number`` and ``n``, the numbers of their
    ``head`` and ``tail`` (all words but the last, and but the first), and the counts of all
    shorter phrases with which they begin and end (``heads``, ``tails``)."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(map_batches(docs, _count_words, "lang string, phrase string, n long")
                     .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words, count = numbered(counted.filter(F.col("n") >= least), "frequent-words", "number")
    empty = F.array().cast("array<long>")
    words = words.select("*", F.array("number").alias("words"), F.col("phrase").alias("last"), empty.alias("heads"),
                         empty.alias("tails"), F.lit(None).cast("long").alias("head"),
                         F.lit(None).cast("long").alias("tail"))

    def dictionary(part: pa.Table) -> WorkerValue:
        part = part.sort_by("number").combine_chunks()
        return WorkerValue(spark, (part.column("number")[0].as_py(), part.select(["lang", "phrase"])),
                           lambda x: (x[0], _keys(x[1].column("lang"), x[1].column("phrase")).combine_chunks()))

    def trie(part: pa.Table) -> WorkerValue:
        rows = part.column("words").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        return WorkerValue(spark, DoubleArray(rows, part.column("number").to_numpy()), lambda x: x)

    texts = stored(map_batches(docs, partial(_spell, _in_parts(words.select("number", "lang", "phrase"), count,
                                                               dictionary)), "words binary"), "spelled-texts")
    levels = [words]
    while len(levels) < longest:
        last = levels[-1]
        tries = _in_parts(last.select("number", "words"), count, trie) if len(levels) > 1 else None
        longer = (map_batches(texts, partial(_count_longer, tries), "code long, n long").groupBy("code")
                  .agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
                  .selectExpr("shiftright(code, 32) head", "code & 4294967295 tail", "n"))
        head = last.selectExpr("number head", "lang", "phrase", "words", "heads", "n head_n")
        tail = last.selectExpr("number tail", "words tail_words", "last", "tails", "n tail_n")
        level, count = numbered(longer.join(head, "head").join(tail, "tail").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n", "last", "head", "tail",
            F.concat("words", F.slice("tail_words", -1, 1)).alias("words"),
            F.concat("heads", F.array("head_n")).alias("heads"), F.concat("tails", F.array("tail_n")).alias("tails")),
            "frequent-phrases", "number")
        levels.append(level)
    return totals, levels


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by their score.

    Texts (``text``, ``lang``; other columns are left out) are cut at punctuation and line
    breaks, and A-Z count as a-z. A phrase has 2 to ``longest`` words and occurs
    at least ``least`` times. Cut in two, its score is 1000 * a * n / (l * r): how often it
    occurs (``a``) compared with its parts (``l``, ``r``) among ``n`` words. The cut with the
    lowest score counts. Phrases that only occur within one longer phrase are left
    out. A null language counts as "und"; a null text has no words.
    """
    totals, levels = frequent_phrases(docs, least, longest)
    kept = []
    for level, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        if longer is not None:
            always = [longer.filter(F.col("n") == F.element_at(counts, -1)).select(F.col(part).alias("number"))
                      for part, counts in (("head", "heads"), ("tail", "tails"))]
            level = level.join(always[0].unionAll(always[1]), "number", "left_anti")
        kept.append(level.select("lang", "phrase", "n", "heads", "tails"))
    found = kept[0]
    for level in kept[1:]:
        found = found.unionAll(level)
    # Products can have more than 64 bits.
    cuts = F.expr("""transform(heads, (l, i) -> struct(
        (1000BD * cast(n as decimal(15, 0)) * cast(total as decimal(15, 0)))
            div (cast(l as decimal(15, 0)) * cast(tails[size(tails) - 1 - i] as decimal(15, 0))) as score,
        i as i, l as l, tails[size(tails) - 1 - i] as r))""")
    scored = found.join(totals, "lang").select("lang", "phrase", "n", "total", F.array_min(cuts).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .selectExpr("lang", "cast(rank as long) rank", "phrase", "n a", "cut.l l", "cut.r r", "total n",
                        "cut.score score"))
