"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds its
letters: each letter's vector is rotated by the letter's place in the n-gram,
and the rotated vectors are multiplied. A text's vector bundles (sums) those of
all its n-grams, and a language's prototype bundles its training texts. A text
has the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import slices
from ledgerloom.llm.workers import WorkerValue, map_batches

UNKNOWN = "und"
LETTERS, GRAM, DIMENSIONS, SEED = 64, 3, 1024, 20_240_229

# A text is foreign if it is much stranger than nearly all texts of a language:
# stranger than this quantile times some slack. The quantile of n texts is itself
# uncertain, so the slack grows by DOUBT / n.
HIGHEST, SLACK, DOUBT = 0.999, 1.5, 50

# Texts of one language differ in topic and style, however long they are: about
# as much as random samples of this many n-grams do.
VARIETY = 200


def letter_table() -> np.ndarray:
    """Symbol of every code point: 0 for anything but a letter, 1 to 26 for a
    to z in either case, and one of the other symbols for all other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            lower = ord(char.lower()[0])
            table[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (LETTERS - 27)
    return table


class Profiles:
    """Vectors of n-grams and texts, and the prototypes if there are any."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.table = letter_table()
        letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self.rotated = [np.roll(letters, GRAM - 1 - i, axis=1) for i in range(GRAM)]
        self.known = np.full(LETTERS**GRAM, -1, np.int32)  # the row of each n-gram that has occurred
        self.grams = np.zeros((4096, DIMENSIONS), np.int8)
        self.count = 0
        self.languages = sorted(prototypes)
        if prototypes:
            matrix = np.array([prototypes[x] for x in self.languages], np.float64)
            self.prototypes = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)).T

    def codes(self, text: str) -> np.ndarray:
        """The n-grams of a text between spaces; none if it has no letter."""
        symbols = self.table[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        if not symbols.any():
            return np.zeros(0, np.int32)
        symbols = symbols[(symbols > 0) | np.append(True, symbols[:-1] > 0)].astype(np.int32)
        if symbols[-1]:
            symbols = np.append(symbols, 0)
        return sum(symbols[i:len(symbols) - GRAM + 1 + i] * LETTERS**(GRAM - 1 - i) for i in range(GRAM))

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        """The vectors of n-grams, one in each row."""
        new = np.unique(codes[self.known[codes] < 0])
        if len(new):
            self.known[new] = np.arange(self.count, self.count + len(new))
            self.count += len(new)
            while self.count > len(self.grams):
                self.grams = np.concatenate([self.grams, np.zeros_like(self.grams)])
            places = [new // LETTERS**(GRAM - 1 - i) % LETTERS for i in range(GRAM)]
            self.grams[self.known[new]] = np.prod(
                [r[p] for r, p in zip(self.rotated, places, strict=True)], axis=0, dtype=np.int8)
        return self.grams[self.known[codes]]

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """The language of a text, the cosine with its prototype, and how strange
        the text is to the prototype.

        For m n-grams drawn at random from a language, 1 / cosine**2 - 1 is near
        a constant over m. Dividing the distance 1 / cosine - 1 by the root of 1 / m,
        and of what texts vary anyway, makes short and long texts comparable.
        """
        codes = self.codes(text or "")
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0, np.inf
        variance = 1 / len(codes) + 1 / VARIETY
        codes, counts = np.unique(codes, return_counts=True)
        vector = counts.astype(np.float32) @ self.vectors(codes).astype(np.float32)
        cosines = vector @ self.prototypes / max(np.linalg.norm(vector), 1e-9)
        best = int(np.argmax(cosines))
        cosine = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], cosine, (1 / max(cosine, 1e-9) - 1) / variance**0.5


def _bundles(shared: WorkerValue, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiles, counts = shared.get(), {}
    for batch in (part for batch in batches for part in slices(batch, "text")):
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            codes, n = np.unique(profiles.codes(text), return_counts=True)
            if lang not in counts:
                counts[lang] = np.zeros(LETTERS**GRAM, np.int64)
            counts[lang][codes] += n
    for lang, total in counts.items():
        codes = np.flatnonzero(total)
        vector = np.zeros(DIMENSIONS, np.int64)
        for part in np.array_split(codes, len(codes) // 4096 + 1):
            vector += total[part] @ profiles.vectors(part).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS)), pa.array(vector)],
            ["lang", "place", "value"])


def learn_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language from columns ``text`` and ``lang``.

    Every text counts; rows without text or language are left out. Each task
    sums its own texts first, so what reaches the driver is one vector for each
    language.
    """
    profiles = WorkerValue(texts.sparkSession, {}, Profiles)
    known = texts.select("text", "lang").filter("text is not null and lang is not null")
    sums = (map_batches(known, partial(_bundles, profiles), "lang string, place long, value long")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")))
    return {r["lang"]: np.array([x["value"] for x in r["vector"]], np.float64) for r in sums.collect()}


def _predict(shared: WorkerValue, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in slices(batch, "text")):
        found = [shared.get().predict(t) for t in batch.column("text").to_pylist()]
        kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in kept), pa.array([x for x, _, _ in found], pa.string()),
             pa.array([x for _, x, _ in found], pa.float64())],
            [*(batch.schema.names[i] for i in kept), "lang_pred", "score"])


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], held_out: Column) -> DataFrame:
    """The language of every whole text, from nothing but the text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter; ``held_out`` is passed through.
    """
    profiles = WorkerValue(docs.sparkSession, prototypes, Profiles)
    return map_batches(
        docs.select("doc_id", held_out.alias("held_out"), "text"), partial(_predict, profiles),
        "doc_id long, held_out boolean, lang_pred string, score double")


def _strangeness(shared: WorkerValue, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in slices(batch, "text")):
        found = [(lang, *shared.get().predict(text)) for text, lang in
                 zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True)]
        own = [(lang, strange) for lang, name, _, strange in found if lang == name]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in own], pa.string()),
                                          pa.array([x for _, x in own], pa.float64())], ["lang", "strange"])


def learn_recognition(docs: DataFrame) -> tuple[dict[str, np.ndarray], dict[str, float]]:
    """Prototypes from all documents, and how strange a text may be to each.

    The limit of a language is a high quantile over its held-out documents, judged
    by prototypes of the others, or that over the documents of all languages if it
    is higher. So a language with few documents isn't held to those few.
    """
    held_out = held_out_of_learning()
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    learned, rest = learn_profiles(known.filter(~held_out)), learn_profiles(known.filter(held_out))
    profiles = WorkerValue(docs.sparkSession, learned, Profiles)
    rows = (map_batches(known.filter(held_out).select("text", "lang"), partial(_strangeness, profiles),
                        "lang string, strange double")
            .rollup("lang").agg(F.percentile_approx("strange", HIGHEST, 100_000).alias("most"),
                                F.count("*").alias("n")).collect())
    slack = SLACK + DOUBT / max([1, *(r["n"] for r in rows)])
    most = {r["lang"]: r["most"] * slack for r in rows if r["most"] is not None}
    prototypes = {x: learned.get(x, 0) + rest.get(x, 0) for x in {*learned, *rest}}
    overall = most.get(None, np.inf)  # the row of all languages
    return prototypes, {x: max(most.get(x, overall), overall) for x in prototypes}


def _recognized(shared: WorkerValue, limits: dict[str, float],
                batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = [shared.get().predict(t) for t in part.column("text").to_pylist()]
            yield part.filter(pa.array([x != UNKNOWN and strange <= limits[x] for x, _, strange in found],
                                       pa.bool_()))


def keep_recognized(docs: DataFrame, prototypes: dict[str, np.ndarray], limits: dict[str, float]) -> DataFrame:
    """The documents, columns unchanged, whose text resembles some language's
    prototype about as much as texts of that language do. Texts that are null,
    empty or without letters go."""
    profiles = WorkerValue(docs.sparkSession, prototypes, Profiles)
    return map_batches(docs, partial(_recognized, profiles, limits), docs.schema)


def held_out_of_learning() -> Column:
    """Whether a document is held out, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents, predict for all."""
    held_out = held_out_of_learning()
    prototypes = learn_profiles(docs.filter(~held_out))
    return predict_languages(docs, prototypes, held_out)
