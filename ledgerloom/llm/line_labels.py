"""Text quality by labelling lines as content or boilerplate.

A linear-chain conditional random field labels the lines of a text: the features of
a line speak for or against content, and neighbouring lines tend to have equal
labels. The Viterbi algorithm finds the most likely labels of a whole text, which is
kept if enough of its words are content.

The field is fitted on labelled documents. All lines of good ones are content. Bad ones
may hold some good lines, so lines are first judged one by one, and those of bad
documents that look like content count as such when the whole field is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts, utf8
from ledgerloom.llm.words import SPACE, numbered_words

SYMBOLS, LINE_BREAK = "#*$%&|<>", 10
SIGNS = [np.isin(np.arange(256), [ord(c) for c in signs])
         for signs in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SYMBOLS, "!?", ".,;:")]


def _between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring ``bounds``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def _repeated(numbers: np.ndarray) -> np.ndarray:
    """Whether each word is in a window of three words that its text has twice.
    Words of different texts have different numbers."""
    count = max(len(numbers) - 2, 0)
    words = windows = np.unique(numbers, return_inverse=True)[1]
    for step in (1, 2):  # one more word each time
        longer = windows[:len(words) - step] * len(words) + words[step:]
        windows = np.unique(longer, return_inverse=True)[1]
    twice = (np.bincount(windows) > 1)[windows]
    found = np.zeros(len(numbers), bool)
    for i in range(3):
        found[i:count + i] |= twice
    return found


@dataclass(frozen=True)
class Lines:
    """The lines of some texts, without blank ones: the first line of each text
    (with the end of the last), the number of each in its text, its words and its
    features; and basic counts of each text."""

    first: np.ndarray
    number: np.ndarray
    words: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def read_lines(texts: pa.Array) -> Lines:
    """Split texts into lines and measure them."""
    data, offsets = utf8(texts)
    _, numbers, first_word, starts = numbered_words(texts)
    broken = data == LINE_BREAK
    bounds = np.unique(np.concatenate([offsets, np.flatnonzero(broken) + 1]))
    breaks = np.append(0, np.cumsum(broken))
    lines = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer((bounds - breaks[bounds]).astype(np.int32)),
                                        pa.py_buffer(data[~broken]))
    text = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    word_bounds = np.searchsorted(starts, bounds)
    words = np.diff(word_bounds)
    real = words > 0

    found = lines.dictionary_encode()
    same = text * len(found.dictionary) + found.indices.to_numpy()
    again = real.copy()
    again[np.flatnonzero(real)[np.unique(same[real], return_index=True)[1]]] = False
    repeated = _repeated(numbers)
    neighbour = np.append(False, numbers[1:] == numbers[:-1])[:len(numbers)]
    characters = ~SPACE[data] & (data & 0xC0 != 0x80)
    letters = _between(characters, bounds)
    capitals, digits, symbols, calls, stops = (_between(signs[data], bounds) for signs in SIGNS)
    with np.errstate(invalid="ignore", divide="ignore"):
        features = np.stack([
            np.log(words), letters / words / 8, capitals / letters, digits / letters,
            np.minimum(4 * symbols / words, 1), np.minimum(4 * calls / words, 1), np.minimum(stops / words, 1),
            _between(repeated, word_bounds) / words,
            _between(neighbour, word_bounds) / words, again, np.ones(len(words))], axis=1)[real]
    return Lines(
        np.searchsorted(text[real], np.arange(len(offsets))), (breaks[bounds[:-1]] - breaks[offsets[text]])[real],
        words[real], features.astype(np.float32),
        {"n_words": np.diff(first_word), "word_chars": _between(characters, offsets),
         "n_symbols": _between(SIGNS[2][data], offsets), "n_dup_lines": np.bincount(text[again], minlength=len(texts)),
         "n_repeat_words": _between(repeated, first_word)})


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """The first lines of all texts, then all second lines, and so on. Texts are
    in the same order in each step, the longest first."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    left = np.searchsorted(-size[order], -np.arange(size.max(initial=0)))
    return [first[order[:n]] + t for t, n in enumerate(left)]


@dataclass(frozen=True)
class LineField:
    """Weights of the features for content, and scores of each pair of neighbouring
    labels (0: boilerplate, 1: content)."""

    weights: np.ndarray
    pairs: np.ndarray

    def label(self, lines: Lines) -> np.ndarray:
        """The most likely labels. Equally likely lines are content."""
        best = np.stack([np.zeros(len(lines.words)), lines.features @ self.weights], axis=1)
        came = np.zeros(best.shape, bool)
        steps = _steps(lines.first)
        for at in steps[1:]:
            ways = best[at - 1][:, :, None] + self.pairs
            came[at] = ways[:, 1] >= ways[:, 0]
            best[at] += ways.max(axis=1)
        labels = best[:, 1] >= best[:, 0]  # right for last lines, which decide the ones before
        for at in reversed(steps[1:]):
            labels[at - 1] = came[at, labels[at].astype(int)]
        return labels


def _expected(gain: np.ndarray, pairs: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The probability of content for each line, and the expected number of each
    pair of neighbouring labels, by the forward-backward algorithm."""
    ahead = np.zeros((len(gain), 2))
    behind = np.zeros((len(gain), 2))
    own = np.stack([np.zeros(len(gain)), gain], axis=1)
    for t, at in enumerate(steps):
        ahead[at] = own[at]
        if t:
            ways = ahead[at - 1][:, :, None] + pairs
            ahead[at] += np.logaddexp(ways[:, 0], ways[:, 1])
    counts = np.zeros((2, 2))
    for at in reversed(steps[1:]):
        ways = pairs + (own[at] + behind[at])[:, None]
        behind[at - 1] = np.logaddexp(ways[:, :, 0], ways[:, :, 1])
        both = ahead[at - 1][:, :, None] + ways
        both -= np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None]
        counts += np.exp(both).sum(axis=0)
    total = ahead + behind
    return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1])), counts


def _fit(features: np.ndarray, first: np.ndarray, content: np.ndarray, linked: bool, rounds: int = 150) -> LineField:
    """Maximize the likelihood of the labels, by steps that adapt to each weight."""
    size = max(len(features), 1)
    steps = _steps(first) if linked else [np.arange(len(features))]
    pairs = np.zeros((2, 2))
    for at in steps[1:]:
        np.add.at(pairs, (content[at - 1].astype(int), content[at].astype(int)), 1)
    seen = np.append(features.T @ content, pairs.ravel())
    values, mean, spread = np.zeros((3, len(seen)))
    for turn in range(1, rounds + 1):
        chance, pairs = _expected(features @ values[:-4], values[-4:].reshape(2, 2), steps)
        slope = (seen - np.append(features.T @ chance, pairs.ravel())) / size - 1e-4 * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values += 0.3 * mean / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return LineField(values[:-4], values[-4:].reshape(2, 2))


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = read_lines(batch.column("text"))
    features = [lines.features[a:b].tobytes() for a, b in zip(lines.first[:-1], lines.first[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch.column("good"), pa.array(np.diff(lines.first), pa.int64()), pa.array(features, pa.binary())],
        ["good", "n_lines", "features"])


def fit_on_labels(docs: DataFrame, labels: DataFrame, documents: int = 1500, longest: int = 64) -> LineField:
    """Fit on documents that ``labels`` (doc_id, quality) calls good (1) or bad (0).

    The sample has at most ``documents`` of each kind and none with more than
    ``longest`` lines, so it is small at any size of the corpus. Documents with
    both labels are left out. Without labels, all lines count as content.
    """
    known = (labels.filter("quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("good"), F.max("quality").alias("most")).filter("good = most"))
    sample = [known.filter(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
              for good in (0, 1)]
    sample = F.broadcast(sample[0].unionAll(sample[1]).select(F.col("doc_id").alias("known"), F.col("good") == 1))
    texts = docs.select("doc_id", "text").join(sample.toDF("known", "good"), F.col("doc_id") == F.col("known"))
    found = (map_texts(texts.select("good", "text"), _measure, "good boolean, n_lines long, features binary")
             .filter(F.col("n_lines").between(1, longest)).toArrow())
    sizes = found.column("n_lines").to_numpy()
    good = np.repeat(found.column("good").to_numpy(), sizes).astype(bool)
    width = read_lines(pa.array([""])).features.shape[1]
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(-1, width)
    first = np.append(0, np.cumsum(sizes))
    single = _fit(features, first, good, linked=False)
    return _fit(features, first, good | (features @ single.weights > 0), linked=True)


@dataclass(frozen=True)
class LineRules:
    """When a text is kept: it has ``least_words``, at most ``most_repeated`` percent of
    its words in repeated windows, and ``least_content`` percent in content lines."""

    field: LineField
    least_words: int = 50
    most_repeated: int = 50
    least_content: int = 50

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = read_lines(batch.column("text"))
        content = self.field.label(lines)
        words = _between(np.where(content, lines.words, 0), lines.first)
        total = lines.counts["n_words"]
        failed = (total < self.least_words) | (100 * lines.counts["n_repeat_words"] > self.most_repeated * total)
        ends = _between(~content, lines.first)
        boilerplate = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends)), pa.int32()),
                                               pa.array(lines.number[~content], pa.int32()))
        kept = ~failed & (100 * words >= self.least_content * total)
        columns = lines.counts | {"content_words": words, "base_failed": failed, "kept": kept,
                                  "boilerplate": boilerplate}
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())],
                                          ["doc_id", *columns])


def judge_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Basic counts and a verdict for each row of ``docs`` (doc_id, text; other
    columns are left out), with the numbers of its ``boilerplate`` lines, from 0.
    A null or blank text has no words and is not kept."""
    return map_texts(docs.select("doc_id", "text"), rules.judge,
                     "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, content_words long, base_failed boolean, kept boolean, "
                     "boilerplate array<int>")
