"""Token counts of documents by the whole-token shortcut.

Most pre-tokens of ordinary text are themselves entries of the vocabulary. Not
every entry encodes alone as one token, though: the merges may never build it.
The driver proves once, by encoding each entry, for which ones that holds.
Pre-tokens among those count as one, and only the rest is merged.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.byte_bpe import LAST_SETTLED, JsonBpe
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.workers import WorkerValue

COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

# A space before anything but white space starts a pre-token. Where a text has
# other white space at spaces, splitting at every space would be wrong.
WIDE = re.compile(r" (?:\s|$)")
START = re.compile(r" (?=\S)")
REMEMBERED = 400_000


def whole_tokens(tokenizer: JsonBpe) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    texts = []
    for token, i in tokenizer.vocabulary.items():
        try:
            texts.append((token.decode(), i))
        except UnicodeDecodeError:  # part of a character: never a pre-token
            continue
    encoded = tokenizer.library.encode_batch([t for t, _ in texts], add_special_tokens=False)
    return frozenset(t for (t, i), e in zip(texts, encoded, strict=True) if e.ids == [i])


class TokenCounter:
    """Counts tokens; remembers the counts of words that it had to merge."""

    def __init__(self, tokenizer: JsonBpe, whole: frozenset[str]):
        self.tokenizer = tokenizer
        self.known = _Merged(tokenizer, {t[1:]: 1 for t in whole if t.startswith(" ") and len(t) > 1})
        self.whole = whole

    def count(self, text: str) -> int:
        if not text:
            return 0
        if any(s in text for s in self.tokenizer.special):
            return len(self.tokenizer.ids(text))
        first, *rest = text.split(" ") if WIDE.search(text) is None else START.split(text)
        start = 1 if first in self.whole else len(self.tokenizer.ids(first))
        return start + sum(map(self.known.__getitem__, rest))


class _Merged(dict):
    """Token counts by word, without the space before it."""

    def __init__(self, tokenizer: JsonBpe, whole: dict[str, int]):
        super().__init__(whole)
        self.tokenizer = tokenizer
        self.most = len(whole) + REMEMBERED

    def __missing__(self, word: str) -> int:
        count = len(self.tokenizer.fast.encode_ordinary(" " + word) if word and max(word) <= LAST_SETTLED
                    else self.tokenizer.ids(" " + word))
        if len(self) < self.most and len(word) < 20:
            self[word] = count
        return count


def _counter(data: tuple[str, frozenset[str]]) -> TokenCounter:
    return TokenCounter(JsonBpe(data[0]), data[1])


def _count(shared: WorkerValue, limit: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    counter = shared.get()
    texts = [t or "" for t in batch.column(1).to_pylist()]
    counts = [counter.count(t) for t in texts]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
         pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
        ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether the tokens are
    more than ``limit``. A null or empty text has none of either."""
    with open(tokenizer_json, encoding="utf-8") as file:
        content = file.read()
    counter = WorkerValue(docs.sparkSession, (content, whole_tokens(JsonBpe(content))), _counter)
    return map_texts(docs.select("doc_id", "text"), partial(_count, counter, limit), COUNTS)
