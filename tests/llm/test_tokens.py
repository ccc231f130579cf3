"""Token codecs, counts and packing against the tokenizers' own libraries."""

import hashlib
import os
import random
import zlib
from array import array

import pytest
import tiktoken

from ledgerloom.llm import bpe_tree, packing, token_counts
from ledgerloom.llm.byte_bpe import PATTERN, JsonBpe, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, RANKS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")

# Made up to hit every rule of the split pattern.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "é", "'s", "'", "12", "!", "...", "日本", "😀", "\x85", "　",
         "<|endoftext|>", "\x00", "wordless"]
TEXTS = [None, "", " ", "plain words in a row", "Twice.", "Twice."] + [
    "".join(random.Random(i).choices(PARTS, k=30)) for i in range(60)] + ["long " * 3000, "x" * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    with open(JSON, encoding="utf-8") as file:
        return JsonBpe(file.read())


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column whose name one of the results has too.
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long")


def library_ids(tokenizer, text):
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def test_round_trip(docs):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    for row in bpe_tree.verify_round_trip(docs, RANKS).collect():
        text = TEXTS[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("leaf", [2, 5, 40])
def test_joined_halves_equal_the_whole(leaf):
    ranks = read_ranks(RANKS)
    tree, whole = bpe_tree.TreeCodec(ranks, leaf), bpe_tree.TreeCodec(ranks, 10**6)
    for text in filter(None, TEXTS[:-2]):
        assert tree.encode(text) == whole.encode(text)
        assert tree.decode(tree.encode(text)) == text.encode()


def test_counts(docs, tokenizer):
    for row in token_counts.count_tokens(docs, JSON, limit=20).collect():
        expected = len(library_ids(tokenizer, TEXTS[row.doc_id]))
        assert (row.n_tokens, row.over_limit) == (expected, expected > 20)
        assert row.n_bytes == len((TEXTS[row.doc_id] or "").encode())


def best_fit_one_by_one(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_packing(docs, tokenizer):
    capacity = 64
    rows = packing.pack_documents(docs, JSON, capacity).collect()
    sequences = {}
    for row in rows:
        ids = [*library_ids(tokenizer, TEXTS[row.doc_id]), 0]
        own = ids[row.start:row.start + row.length]
        assert len(own) == row.length and zlib.crc32(array("I", own).tobytes()) == row.ids_crc32
        assert len(ids) > capacity or row.length == len(ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(r.length for r in rows) == sum(len(library_ids(tokenizer, t)) + 1 for t in TEXTS)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == best_fit_one_by_one([r.length for r in rows], capacity)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, JSON).collect() == []
    assert token_counts.count_tokens(none, JSON).collect() == []
    assert bpe_tree.verify_round_trip(none, RANKS).collect() == []
