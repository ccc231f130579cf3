"""Line labels against plain Python versions, and on held-out made-up documents."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerloom.llm import line_labels

ODD = [None, "", " \n ", "one", "a b c a b c", "a b c a b\n\nc", "x\ny\nx\n x\nx", "x\n", "é<é> ß#\r\né<é> ß#\r\n",
       "same words " * 40, "same words " * 40, "1 2 3 " * 20_000]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab#é \n\t\r", k=rng.randrange(60))) for _ in range(300)]
    lines = line_labels.read_lines(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(lines.counts[c][i]) for c in names) for i in range(len(texts))] == list(map(measured, texts))
    assert np.isfinite(lines.features).all()


def test_most_likely_labels():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 8, 60)
    first = np.append(0, np.cumsum(sizes))
    features = rng.normal(size=(first[-1], 3))
    field = line_labels.LineField(rng.normal(size=3) * 2, rng.normal(size=(2, 2)))
    lines = line_labels.Lines(first, np.zeros(first[-1]), np.zeros(first[-1]), features, {})
    gain, found = features @ field.weights, field.label(lines)
    chance, pairs = line_labels._expected(gain, field.pairs, line_labels._steps(first))
    expected = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:], strict=True):
        ways = list(itertools.product((0, 1), repeat=b - a))
        scores = [sum(gain[a:b][np.array(w, bool)]) + sum(field.pairs[x] for x in itertools.pairwise(w)) for w in ways]
        assert ways[int(np.argmax(scores))] == tuple(found[a:b].astype(int))
        weights = np.exp(scores) / np.exp(scores).sum()
        assert np.allclose(weights @ np.array(ways).reshape(len(ways), -1), chance[a:b])
        for way, weight in zip(ways, weights, strict=True):
            for x in itertools.pairwise(way):
                expected[x] += weight
    assert np.allclose(expected, pairs)


def test_verdicts_on_held_out_documents(spark):
    rng = random.Random(3)

    def prose(count):  # made-up words
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(count)) + "."

    def menu(count):
        return " | ".join(x.upper() for x in prose(count).split())

    texts = {}
    for i in range(600):
        parts = [prose(rng.randint(20, 40)) for _ in range(4)]
        if i % 3 == 0:  # bad documents start like good ones
            parts[1:] = [menu(30) for _ in range(3)]
        texts[i] = "\n".join(parts)
    rows = [(i, t, 1) for i, t in texts.items()] + [(1000 + i, t, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] * 2 + [(5, None), (301, 0), (301, 1)],
                                   "doc_id long, quality int")
    rules = line_labels.LineRules(line_labels.fit_on_labels(docs, labels))
    found = {r.doc_id: r for r in line_labels.judge_lines(docs, rules).collect()}
    assert len(found) == len(rows)
    assert {i for i in range(300, 600) if found[i].kept} == {i for i in range(300, 600) if i % 3}
    assert found[300].boilerplate == [1, 2, 3] and found[301].boilerplate == []
    assert not any(found[1000 + i].kept or not found[1000 + i].base_failed for i in range(len(ODD)))
    assert line_labels.judge_lines(docs.limit(0), rules).collect() == []
    untrained = line_labels.LineRules(line_labels.fit_on_labels(docs, labels.limit(0)))
    assert line_labels.judge_lines(docs.filter("doc_id < 600"), untrained).filter("not kept").count() == 0
