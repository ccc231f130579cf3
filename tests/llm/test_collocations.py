"""Collocations against plain counting of all phrases, and the trie that finds them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import collocations
from ledgerloom.llm.double_array import DoubleArray


@pytest.mark.parametrize("largest", [3, 300, 70_000])
def test_trie(largest):
    rng = np.random.default_rng(largest)
    known = np.unique(rng.integers(0, largest, (4000, 3)) // rng.integers(1, 200, (4000, 3)), axis=0)
    trie = DoubleArray(known, np.arange(len(known)))
    text = np.concatenate([known[rng.permutation(len(known))[:900]].ravel(), rng.integers(-1, largest * 300, 3000), [0]])
    numbers = {tuple(k): i for i, k in enumerate(known.tolist())}
    assert trie.find(text).tolist() == [numbers.get(tuple(text[i:i + 3].tolist()), -1) for i in range(len(text))]
    assert DoubleArray(np.zeros((0, 2), np.int64), np.zeros(0)).find(text).max() == -1


def mined(rows, least, longest, top):
    """The same by counting everything."""
    words, counts = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            counts.update((lang or "und", *piece[i:i + k]) for k in range(1, longest + 1)
                          for i in range(len(piece) - k + 1))
    often = {p: a for p, a in counts.items() if a >= least}
    inner = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
             if (i, j) != (1, len(p)) and often[p[0], *p[i:j]] == a}
    found = {}
    for p, a in often.items():
        if len(p) > 2 and p not in inner:
            n = words[p[0]]
            score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[0], *p[k:]]), k, counts[p[:k]],
                                         counts[p[0], *p[k:]]) for k in range(2, len(p)))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return [(lang, i, p[2].decode(), -p[1], *p[3:], -p[0]) for lang, phrases in sorted(found.items())
            for i, p in enumerate(sorted(phrases)[:top], 1)]


def test_collocations(spark, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a b " * 3000, "New York City. New York, city\nnew\tyork city " * 30]
    for _ in range(300):
        texts.append("".join(rng.choice(["a", "b", "É", "é", "the big apple", "Of The Big Apple pie", "x" * 30, "zz"])
                             + rng.choice("      \t.\n") for _ in range(rng.randrange(60))))
    rows = [(t, rng.choice(["en", "fr", None, "und"])) for t in texts + texts[-40:]]
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, n int")
    for part, least, longest, top in ((1 << 18, 20, 5, 2000), (3, 20, 4, 7), (50, 2, 3, 10_000)):
        monkeypatch.setattr(collocations, "PART", part)
        found = collocations.mine_collocations(docs, least, longest, top).orderBy("lang", "rank").collect()
        assert list(map(tuple, found)) == mined(rows, least, longest, top)
    assert collocations.mine_collocations(docs.limit(0)).collect() == []
    assert collocations.mine_collocations(docs, least=10**6).collect() == []
