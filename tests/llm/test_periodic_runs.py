"""Runs of repeated words against a search that tries every start and period."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerloom.llm import periodic_runs


def all_runs(words, shortest=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_all_runs_are_found(letters, monkeypatch):
    rng = random.Random(letters)
    for shortest in (2, 12):
        monkeypatch.setattr(periodic_runs, "SHORTEST", shortest)
        for _ in range(150):
            words = [rng.randrange(letters) for _ in range(rng.randrange(80))]
            if rng.random() < 0.5:
                a, p = rng.randrange(len(words) + 1), rng.randint(1, 20)
                words[a:] = [words[a + i % p] if a + i % p < len(words) else 7 for i in range(len(words) - a)]
            begin, stop, period = periodic_runs.find_runs(np.array(words, np.int64))
            got = sorted(zip(begin.tolist(), (stop - begin).tolist(), period.tolist(), strict=True))
            assert got == [r for r in all_runs(words, shortest)]


def test_collapsed_texts(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(30)}" for _ in range(40)]
    # Made-up texts; equal texts follow each other, so runs must end with them.
    texts = [None, "", " \n\t ", "a a a a a a", "a a a a a a", "one", " ".join(["buy now\n"] * 9),
             " ".join(base + base[10:30] * 4 + base), "é x é " * 12, "x " * 30_000, " ".join(base * 2)]
    docs = spark.createDataFrame([(i // 2, t, 0, "c") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, runs string").coalesce(1)
    found = periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect()
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        runs.sort(key=lambda r: (r[0], r[2]))
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        expected.append((i // 2, len(runs), *best, best[1] and 1000 * best[1] // best[2], *(
            hashlib.sha256(x.encode()).hexdigest() for x in (
                "".join(f"{s},{n},{q}\n" for s, n, q in runs),
                " ".join(w for j, w in enumerate(words) if j not in dropped)))))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
