"""Near-duplicate search against brute force, and fingerprints."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import fingerprints, jaccard_join
from ledgerloom.llm.components import components
from ledgerloom.llm.storage import only_rows, stored, with_row_numbers


def grouped(ids, links):
    leader = {i: i for i in ids}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        leader[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(count):
    """A made-up text, copies with one word in twenty or so changed, and others."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [None, "", " \n ", "Two words", "two  WORDS", "one", "x" * 50_000]
    for i in range(count):
        copy = list(base) if i % 3 else [f"v{rng.randrange(500)}" for _ in range(30)] + base[:rng.randrange(60)]
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(9)}"
        texts.append(" ".join(copy))
    return texts


def test_jaccard_join_is_exact(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 40)  # several blocks in one region
    texts = near_copies(150)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = grouped(range(len(texts)), links)
    for row in jaccard_join.join_similar(docs).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
    assert jaccard_join.join_similar(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    words = [" ".join(f"{x}{i}" for i in range(60)) for x in "abc"]
    # Made-up rows: 1 is repeated, and 2 has a near copy of it and another text.
    rows = [(1, words[0], "f"), (1, words[0], "f"), (2, words[0] + " more", "g"), (2, words[1], "h"), (3, words[2], None),
            (4, None, "f")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3), "documents")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_regions_divide_exactly():
    rng = np.random.default_rng(1)
    centres = [rng.choice(10_000, 60, replace=False) for _ in range(12)]
    sets = []
    for i in range(600):
        own = centres[i % 12].copy()
        own[rng.choice(60, rng.integers(0, 12), replace=False)] = rng.integers(10_000, 10**6)
        sets.append(np.unique(own))
    region = jaccard_join.Region(np.array([len(s) for s in sets]), [s.tobytes() for s in sets], np.zeros(600, np.int8))
    region.join(np.arange(600))
    found = {(min(a, b), max(a, b)) for x, y in region.links for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    assert found == {(a, b) for b in range(600) for a in range(b)
                     if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (100, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 103), 100)


def test_fingerprints(spark):
    rng = random.Random(2)
    text = " ".join(f"{rng.randrange(10**6)}" for _ in range(600))
    edited, other = text[:3000] + " changed " + text[3010:], " ".join(f"{rng.randrange(10**6)}" for _ in range(600))
    pairs = spark.createDataFrame([(0, text, text), (1, text, edited), (2, text, other), (3, None, ""), (4, "", text)],
                                  "doc_id long, a string, b string")
    found = {r.doc_id: r.near for r in fingerprints.add_fingerprints(pairs, "a", "b").select(
        "doc_id", fingerprints.likeness(F.col("a_fingerprint"), F.col("b_fingerprint")).alias("near")).collect()}
    assert found[0] == found[3] == 1 and 0.8 < found[1] < 1 and found[2] < 0.3 and found[4] == 0


def test_rows_stay_by_number(spark):
    rows = spark.range(100_000).selectExpr("id", "id * 2 file", "'x' path", "id % 7 place").repartition(5)
    table, count = with_row_numbers(stored(rows, "rows"), "number")
    table = stored(table, "numbered-rows")
    assert count == 100_000 and sorted(r.number for r in table.collect()) == list(range(100_000))
    kept = table.filter("id % 3 = 0 or id between 40000 and 80000")
    found = only_rows(table, kept.select("number"), "number")
    assert found.columns == table.columns and sorted(found.collect()) == sorted(kept.collect())
    assert only_rows(table, kept.select("number").limit(0), "number").collect() == []
