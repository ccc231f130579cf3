"""Language, quality, URL lists and conversations on small made-up tables."""

import datetime
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import chat_tree, language_id, quality, url_lists
from ledgerloom.llm.storage import stored, with_row_numbers

# Made-up words of two languages that share no letters.
WORDS = {"one": ["abba", "cada", "beda", "face"], "two": ["lomo", "pinu", "nulo", "kimu"]}


def sample(lang, count, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=count))


def test_languages(spark):
    rows = [(i, sample(lang, 1 + i % 40, i), lang if i % 5 else None) for i in range(80)
            for lang in [("one", "two")[i % 2]]] + [(100, None, "one"), (101, "12 !?", "two"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == ("one", "two")[i % 2] and 0 < found[i].score <= 1 for i in range(80))
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    assert {r.lang_pred for r in language_id.predict_languages(docs, {}, F.lit(True)).collect()} == {"und"}
    kept = language_id.keep_recognized(docs, *language_id.learn_recognition(docs))
    assert kept.columns == docs.columns and kept.count() == 80


def test_texts_in_unseen_languages_go(spark):
    # Made-up words; the unseen language has the letters of the known ones.
    rng = random.Random(9)
    parts = {"one": ["the", "ing", "er", "and", "sh"], "two": ["que", "eau", "ion", "le", "ou"],
             "unseen": ["szcz", "nie", "owa", "prz", "the"]}

    def text(lang, count):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(count))

    rows = [(i, text(lang, 2 ** (i // 2 % 8)), lang) for i in range(8000) for lang in [("one", "two")[i % 2]]]
    foreign = [(10_000 + i, text("unseen", 60 + i), None) for i in range(50)]
    docs = spark.createDataFrame(rows + foreign, "doc_id long, text string, lang string")
    kept = [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()]
    assert sum(i >= 10_000 for i in kept) == 0
    clean = {r[0] for r in rows}
    assert len(clean - set(kept)) <= len(clean) // 1000
    assert len({i for i in clean if i // 2 % 8 < 2} - set(kept)) <= 2  # one or two words

    # A language with few documents rejects foreign texts too, and keeps its own.
    few = docs.filter("doc_id >= 10000 or lang = 'one' or doc_id < 120")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, few, "").select("doc_id").collect()}
    assert sum(i >= 10_000 for i in kept) == 0
    assert {r[0] for r in rows if r[2] == "two" and r[0] < 120} <= kept


def test_languages_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, sample("one", 9, 1), "one")] * 3 + [(None, sample("two", 9, 1), "two"),
                                 (2, sample("one", 200_000, 2), "one"), (3, sample("one", 9, 3), "one"),
                                 (4, None, None)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "two"), (1, "one"), (1, "one"), (1, "one"), (2, "one"), (3, "one"), (4, "und")]
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 6
    empty = docs.limit(0)
    assert language_id.identify_languages(empty).collect() == []
    assert corpus_pipeline.keep_known_languages(spark, empty, "").collect() == []


def test_quality(spark):
    rows = [(i, sample(("one", "two")[i % 2], 60, i), ("one", "two")[i % 2]) for i in range(60)]
    junk = [(100, "XK#!! 99@@ ZZ%% " * 20, "one"), (101, None, "one"), (102, " ", None)]
    docs = spark.createDataFrame(rows + junk + [(103, sample("two", 50, 1), None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(50)] * 2, "doc_id long, quality int")
    model = quality.train_on_labels(docs, labels, 0.0, 1.0, 1.1)
    kept = {r.doc_id for r in quality.judge_documents(docs, model).collect() if r.kept}
    assert kept == {*range(60), 103}
    assert {r.doc_id for r in quality.keep_passing(docs, model).collect()} == kept


def test_numbered_documents_are_scored_once(spark, monkeypatch):
    # Made-up texts; two rows share an id, and only one of them passes.
    rows = [(i, sample("one", 60, i), "one") for i in range(40)] + [(7, "XK#!! 99@@ ZZ%% " * 20, "one"), (50, None, "one")]
    docs = with_row_numbers(stored(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "docs"), "place")[0]
    labels = spark.createDataFrame([(i, 1) for i in range(40) if i != 7], "doc_id long, quality int")
    model = quality.train_on_labels(docs, labels, 0.0, 1.0, 1.1, number="place")
    monkeypatch.setattr(quality, "score", None)
    kept = quality.keep_passing(docs, model)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [r[:2] for r in rows[:40]]


def test_quality_of_unseen_text(spark):
    # Made-up words. Half of the good texts have no label; junk has the same letters.
    rng = random.Random(4)
    parts = ["the", "ing", "er", "and", "sh", "ou", "ea"]
    good = [(i, " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 200))), "one")
            for i in range(2000)]
    junk = [(5000 + i, "".join(rng.sample(t, len(t))), "one") for i, (_, t, _) in enumerate(good[:200]) if len(t) > 300]
    odd = [(9000, None, "one"), (9001, "", None), (9002, good[0][1] * 3000, "one"), (None, good[1][1], "one")]
    docs = spark.createDataFrame(good + junk + odd + good[:5], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 2000, 2)], "doc_id long, quality int")
    found = quality.judge_documents(docs, quality.train_on_labels(docs, labels)).collect()
    assert len(found) == docs.count()
    kept = {r.doc_id for r in found if r.kept}
    assert len({i for i in range(1, 2000, 2)} - kept) <= 5
    assert not any(5000 <= (i or 0) <= 9001 for i in kept)
    assert quality.judge_documents(docs.limit(0), quality.train_on_labels(docs.limit(0), labels)).collect() == []


def test_quality_tells_all_characters_apart(spark):
    # Made-up words. The junk has capitals for small letters, and other digits.
    rng = random.Random(5)
    parts = ["оно", "мел", "код", "гид", "лип", "2019", "37"]
    good = [(i, " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 90))), "one")
            for i in range(400)]
    swaps = str.maketrans("012379", "584666")
    docs = spark.createDataFrame(good + [(1000 + i, t.upper().translate(swaps), "one") for i, t, _ in good[:50]],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge_documents(docs, quality.train_on_labels(docs, labels)).collect() if r.kept}
    assert kept <= set(range(400)) and len(kept) >= 398


def test_url_lists(spark):
    day = datetime.date
    entries = spark.createDataFrame(
        [("Example.com", "spam", day(2024, 1, 10), True), ("example.com", "spam", day(2024, 2, 1), False),
         ("example.com", "spam", day(2024, 2, 1), False), ("http://b.org/bad/", "adult", day(2024, 1, 1), True),
         (None, "spam", day(2024, 1, 1), True), ("c.org", "spam", None, True)],
        "pattern string, category string, day date, added boolean")
    captures = [(1, "https://www.example.com/x?y=1", day(2024, 1, 9), False),
                (2, "https://www.example.com:8080/x", day(2024, 1, 10), True),
                (3, "http://example.com", day(2024, 1, 31), True), (4, "http://example.com", day(2024, 2, 1), False),
                (5, "http://b.org/bad/page", day(2024, 5, 1), True), (6, "http://b.org/badly", day(2024, 5, 1), False),
                (7, None, day(2024, 1, 20), False), (8, "http://example.com", None, False),
                (9, "http://notexample.com/", day(2024, 1, 20), False)]
    table = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched date")
    assert {r.page_id: r.blocked for r in url_lists.judge_captures(table, entries).collect()} == {
        c[0]: c[3] for c in captures}
    assert not any(r.blocked for r in url_lists.judge_captures(table, entries.limit(0)).collect())


def test_chat_trees(spark):
    # Invented turns; some hold the template's own marks.
    marks = "\\### assistant: </turn>\n ok"
    talks = {1: [("user", "Hi"), ("assistant", "Hello")], 2: [("user", "Hi"), ("assistant", "Hello"), ("user", marks)],
             3: [("user", "Hi"), ("assistant", marks)], 4: [("user", "Hi"), ("assistant", "Hello")],
             5: [(None, None)], 6: [("user", "Hi"), ("assistant", marks), ("user", "more")]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees = chat_tree.format_conversations(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    turns = {(r.owner, r.depth): r for r in trees.turns.collect()}
    assert set(turns) == {(1, 0), (1, 1), (2, 2), (3, 1), (5, 0), (6, 2)}  # each shared turn once
    place = 0
    for row in sorted(turns.values(), key=lambda r: r.start):
        assert row.start == place
        place += len(row.ids)
    hi, branch, deep = turns[1, 0], turns[3, 1], turns[6, 2]
    assert branch.position == len(hi.ids) and deep.position == len(hi.ids) + len(branch.ids)
    assert [tuple(a) for a in deep.ancestors] == [
        (hi.start, hi.start + len(hi.ids)), (branch.start, branch.start + len(branch.ids))]
    found = {r.conv_id: r for r in chat_tree.read_back(trees).collect()}
    for conv_id, own in talks.items():
        trained = "".join(text for role, text in own if role == "assistant")
        assert (found[conv_id].n_turns, found[conv_id].loss_chars) == (len(own), len(trained))
    assert chat_tree.read_turn("".join(chat_tree.format_turn("a: b", marks))) == ("a: b", marks)
    assert chat_tree.read_back(chat_tree.format_conversations(
        table.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).collect() == []
