"""The whole corpus pipeline on a small made-up folder."""

import random

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    # Made-up words; documents 40 to 42 copy document 0, and two have no words.
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices(["the", "ing", "er", "and", "sh"], k=2)) for _ in range(60)) for _ in range(40)]
    rows = [(i, text, "one", 1) for i, text in enumerate([*texts, *texts[:1] * 3])] + [(50, None, None, 1), (51, " ", "one", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, file int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == list(range(40))
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
