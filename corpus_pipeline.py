"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the other tables, and returns a DataFrame. It is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import jaccard_join, jobs, language_id, packing, quality
from ledgerloom.llm.storage import only_rows, stored, with_row_numbers


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that numbers their rows, and its name."""
    number = "row_number_" + "_" * max(map(len, docs.columns))  # no column has this name
    return with_row_numbers(docs, number)[0], number


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity isn't that of trusted text."""
    rows, number = _numbered(docs)
    model = quality.train_on_labels(rows, jobs.read(spark, folder, "labels"), number=number)
    return quality.keep_passing(rows, model).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble none of the languages in the corpus."""
    return language_id.keep_recognized(docs, *language_id.learn_recognition(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first by id. Rows that
    share an id are told apart, whether their texts are equal or not."""
    rows, number = _numbered(docs)
    found = jaccard_join.join_similar(rows.select(F.col(number).alias("doc_id"), "text"))
    first = (found.select(F.col("doc_id").alias(number), "component_id")
             .join(rows.select(number, "doc_id"), number)
             .groupBy("component_id").agg(F.min(F.struct("doc_id", number)).alias("first")))
    return only_rows(rows, first.select(f"first.{number}"), number).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the tokens of the documents into sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
