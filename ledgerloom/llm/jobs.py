"""Jobs over the tables of a corpus folder: each takes (spark, folder).

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import (bpe_tree, collocations, embedding_links, jaccard_join, language_id, line_labels,
                            packing, quality, token_counts)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token sequences of at most 2048, see ``packing``."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, see ``language_id``."""
    return language_id.identify_languages(read(spark, folder, "documents"))


def verify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and decoded tokens, see ``bpe_tree``."""
    return bpe_tree.verify_round_trip(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar shingles, see ``jaccard_join``."""
    return jaccard_join.join_similar(read(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, see ``token_counts``."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, see ``quality``."""
    docs = read(spark, folder, "documents")
    return quality.judge_documents(docs, quality.train_on_labels(docs, read(spark, folder, "labels")))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors, see ``embedding_links``."""
    return embedding_links.link_embeddings(read(spark, folder, "embeddings"))


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts and a verdict for every document, see ``line_labels``."""
    docs = read(spark, folder, "documents")
    rules = line_labels.LineRules(line_labels.fit_on_labels(docs, read(spark, folder, "labels")))
    return line_labels.judge_lines(docs, rules).drop("boilerplate")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that stand out in each language, see ``collocations``."""
    return collocations.mine_collocations(read(spark, folder, "documents"))
