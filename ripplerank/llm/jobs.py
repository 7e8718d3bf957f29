"""The corpus jobs over a dataset folder: each reads its table whole and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplerank.llm import (exact_dedup, mixing, near_dedup, packing, passages, quality, ranked_search, search, token_files, url_filter,
                            wordpiece)
from ripplerank.llm.shared import shared_folder
from ripplerank.llm.tokens import tokenizer_file
from ripplerank.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2

# Which web pages to take by their addresses: .com pages but for English ones under example.com, and no Spanish or French .net pages.
URL_RULES = [
    url_filter.Rule("com", "/", allow=True),
    url_filter.Rule("example.com", "/en/", allow=False),
    url_filter.Rule("www.example.com", "/en/", allow=True),
    url_filter.Rule("net", "/es/", allow=False),
    url_filter.Rule("net", "/fr/", allow=False),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    return search.top_products(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the others."""
    left = passages.drop_repeated_passages(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    return mixing.words_taken(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_groups(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of word pieces in every document."""
    return wordpiece.count_tokens(table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 ids."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """The expected quality grade of every document, learnt from the labelled ones."""
    return quality.grade_documents(table(spark, root, "documents"), quality.grades_of(table(spark, root, "labels")))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to a new token file and list what it holds."""
    folder = shared_folder(spark)
    token_files.write_token_file(table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY), FILE_END_ID, folder)
    return token_files.read_token_index(spark, folder)


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each web page, judged by its address."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)
