"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dairyspec.llm import (
    decontaminate, exact_dedup, language, language_model, licenses, line_dedup, mixing, phrases, simhash, spelling, suffixes,
    token_counts, url_filter)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _part(parts: int) -> Column:
    """A fixed split of the documents by their ids; a row without an id is in no part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return exact_dedup.find_exact_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements found in each document."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under a word-level vocabulary in TOKENIZER_DIR."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), whole_words=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(_part(3) != 1)))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under models learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    found = language_model.score_documents(docs, docs.where(_part(10) != 0))
    return found.select("doc_id", (_part(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of any document."""
    return line_dedup.removed_lines(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats a passage of 100 bytes or more that occurs earlier."""
    found = suffixes.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words one letter away from a more frequent one, which they probably stand for."""
    return spelling.spelling_variants(spelling.word_counts(spelling.noisy_words(_table(spark, data_dir, "documents"))))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.best_phrases(_table(spark, data_dir, "documents"))
