"""The corpus pipeline: from raw documents to a deduplicated, clean and weighted mix.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and
drops those it decides against.  ``run`` writes every stage's documents as Parquet under the
shared checkpoint folder and reads them back, so a lost executor or a failed stage never costs
more than that stage.

Null and empty texts have no language, so the first stage drops them; texts of any length are
read whole.  Of equal or near-equal documents the one with the smallest id stays, and of rows
that also share the id the first in order of their other columns.  An empty table stays empty,
and other columns may have any name and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairyspec.llm import decontaminate, exact_dedup, language, mixing, simhash
from dairyspec.llm.skew import without
from dairyspec.llm.text import collapse_spaces
from dairyspec.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found."""
    found = language.identify_languages(docs, language.learn_languages(docs))
    return without(docs, materialize(found.where(f"lang_pred = '{language.UNKNOWN}'").select("doc_id"), "no_language"), "doc_id")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text, also where ids are null or repeated."""
    found = materialize(exact_dedup.find_exact_duplicates(docs).select("doc_id", "kept", "text_sha256"), "exact_duplicates")
    kept = without(docs, found.where("not kept").select("doc_id"), "doc_id")
    # Ids cannot settle groups in which several rows share the smallest id or rows have none.
    unsettled = materialize(found.groupBy("text_sha256").agg(
        F.count_if(F.col("kept")).alias("n_kept"), F.count_if(F.expr("doc_id is null and not kept")).alias("n_unnamed"))
        .where("n_kept + n_unnamed > 1").select(F.col("text_sha256").alias("text_key")), "unsettled_texts")
    if unsettled.isEmpty():
        return kept
    # The whole row travels as one value, so its other columns may have any name and type.
    keyed = kept.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        exact_dedup.sha256(collapse_spaces(F.col("text"))).alias("text_key"))
    rest = keyed.join(unsettled, "text_key", "left_anti").select("row.*")
    order = F.struct(F.col("row")["doc_id"].isNull().alias("unnamed"), F.col("row")["doc_id"].alias("id"), F.to_json("row").alias("all"))
    first = keyed.join(unsettled, "text_key", "left_semi").groupBy("text_key").agg(F.min_by("row", order).alias("first"))
    return rest.unionByName(first.select("first.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents that near-equal fingerprints connect."""
    found = simhash.near_duplicates(docs, words_per_shingle=3, max_distance=3)
    return without(docs, materialize(found.where("doc_id != component_id").select("doc_id"), "near_duplicates"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, materialize(found.where("contaminated").select("doc_id"), "benchmark_leaks"), "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut each source to its share of the mix."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
