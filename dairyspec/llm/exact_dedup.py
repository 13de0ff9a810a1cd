"""Exact duplicates among documents, by skew-safe combining.

Equal texts are combined in three steps, and each compares the full content, never only a
digest: within each input partition (the map-side half of the first grouping), within salted
digest groups, and over the salts of a hot digest.  Only groups that hold more than a
thousandth of all rows are salted, so most texts cross the network once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.skew import hot_groups, join_groups, salted
from dairyspec.llm.text import collapse_spaces
from dairyspec.session import materialize


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document with the document of equal text that stays.

    Texts are equal when they agree after each run of white space became one blank; a null
    text counts as empty.  Returns ``doc_id``, ``keep_id`` (smallest id of the equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Ids are expected to be unique: rows that
    repeat the smallest id are all kept, and a row without an id is kept only if no equal
    text has one.  An empty table gives an empty result.  ``digest`` only routes rows; texts
    that share a digest but differ are told apart.
    """
    rows = docs.select(F.col(id_col).alias("row_id"), collapse_spaces(F.col(text_col)).alias("content")) \
        .withColumn("digest", digest(F.col("content")))
    prints = materialize(rows.select("row_id", "digest", sha256(F.col("content")).alias("text_sha256"))
                         if digest is not sha256 else rows.select("row_id", "digest"), "text_digests")
    total = prints.count()
    hot = hot_groups(prints.groupBy("digest").agg(F.count("*").alias("n")), "digest", "n", total)

    merged = salted(rows, hot, "digest", "row_id").groupBy("digest", "salts", "salt", "content").agg(
        F.min("row_id").alias("keep_id"), F.count("*").alias("n"))
    # A cold group is complete here, so its text need not travel again: its keep_id marks it.
    is_hot = F.col("salts").isNotNull()
    groups = materialize(
        merged.select("digest", F.when(is_hot, F.col("content")).alias("content"),
                      F.when(~is_hot, F.col("keep_id")).alias("complete"), "keep_id", "n")
        .groupBy("digest", "content", "complete").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size"), "text_groups")

    clashes = groups.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    if clashes.isEmpty():
        found = join_groups(prints, groups, "digest", "group_size", "row_id", total)
    else:
        found = join_groups(prints.join(clashes, "digest", "left_anti"), groups.join(clashes, "digest", "left_anti"),
                            "digest", "group_size", "row_id", total)
        contents = rows.join(clashes, "digest", "left_semi")
        keepers = groups.join(clashes, "digest", "left_semi").join(
            contents.select(F.col("row_id").alias("keep_id"), "digest", "content").distinct(), ["digest", "keep_id"])
        found = found.unionByName(contents.withColumn("text_sha256", sha256(F.col("content")))
                                  .join(keepers, ["digest", "content"]).select(found.columns))
    sha = "text_sha256" if "text_sha256" in found.columns else "digest"
    return found.select(F.col("row_id").alias("doc_id"), "keep_id", "group_size",
                        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col(sha).alias("text_sha256"))
