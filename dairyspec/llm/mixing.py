"""Mix sources to target weights with an exact word budget per source.

Every document gets a hash-random key.  Within a source, documents are taken in key order
until the budget is used up; a budget above the source's size repeats the source in whole
epochs first.  The running word count comes from distributed prefix sums: the keys are cut
into equal ranges, the ranges' totals are summed in order, and each range adds its own
running sum, so no task sees a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dairyspec.llm.skew import join_groups
from dairyspec.llm.text import SPACES, count_words, words_between
from dairyspec.session import materialize

ROW = "mixed_row"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Add each source's word budget to a table with one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words.  No budget exceeds ``max_epochs`` times its source; what a full source
    leaves is shared among the others by weight.  With sources sorted by the level at which
    they fill up, the common level follows from prefix sums over the sorted sources.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    turn = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)
    levels = (
        sources.withColumn("rank", F.row_number().over(ranked) - 1)
        .withColumn("weight", turn)
        .withColumn("most", F.col("source_size") * max_epochs)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(filling))
        .withColumn("common", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level")))
                    .over(everything)["level"]))
    return levels.withColumn("target", F.least("most", F.col("weight") * F.col("common"))) \
        .select(*sources.columns, "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                row_col: str | None = None) -> DataFrame:
    """One row per document with the number of its words that the mix takes.

    Returns ``doc_id``, ``size`` (words between white space; null text: 0), ``source_size``,
    ``target`` and ``taken``.  The words taken from a source add up to its target, rounded
    down; the document at the cut gives only its first words.  A null source is a source of
    its own.  Equal keys are ordered by id and size, so reruns agree; rows repeated in all
    columns count each.  An empty table gives an empty result.  ``row_col`` names a column that
    tells rows apart where ids do not; it is returned too.
    """
    row = [row_col] if row_col else []
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
        count_words(F.col(text_col), SPACES).alias("size"), *row), "document_sizes")
    total = rows.count()
    sources = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    placed = join_groups(rows.drop("source"), source_targets(sources, weights, share, max_epochs).drop("source"),
                         "source_key", "n_docs", "doc_id", total)

    # About as many ranges as rows in a range, so neither list outgrows a task.
    bits = max(1, math.ceil(math.log2(max(total, 2)) / 2))
    placed = placed.withColumn("key", F.xxhash64("doc_id")).withColumn("range", F.shiftright("key", 64 - bits))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_key", "range").agg(F.sum("size").alias("range_size")).select(
        "source_key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size", *row) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        placed.join(offsets, ["source_key", "range"])
        .withColumn("prior", F.col("offset") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("partial", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("prior"))))
        .select(*row, "doc_id", "size", "source_size", "target",
                (F.col("epochs") * F.col("size") + F.col("partial")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The mix itself: the documents' columns with ``epoch`` and ``words``, one row per use.

    A document that the mix repeats has a row for each epoch.  The document at a source's cut
    keeps only the words that still fit.  Documents of which nothing is taken are left out.  Rows
    are told apart by a number of their own, so their ids may be null or repeated.  Other columns
    may have any name; those called ``epoch`` or ``words`` give way to the mix's.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = materialize(docs.select(whole, F.monotonically_increasing_id().alias(ROW)), "numbered_documents")
    sized = rows.select(ROW, "doc.doc_id", "doc.text", "doc.source")
    taken = mix_sources(sized, weights, share, max_epochs, row_col=ROW).where("taken > 0").select(ROW, "size", "taken")
    uses = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))) \
        .select(ROW, F.col("size").alias("full_size"), "epoch",
                F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).alias("words"))
    text = F.col("doc")["text"]
    first_words = F.array_join(F.slice(words_between(text, SPACES), F.lit(1), F.col("words").cast("int")), " ")
    cut = F.when(F.col("words") < F.col("full_size"), first_words).otherwise(text)
    return rows.join(uses, ROW).select(
        *[(cut if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("epoch", "words")], "epoch", "words")
