"""Language identification of whole documents with a byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.language_net import LanguageNet, train
from dairyspec.session import ship_package

UNKNOWN = "und"


def learn_languages(labelled: DataFrame, rows_per_language: int = 1500, characters: int = 1024, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageNet | None:
    """Train on a sample of about ``rows_per_language`` labelled documents of each language.

    Each gives a passage of at most ``characters`` characters from a place drawn by its id.  Rows
    without text, letters or language teach nothing; None if no row is left.
    """
    known = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # One row per language, and the network itself has a column for each; so this fits a broadcast.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < rows_per_language) \
        .select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(characters)).alias("text"))
    rows = sorted(sample.collect(), key=lambda row: (str(row.doc_id), row.lang, row.text))
    return train([row.text for row in rows], [row.lang for row in rows]) if rows else None


def identify_languages(docs: DataFrame, net: LanguageNet | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` from 0 to 1.

    All windows of the whole text vote.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text when nothing could be learned.  Repeated rows are judged each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(net)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.value.pair_tables() if model.value else None
        for batch in batches:
            texts = batch["text"].to_pylist()
            lettered = [i for i, text in enumerate(texts) if tables and text and any(map(str.isalpha, text))]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if lettered:
                for i, language, score in zip(lettered, *model.value.predict([texts[i] for i in lettered], tables), strict=True):
                    languages[i], scores[i] = language, float(score)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(identify, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")
