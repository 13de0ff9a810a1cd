"""Find benchmark passages in documents with a positional inverted index.

Benchmark texts are cut into phrases of consecutive words.  A phrase can only occur where its
two rarest words stand at the right distance, so the index stores the postings of those words
alone: word, document and position.  The offset-adjusted posting lists are intersected, and at
the few places left the document's own words decide between an exact phrase and a match in its
proximity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.skew import in_blocks
from dairyspec.llm.text import MARKS, count_words, plain_words
from dairyspec.session import materialize

BROADCAST_ROWS = 500_000


def benchmark_phrases(items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``phrase`` and ``terms`` for every run of ``length`` consecutive words.

    An item with fewer words is one phrase; an item without words has none.
    """
    words = items.select(F.col(id_col).alias("item_id"), plain_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0).withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), length).alias("terms"))
        .select("item_id", F.array_join("terms", " ").alias("phrase"), "terms").distinct())


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc_id`` and ``position`` wherever a document has one of the given terms.

    The terms are broadcast in blocks of bounded size.
    """
    words = docs.select("doc_id", F.posexplode(plain_words(F.col("text"))).alias("position", "term"))
    return reduce(DataFrame.unionByName, (words.join(F.broadcast(block), "term") for block in in_blocks(terms, "term", BROADCAST_ROWS)))


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase with its two rarest terms and their offsets, counted over all documents.

    Phrases with a term that no document has are left out.  A phrase of one word has that
    word twice.
    """
    places = phrases.select("phrase", "terms", F.posexplode("terms").alias("offset", "term"))
    counts = _postings(docs, places.select("term").distinct()).groupBy("term").agg(F.count("*").alias("n"))
    ranked = (
        places.join(counts, "term").groupBy("phrase", "terms")
        .agg(F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("ranked"))
        .where(F.size("ranked") == F.size("terms")))
    second = F.col("ranked")[F.least(F.size("ranked") - 1, F.lit(1))]
    return ranked.select("phrase", "terms", F.col("ranked")[0]["term"].alias("first_term"),
                         F.col("ranked")[0]["offset"].alias("first_offset"),
                         second["term"].alias("second_term"), second["offset"].alias("second_offset"))


def find_phrases(docs: DataFrame, phrases: DataFrame, slop: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Places where phrases occur: ``doc_id``, ``phrase``, ``start``, ``length`` and ``exact``.

    An exact match has the phrase's words in a row.  A proximity match (``exact`` false) has
    its two rarest words displaced by at most ``slop`` words against each other, and all its
    words within ``slop`` words of the phrase's place, in any order.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = materialize(rarest_terms(docs, phrases.select("phrase", "terms").distinct())
                        .withColumn("phrase_id", F.monotonically_increasing_id()), "phrase_terms")
    keys = keyed.select(F.explode(F.array("first_term", "second_term")).alias("term")).distinct()
    index = materialize(_postings(docs, keys), "postings")

    def starts(which: str) -> DataFrame:
        """A posting list moved by the term's offset to where the phrase would start."""
        terms = keyed.select("phrase_id", F.col(f"{which}_term").alias("term"), F.col(f"{which}_offset").alias("offset"))
        return index.join(terms, "term").select("doc_id", "phrase_id", (F.col("position") - F.col("offset")).alias("start"))

    around = F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop))
    places = materialize(
        starts("first").select("doc_id", "phrase_id", F.col("start").alias("place"), around.alias("start"))
        .join(starts("second"), ["doc_id", "phrase_id", "start"])
        .select("doc_id", "phrase_id", F.col("place").alias("start")).distinct(), "phrase_places")

    # The words around each place are looked up one by one, so a long document costs no more.
    wanted = materialize(
        places.join(keyed.select("phrase_id", "terms"), "phrase_id").select(
            "doc_id", "phrase_id", "start", F.explode(F.sequence(
                F.greatest(F.col("start") - slop, F.lit(0)), F.greatest(F.col("start"), F.lit(0)) + F.size("terms") - 1 + slop))
            .alias("position")), "places_to_check")
    ids = materialize(wanted.select("doc_id").distinct(), "documents_to_check")
    held = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_semi")
    words = held.select("doc_id", F.posexplode(plain_words(F.col("text"))).alias("position", "word"))
    inside = F.filter("around", lambda at: (at["position"] >= F.col("start")) & (at["position"] < F.col("start") + F.size("terms")))
    return (
        words.join(wanted, ["doc_id", "position"]).groupBy("doc_id", "phrase_id", "start")
        .agg(F.array_sort(F.collect_set(F.struct("position", "word"))).alias("around"))
        .join(keyed.select("phrase_id", "phrase", "terms"), "phrase_id")
        .select("doc_id", "phrase", "start", F.size("terms").alias("length"),
                (F.transform(inside, lambda at: at["word"]) == F.col("terms")).alias("exact"),
                (F.size(F.array_except("terms", F.transform("around", lambda at: at["word"]))) == 0).alias("near"))
        .where("exact or near").drop("near"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 2) -> DataFrame:
    """One row per document with the benchmark words it repeats.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact phrase), ``n_items``
    (benchmark items with such phrases), ``items_sha256`` (of their ids, sorted as strings and
    joined by commas), ``contaminated`` and ``n_near`` (phrases found only in proximity).
    Null texts have no words.  Documents that share an id share their hits; a document without
    an id has none, since hits are attached by id.  Empty tables give no hits.
    """
    phrases = materialize(benchmark_phrases(items, length), "phrases")
    found = materialize(find_phrases(docs, phrases, slop), "phrase_matches")
    exact = found.where("exact")
    hits = exact.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
                        .alias("position")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    owners = exact.select("doc_id", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase") \
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    near = found.join(exact.select("doc_id", "phrase").distinct(), ["doc_id", "phrase"], "left_anti") \
        .groupBy("doc_id").agg(F.countDistinct("phrase").alias("n_near"))
    none = F.lit(0).cast("long")
    return (
        docs.select("doc_id", count_words(F.col("text"), MARKS).alias("n_words"))
        .join(hits, "doc_id", "left").join(owners, "doc_id", "left").join(near, "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
                F.coalesce(F.size("item_ids").cast("long"), none).alias("n_items"),
                F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
                (F.coalesce("n_hit", none) > 0).alias("contaminated"), F.coalesce("n_near", none).alias("n_near")))
