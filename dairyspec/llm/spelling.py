"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The words form a trie whose edges are a table.  Every word walks it with at most one edit, as
states of word, position, node and edits that are joined with the edges level by level.  A
state whose rest of the word is not in the trie ends there; those that end on a word are its
neighbours.

The top of a trie is dense: nearly every edit of a first letter leads somewhere.  So there is
a second trie of the words read backwards, and each edit is made in the half of the word that
is deep in one of them.  Edits that insert a letter are the deletions of the longer word, and
replacements are made by the word whose letter comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.text import ascii_lower, words_between
from dairyspec.session import materialize

NOT_LETTERS = r"[^a-zÀ-ÿ]+"
LEVELS = 3


def noisy_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = 97) -> DataFrame:
    """``word`` for every run of letters, one in ``one_in`` of them with a letter left out.

    A checksum of the document's id and the run decides which runs lose a letter and which
    letter that is, so reruns agree.  Only A to Z are lower-cased.
    """
    runs = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("row_id"),
                       F.explode(words_between(ascii_lower(F.col(text_col)), NOT_LETTERS)).alias("run"))
    check = runs.withColumn("check", F.crc32(F.concat_ws(":", "row_id", "run")))
    lost = (F.col("check") % F.char_length("run")).cast("int")
    return check.select(F.when(F.col("check") % one_in != 0, F.col("run")).otherwise(
        F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.char_length("run")))).alias("word"))


def word_counts(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for long and frequent enough words."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _paths(words: DataFrame) -> DataFrame:
    """The lower half of each word's way down both tries, one row for each letter.

    ``node`` is the letters before it, ``child`` the letters up to it, and ``ahead`` the next
    ones that a state will need.
    """
    sides = words.select("word_id", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "letters"))
    size = F.char_length("letters")
    places = sides.withColumn("at", F.explode(F.sequence(F.floor(size / 2).cast("int"), size - 1)))
    return places.select(
        "word_id", "side", "at", ((size + F.col("side")) / 2).cast("int").alias("first_edit"),
        F.xxhash64("side", F.substring("letters", F.lit(1), F.col("at"))).alias("node"),
        F.substring("letters", F.col("at") + 1, F.lit(1)).alias("letter"),
        F.xxhash64("side", F.substring("letters", F.lit(1), F.col("at") + 1)).alias("child"),
        F.substring("letters", F.col("at") + 2, F.lit(LEVELS)).alias("ahead"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` that differ by one edit, as ``word``, ``near`` and ``near_n``, both ways round.

    ``words`` has unique values of ``word`` and their counts ``n``.
    """
    known = materialize(words.select(F.monotonically_increasing_id().alias("word_id"), "word", "n"), "spelling_words")
    edges = materialize(_paths(known).select("node", "letter", "child").distinct(), "trie_edges")
    steps = edges.select("node", F.col("letter").alias("step"), F.col("child").alias("next"))

    # Both kinds of edit leave the same node: a replacement by another edge, a deletion by the
    # edge of the letter after it.  A word's last letter has none after it.
    following = F.substring("ahead", 1, 1)
    replaced = F.when(F.col("step") > F.col("letter"), F.struct(F.col("step").alias("put"), "ahead"))
    # Of equal letters in a row only the last is deleted, as the result is the same.
    onward = F.when(following == "", F.col("letter")).otherwise(following)
    deleted = F.when((F.col("letter") != following) & (F.col("step") == onward),
                     F.struct(F.lit("").alias("put"), F.substring("ahead", 2, LEVELS).alias("ahead")))
    states = _paths(known).where("at >= first_edit").join(steps, "node").select(
        "word_id", "side", "at", F.col("next").alias("node"), F.inline(F.array_compact(F.array(replaced, deleted))))
    for _ in range(LEVELS):
        states = states.withColumn("step", following).join(steps, ["node", "step"], "left").where(
            "next is not null or step = ''").select(
            "word_id", "side", "at", "put", F.coalesce("next", "node").alias("node"), F.substring("ahead", 2, LEVELS).alias("ahead"))

    # The letters after the last level are one edge: the edited word either is a word or not.
    letters = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))
    edited = states.join(known, "word_id").withColumn("letters", letters).withColumn(
        "edited", F.concat(F.substring("letters", F.lit(1), F.col("at")), "put",
                           F.substring("letters", F.col("at") + 2, F.char_length("letters"))))
    pairs = edited.select("word", "n", F.when(F.col("side") == 0, F.col("edited")).otherwise(F.reverse("edited")).alias("near")) \
        .distinct().join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.inline(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each round doubles the steps taken.  Counts at least double along a chain, so chains are short.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = materialize(now.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                          "spelling_roots")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the more frequent form that it probably stands for.

    ``words`` has unique values of ``word`` and their counts ``n``.  Returns ``word``, ``n``,
    ``n_near`` (words one edit away), ``form`` (the most frequent of them, ties to the first in
    code-point order, if it occurs at least ``ratio`` times as often; else null), ``form_n`` and
    ``root`` (where the chain of forms ends; the word itself if it has none).  An empty table
    gives an empty result.
    """
    words = materialize(words.select("word", "n"), "spelling_counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = materialize(
        words.join(best, "word", "left")
        .withColumn("fits", -F.col("best.order") >= F.col("n") * ratio)
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("fits"), F.col("best.near")).alias("form"),
                F.when(F.col("fits"), -F.col("best.order")).alias("form_n")), "spelling_forms")
    return found.join(_last_forms(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
