"""Phrases whose words keep company: the best collocations of each language.

A phrase is cut in two at each place between its words, and scores by how often its parts
occur together rather than apart.  Phrases grow word by word, best first: the counts of a
phrase bound the score of everything that contains it, so only those are grown whose bound
reaches the score that is still of interest.  That score starts at what the best pairs of
words suggest.  It goes down for the languages in which too few phrases survive, until their
best phrases are settled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dairyspec.llm.skew import in_blocks
from dairyspec.llm.text import words_between
from dairyspec.session import materialize

# Pieces end at these, words at blanks and tabs.
PIECE_ENDS = ".,;:!?\x0B\x0C\x0D\n"
WORDS = ["w1", "w2", "w3", "w4"]
BROADCAST_ROWS = 500_000
EXACT = "decimal(38,0)"  # counts times constants may pass 64 bits


def word_places(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang`` and each word with the up to three that follow it in its piece, ``w1`` to ``w4``."""
    # One translation leaves one kind of end each, and splitting at a single character is quick.
    plain = F.translate(text_col, string.ascii_uppercase + PIECE_ENDS + "\t", string.ascii_lowercase + "\n" * len(PIECE_ENDS) + " ")
    pieces = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.explode(words_between(plain, "\n")).alias("piece"))
    words = pieces.select("lang", words_between(F.col("piece"), " ").alias("words")).where(F.size("words") > 0)
    shifted = [F.col("words"), *[F.slice("words", k, F.size("words")) for k in (2, 3, 4)]]
    return words.select("lang", F.inline(F.arrays_zip(*[c.alias(w) for c, w in zip(shifted, WORDS, strict=True)])))


def share(together: str, first: str, rest: str) -> Column:
    """floor(2,000,000 · together / (first + rest)): a million if the parts never occur apart."""
    return F.expr(f"cast(cast({together} as {EXACT}) * 2000000 div (cast({first} as {EXACT}) + cast({rest} as {EXACT})) as long)")


def _joined(rows: DataFrame, counts: DataFrame, first: int, words: int, name: str) -> DataFrame:
    """``rows`` with the count of their ``words`` words from number ``first`` on as ``name``."""
    names = WORDS[first: first + words]
    return rows.join(counts.select("lang", *[F.col(w).alias(n) for w, n in zip(WORDS, names)], F.col("a").alias(name)), ["lang", *names])


def _scored(grown: DataFrame, shorter: list[DataFrame]) -> DataFrame:
    """Phrases of one length with their lowest-scoring cut, and the bound of all that contain them.

    ``shorter`` has the counts of the phrases of 1, 2, ... words.  A longer phrase occurs at
    most as often as this one, and so does the part of it that this one's cut leaves open.
    """
    size = len(shorter) + 1
    rows = grown
    for k in range(1, size):
        rows = _joined(rows, shorter[k - 1], 0, k, f"l{k}")
        rows = _joined(rows, shorter[size - k - 1], k, size - k, f"r{k}")
    cuts = F.array_min(F.array(*[F.struct(share("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("cut"),
                                          F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, size)]))
    forward = F.least(*[share("a", f"l{k}", "a") for k in range(1, size)], F.lit(1_000_000))
    backward = F.least(*[share("a", "a", f"r{k}") for k in range(1, size)], F.lit(1_000_000))
    return rows.select("lang", *WORDS[:size], "a", cuts.alias("best"), F.greatest(forward, backward).alias("bound")).select(
        "lang", *WORDS[:size], "a", "best.l", "best.r", "best.score", "bound")


def _grow(places: DataFrame, chosen: DataFrame, size: int, min_count: int) -> DataFrame:
    """Counts of the phrases one word longer that contain a chosen phrase of ``size`` words.

    The chosen phrases are broadcast in blocks of bounded size.  A longer phrase with both of
    its parts chosen is counted for the first part only.
    """
    def holds(at: int, block: DataFrame) -> DataFrame:
        return block.select("lang", *[F.col(WORDS[k]).alias(WORDS[at + k]) for k in range(size)], F.lit(True).alias(f"from{at}"))

    longer = WORDS[: size + 1]
    keyed = chosen.select("lang", *WORDS[:size]).withColumn("key", F.xxhash64("lang", *WORDS[:size]))
    rows = places.select("lang", *longer).where(F.col(longer[-1]).isNotNull())
    found = []
    for block in in_blocks(keyed, "key", BROADCAST_ROWS):
        near = rows
        for at in (0, 1):
            near = near.join(F.broadcast(holds(at, block)), ["lang", *WORDS[at:at + size]], "left")
        found.append(near.where("from0 or from1").groupBy("lang", *longer).agg(F.count("*").alias("a")))
    # A phrase met in two blocks has its whole count in both.
    return reduce(DataFrame.unionByName, found).groupBy("lang", *longer).agg(F.max("a").alias("a")).where(F.col("a") >= min_count)


def _surviving(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """``phrases`` that no phrase one word longer contains at least 80% of the time."""
    size = sum(w in phrases.columns for w in WORDS)
    text = F.concat_ws(" ", *WORDS[:size]).alias("phrase")
    kept = phrases.select("lang", text, "a", "l", "r", "score")
    if longer is None:
        return kept
    inside = longer.select("lang", "a", F.explode(F.array(
        F.concat_ws(" ", *WORDS[:size]), F.concat_ws(" ", *WORDS[1:size + 1]))).alias("phrase"))
    most = inside.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    return kept.join(most, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.col("most").cast(EXACT) * 100 < F.col("a").cast(EXACT) * 80)).drop("most")


def _limits(pairs: DataFrame, langs: DataFrame, rank: int) -> DataFrame:
    """Each language's score at ``rank`` among its pairs of words; 0 if it has fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    at = pairs.select("lang", "score", F.row_number().over(order).alias("place")).where(F.col("place") <= rank)
    return langs.join(at.where(F.col("place") == rank).select("lang", F.col("score").alias("floor")), "lang", "left").fillna(0, ["floor"])


def _within(phrases: DataFrame, limits: DataFrame, column: str) -> DataFrame:
    return phrases.join(F.broadcast(limits), "lang").where(F.col(column) >= F.col("floor")).drop("floor")


def best_phrases(docs: DataFrame, top: int = 2000, min_count: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` best phrases of two to four words of each language.

    Words end at blanks, and phrases do not cross line ends or ``.,;:!?``.  Phrases that occur
    fewer than ``min_count`` times do not count, nor do those that are mostly part of a longer
    one.  Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts at the lowest-scoring cut, the language's word count ``n`` and the
    ``score``.  Null and empty texts have no words; an empty table gives an empty result.
    """
    places = word_places(docs, text_col, lang_col)
    counted = materialize(places.groupBy("lang", "w1", "w2").agg(F.count("*").alias("a")), "word_pairs")
    words = counted.groupBy("lang", "w1").agg(F.sum("a").alias("a"))
    totals = materialize(words.groupBy("lang").agg(F.sum("a").alias("n")), "language_sizes")
    words = materialize(words.where(F.col("a") >= min_count), "frequent_words")
    pair_counts = counted.where(F.col("w2").isNotNull() & (F.col("a") >= min_count))
    pairs = materialize(_scored(pair_counts, [words]), "frequent_pairs")
    pair_counts = pairs.select("lang", "w1", "w2", "a")

    settled, open_langs, rank = [], totals.select("lang"), top
    while not open_langs.isEmpty():
        rank *= 2
        limits = materialize(_limits(pairs, open_langs, rank), "phrase_limits")
        near = _within(pairs, limits, "bound")
        threes = materialize(_scored(_grow(places, near, 2, min_count), [words, pair_counts]), "phrases_of_three")
        three_counts = threes.select("lang", "w1", "w2", "w3", "a")
        fours = materialize(_scored(_grow(places, _within(threes, limits, "bound"), 3, min_count),
                                    [words, pair_counts, three_counts]), "phrases_of_four")
        found = materialize(reduce(DataFrame.unionByName, [
            _within(_surviving(phrases, longer), limits, "score")
            for phrases, longer in ((pairs, threes), (threes, fours), (fours, None))]), "surviving_phrases")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        done = limits.join(enough, "lang", "left").where((F.col("floor") == 0) | (F.col("found") >= top)).select("lang")
        done = materialize(done, "settled_languages")
        settled.append(found.join(F.broadcast(done), "lang"))
        open_langs = materialize(open_langs.join(done, "lang", "left_anti"), "open_languages")
    if not settled:
        settled = [_surviving(pairs, None)]
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.unionByName, settled).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
