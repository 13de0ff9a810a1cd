"""Score documents with language models learned from the corpus itself.

Two models are fitted to all training documents.  The base model has a smoothed probability for
every word.  The main model is a weighted backoff automaton over byte n-grams, see
``automaton``; it also covers words that no training document has.

The vocabulary grows with the corpus, so it is never sent to the tasks whole.  Words that make up
more than one in ``COMMON_SHARE`` of all tokens are at most that many, and are broadcast; all
other words of a document find their counts by a join.  The automaton grows too: it is a written
table of n-grams, and the texts are read once for each block of ``GRAMS_AT_ONCE`` of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.automaton import MIX, Automaton, count_grams, normalized
from dairyspec.session import materialize, ship_package

COMMON_SHARE = 1_000_000
GRAMS_AT_ONCE = 2_000_000
SMOOTHING = 0.1
WORDS_AT_ONCE = 1_000_000
END_TOKEN = b"\n"  # no word holds white space


def _words(text: str | None) -> list[bytes]:
    """Lower-cased words between white space, then the end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END_TOKEN)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """``token`` (bytes) and its count ``n`` over all texts, end tokens included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             names=["token", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                seen.update(_words(text.as_py()))
                if len(seen) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def count_byte_grams(docs: DataFrame) -> DataFrame:
    """``code`` of every byte n-gram and its count ``n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (normalized(text.as_py()) for batch in batches for text in batch["text"])
        for codes, counts in count_grams(texts):
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def learn_automata(grams: DataFrame, blocks: int) -> Iterator[Automaton]:
    """The automaton of all contexts in ``grams``, in blocks that are read one after the other.

    Every context that a training text has is a state, however rare it is and however large the
    corpus.  Only the two-byte n-grams, at most 65,536, are part of every block.
    """
    def numbers(rows: DataFrame) -> list[np.ndarray]:
        return [column.to_numpy() for column in rows.select("code", "n").toArrow().columns]

    pairs = numbers(grams.groupBy(F.col("code").bitwiseAND(65535).alias("code")).agg(F.sum("n").alias("n")))
    last_two = F.shiftright("code", 8).bitwiseAND(65535)
    for block in range(blocks):
        inside = F.shiftright(last_two * MIX % 65536 * blocks, 16) == block
        yield Automaton(*numbers(grams.where(inside)), *pairs, block, blocks)


def _share_of_scores(rows: DataFrame, automaton: Automaton) -> DataFrame:
    """``row`` and what one block of the automaton adds to its ``score``."""
    model = rows.sparkSession.sparkContext.broadcast(automaton)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.score(normalized(text.as_py()) for text in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.float64())], names=["row", "score"])

    shares = materialize(rows.select("row", "text").mapInArrow(score, "row long, score double"), "score_shares")
    model.unpersist()
    return shares


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    grams_at_once: int = GRAMS_AT_ONCE) -> DataFrame:
    """One row per document with its log10 probability under both models.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    documents have), ``train_tokens``, ``base_score`` (word model) and ``score`` (automaton).
    A null or empty text has only its end.  Without training documents no token is known and
    every byte is equally likely.  Each row is scored by itself, also if its id is null or repeated.
    ``grams_at_once`` bounds what a task holds of the automaton and does not change the scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    training = training.select(F.col(text_col).alias("text"))
    vocabulary = materialize(count_words(training), "word_counts")
    n_tokens, n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rarest = SMOOTHING / (n_tokens + SMOOTHING * (n_words + 1))
    common = {bytes(row.token): math.log10((row.n + SMOOTHING) / SMOOTHING * rarest)
              for row in vocabulary.where(F.col("n") > n_tokens / COMMON_SHARE).collect()}
    grams = materialize(count_byte_grams(training), "byte_grams")
    blocks = max(1, -(-grams.count() // grams_at_once))
    automata = learn_automata(grams, blocks)
    model = spark.sparkContext.broadcast((common, next(automata)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, automaton = model.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            sizes, known, base, rare = [], [], [], []
            for text in texts:
                words = _words(text)
                found = [common.get(word) for word in words]
                others = Counter(word for word, weight in zip(words, found, strict=True) if weight is None)
                sizes.append(len(words))
                known.append(len(words) - others.total())
                base.append(math.fsum(weight for weight in found if weight is not None))
                rare.append([{"token": token, "times": times} for token, times in others.items()])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(automaton.score(map(normalized, texts)), pa.float64()),
                 pa.array(rare, pa.list_(pa.struct([("token", pa.binary()), ("times", pa.int64())])))],
                names=["row", "doc_id", "n_tokens", "common_tokens", "common_score", "score", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if blocks > 1:  # the texts are read again, and must keep their row numbers
        rows = materialize(rows, "numbered_documents")
    scored = materialize(rows.mapInArrow(
        score, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, common_tokens long, common_score double, "
               "score double, rare array<struct<token:binary,times:long>>"), "scored_documents")
    model.unpersist()
    shares = [scored.select("row", "score")]
    for automaton in automata:
        shares.append(_share_of_scores(rows, automaton))
    if blocks > 1:
        scored = scored.drop("score").join(reduce(DataFrame.union, shares).groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).select("row", "word.token", "word.times")
        .join(vocabulary.where(F.col("n") <= n_tokens / COMMON_SHARE), "token")
        .groupBy("row").agg(F.sum("times").alias("rare_tokens"),
                               F.sum(F.col("times") * F.log10((F.col("n") + SMOOTHING) / SMOOTHING)).alias("rare_gain")))
    unseen = F.col("n_tokens") - F.col("common_tokens")
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + unseen * math.log10(rarest) + F.coalesce("rare_gain", F.lit(0.0))).alias("base_score"), "score")
