"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairyspec.session import materialize

SALTS = 16


def _with_minimum(links: DataFrame, minima: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with the minimum of ``a``; a much-linked ``a`` is spread over salts."""
    copies = minima.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(copies.hint("merge"), ["a", "salt"]).drop("salt")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link has.

    ``links`` has the columns ``src`` and ``dst``.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest of them all.  The links end as stars
    around the smallest nodes, after a number of rounds that grows with the logarithm of the
    longest path.  Every round is written to the shared checkpoint folder.
    """
    def directed(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).where("a > b").distinct()

    now = materialize(directed(links), "links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        minima = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = _with_minimum(both, minima).where("b > a").select(F.col("b").alias("src"), F.col("low").alias("dst"))
        smaller = directed(larger)
        minima = smaller.groupBy("a").agg(F.min("b").alias("low"))
        onward = _with_minimum(smaller, minima)
        now = materialize(directed(
            onward.select(F.col("b").alias("src"), F.col("low").alias("dst"))
            .union(onward.select(F.col("a").alias("src"), F.col("low").alias("dst")))), "links")
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
