"""Joins and groupings whose keys may hold a large share of all rows.

A group is hot when it holds more than one row in ``HOT_SHARE`` of the total.  There are
fewer than ``HOT_SHARE`` such groups whatever the table's size, so their keys always fit a
broadcast.  A hot group's rows are spread over salts, each with about as many rows as the
largest group that is not hot.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def hot_groups(groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Key and salt count of the groups that hold more than 1/HOT_SHARE of ``total`` rows."""
    limit = max(total // HOT_SHARE, 1)
    return groups.where(F.col(size) > limit).select(key, F.ceil(F.col(size) / limit).cast("int").alias("salts"))


def salted(rows: DataFrame, hot: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with a ``salt``: 0 outside hot groups, else dealt by the hash of ``spread``."""
    return rows.join(F.broadcast(hot), key, "left").withColumn(
        "salt", F.coalesce(F.pmod(F.xxhash64(spread), F.col("salts")).cast("int"), F.lit(0)))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per group, with hot groups split over salts.

    ``groups`` is unique by ``key`` and carries the group's row count in ``size``.
    """
    hot = hot_groups(groups, key, size, total)
    copies = groups.join(F.broadcast(hot), key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))).drop("salts")
    return salted(rows, hot, key, spread).drop("salts").join(copies, [key, "salt"]).drop("salt")


def without(rows: DataFrame, dropped: DataFrame, key: str | list[str], most: int = 1_000_000) -> DataFrame:
    """``rows`` whose key is not in ``dropped``; rows without a key stay.

    A written table of up to ``most`` dropped keys is broadcast, so that the rows need not move.
    """
    return rows.join(F.broadcast(dropped) if dropped.count() <= most else dropped, key, "left_anti")


def in_blocks(keys: DataFrame, key: str, rows: int) -> Iterator[DataFrame]:
    """Split a table of distinct keys by hash into blocks of about ``rows`` rows, so that each
    block can be broadcast however large the table is."""
    blocks = max(1, -(-keys.count() // rows))
    for block in range(blocks):
        yield keys.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)
