"""Ordered work over groups that may be very large.

A window partitioned only by a group key sends the whole group to one task.  When one
key may hold a large share of the rows, the helpers here split the order into ranges,
work inside each (key, range) and carry offsets or boundary values across ranges
through a small per-range table.  The result equals the unsplit window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def suggest_ranges(df: DataFrame, bytes_per_range: int = 256 << 20, most: int = 1024) -> int:
    """Number of order ranges for ``df`` from the optimizer's size estimate (no job runs).

    Small inputs get one range (a plain window); large ones one range per
    ``bytes_per_range`` of estimated input, at most ``most``.
    """
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return 1
    return int(max(1, min(most, size // bytes_per_range)))


def with_order_ranges(df: DataFrame, order: str, ranges: int, rel_error: float = 1e-3) -> DataFrame:
    """Add ``_range`` from approximate quantiles of a numeric ``order`` column.

    Only ``ranges - 1`` boundaries reach the driver.  With one range everything is 0.
    """
    if ranges <= 1:
        return df.withColumn(RANGE, F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(x for x in df.approxQuantile(order, probs, rel_error) if x is not None))
    if not cuts:
        return df.withColumn(RANGE, F.lit(0))
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return df.withColumn(RANGE, F.size(F.filter(arr, lambda b: b < F.col(order).cast("double"))))


def with_hash_ranges(df: DataFrame, unit: str, ranges: int) -> DataFrame:
    """Add ``_range`` from a uniform [0, 1) column, whose ranges are equal in expectation."""
    return df.withColumn(RANGE, F.least(F.floor(F.col(unit) * ranges).cast("int"), F.lit(ranges - 1)))


def exact_position(df: DataFrame, keys, order: list[Column | str], ranged: bool = True,
                   out: str = "position") -> DataFrame:
    """1-based position of each row within its key group under ``order``.

    ``df`` must carry ``_range`` consistent with the order (lower ranges sort first).
    Rows are numbered within (key, range); range offsets come from a small count table.
    """
    keys = _as_list(keys)
    if not ranged:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w))
    w = Window.partitionBy(*keys, RANGE).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(w))
    counts = local.groupBy(*keys, RANGE).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return (local.join(offsets, on=[*keys, RANGE], how="inner")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off"))


def group_sizes(df: DataFrame, keys, out: str = "group_size") -> DataFrame:
    """Attach the row count of each key group (one aggregate joined back).

    The keys name groups such as resamples and repeats, whose number is set by the
    configuration; the size table is broadcast so a large group is never gathered by
    the join.
    """
    keys = _as_list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return df.join(F.broadcast(sizes), on=keys, how="inner")
