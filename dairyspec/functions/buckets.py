"""Category expressions: outcome codes, parity classes and lead-time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modelling lead-time buckets for cases, earliest first; controls are 'healthy'.
CASE_BUCKETS = [">10", "10-8", "7-6", "5-4", "3", "2", "1", "0"]
# Report groups in display order: controls first, then the case buckets.
REPORT_GROUPS = ["healthy"] + CASE_BUCKETS
# Parity classes used as model features.
PARITY_LEVELS = ["1", "2", "2+"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parity_bucket(parity="parity") -> Column:
    """'1', '2', or '2+' for lactations above 2; other values as integer text."""
    p = _col(parity)
    return F.when(p > 2, F.lit("2+")).otherwise(p.cast("bigint").cast("string"))


def lead_time_bucket(disease="disease", disease_in="disease_in") -> Column:
    """Modelling bucket: 'healthy' for code 0; cases by days to diagnosis, else '0'.

    Days above 10 are '>10', 8-10 '10-8', 6-7 '7-6', 4-5 '5-4' and exactly 3, 2 or 1 give
    that digit.  Anything else (0, negative, a fraction between ranges, missing) is '0'.
    """
    d = _col(disease_in)
    return (
        F.when(_col(disease) == 0, F.lit("healthy"))
        .when(d > 10, F.lit(">10"))
        .when((d >= 8) & (d <= 10), F.lit("10-8"))
        .when((d >= 6) & (d <= 7), F.lit("7-6"))
        .when((d >= 4) & (d <= 5), F.lit("5-4"))
        .when(d == 3, F.lit("3"))
        .when(d == 2, F.lit("2"))
        .when(d == 1, F.lit("1"))
        .otherwise(F.lit("0"))
    )


def report_bucket(disease_in="disease_in") -> Column:
    """Report group from days to diagnosis alone; unlisted values give NULL.

    +Infinity is 'healthy', 10 < d <= 30 '>10', 8-10 '10-8', 6-7 '7-6', 4-5 '5-4' and
    exactly 3, 2, 1 or 0 that digit.
    """
    d = _col(disease_in)
    return (
        F.when(d == F.lit(float("inf")), F.lit("healthy"))
        .when((d > 10) & (d <= 30), F.lit(">10"))
        .when((d >= 8) & (d <= 10), F.lit("10-8"))
        .when((d >= 6) & (d <= 7), F.lit("7-6"))
        .when((d >= 4) & (d <= 5), F.lit("5-4"))
        .when(d == 3, F.lit("3"))
        .when(d == 2, F.lit("2"))
        .when(d == 1, F.lit("1"))
        .when(d == 0, F.lit("0"))
    )


def level_order(c, levels: list[str]) -> Column:
    """1-based position of a value in ``levels``; NULL for unlisted values."""
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, _col(c)), F.lit(0)).cast("int")


def outcome_label(disease="disease") -> Column:
    """'Disease' for code 1, 'Health' for every other present code."""
    d = _col(disease)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d == 1, F.lit("Disease")).otherwise(F.lit("Health"))


def present(c) -> Column:
    """True when a value is neither NULL nor NaN (+Infinity counts as present)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
