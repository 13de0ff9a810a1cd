"""Cleaning: missing-value profile, imputation within days in milk, filters and recodes.

The imputation order follows the study: interpolation within the group, then the group
mean, then the column mean; only after that are rows filtered, so imputation sees rows
that the filters later remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.buckets import lead_time_bucket, nan_to_null, parity_bucket, present
from ..session import materialize
from .ranges import RANGE, suggest_ranges, with_order_ranges

IMPUTED = ["milkweightlbs", "cells"]
UNGROUPED_PARTS = 200
REPORT_COVARIATES = ["disease", "disease_in", "milkweightlbs", "parity", "cells", "conductivity"]


def null_profile(df: DataFrame) -> DataFrame:
    """Row count and missing count (NULL, and NaN in floating columns) of every column.

    One aggregate pass counts the present values of every column (missing = rows -
    present); the single result row is unpivoted.  The aggregate is written as one SQL
    string because the table is wide.
    """
    fields = df.schema.fields
    exprs = ["count(1) AS `__rows`"]
    for i, f in enumerate(fields):
        value = f"`{f.name}`"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = f"nanvl({value}, NULL)"
        exprs.append(f"count({value}) AS m{i}")
    wide = df.selectExpr(*exprs)
    pairs = ", ".join(f"named_struct('column_name', '{f.name}', 'present', m{i})" for i, f in enumerate(fields))
    return wide.selectExpr("CAST(`__rows` AS BIGINT) AS rows", f"inline(array({pairs}))").select(
        "column_name", "rows", (F.col("rows") - F.col("present")).cast("long").alias("missing"))


def interpolate_by_group(df: DataFrame, cols: list[str] = IMPUTED, by: str = "dim",
                         order: str = "sample_id", ranges: int | None = None) -> DataFrame:
    """Linear fill by row position within each ``by`` group, rows ordered by ``order``.

    A gap between present values lies on the straight line between its neighbours;
    trailing gaps repeat the last value; leading gaps stay NULL; present values never
    change; rows with NULL ``by`` are returned as they are.  With ``ranges`` > 1 the
    order is split into ranges so a large group is spread over many tasks: positions and
    the nearest present neighbours are carried across ranges through a per-range table.
    By default the range count follows the optimizer's size estimate of ``df``.
    """
    if ranges is None:
        ranges = suggest_ranges(df)
    if ranges <= 1:
        return _interpolate_single(df, cols, by, order)
    keyed = df.filter(F.col(by).isNotNull())
    unkeyed = df.filter(F.col(by).isNull())
    keyed = with_order_ranges(keyed, order, ranges)

    w = Window.partitionBy(by, RANGE).orderBy(order)
    local = keyed.withColumn("_rn", F.row_number().over(w))
    counts = local.groupBy(by, RANGE).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    pos = local.join(offsets, on=[by, RANGE]).withColumn("_pos", F.col("_off") + F.col("_rn")).drop("_rn", "_off")

    def point(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v")))

    upto = Window.partitionBy(by, RANGE).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    downto = Window.partitionBy(by, RANGE).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        pos = (pos.withColumn(f"_prev_{c}", F.last(point(c), ignorenulls=True).over(upto))
                  .withColumn(f"_next_{c}", F.last(point(c), ignorenulls=True).over(downto)))

    # Nearest present value in earlier and later ranges, from one row per (group, range).
    summary_aggs = []
    for c in cols:
        summary_aggs += [F.min(point(c)).alias(f"_first_{c}"), F.max(point(c)).alias(f"_last_{c}")]
    summary = pos.groupBy(by, RANGE).agg(*summary_aggs)
    earlier = Window.partitionBy(by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(by).orderBy(F.col(RANGE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(by, RANGE, *[
        e for c in cols for e in (
            F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_cprev_{c}"),
            F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_cnext_{c}"))])
    pos = pos.join(carry, on=[by, RANGE])

    out = pos
    for c in cols:
        prev = F.coalesce(F.col(f"_prev_{c}"), F.col(f"_cprev_{c}"))
        nxt = F.coalesce(F.col(f"_next_{c}"), F.col(f"_cnext_{c}"))
        line = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(prev.isNull(), F.lit(None).cast("double"))
                  .when(nxt.isNull(), prev["v"])
                  .otherwise(line))
        out = out.withColumn(c, filled.cast("double"))
    out = out.select(*df.columns)
    return out.unionByName(unkeyed)


def _interpolate_single(df: DataFrame, cols: list[str], by: str, order: str) -> DataFrame:
    """The same fill with one window per group (for groups that fit one task)."""
    # Rows without a group keep their values, so they need not meet in one task.
    apart = F.when(F.col(by).isNull(), F.pmod(F.xxhash64(order), F.lit(UNGROUPED_PARTS)))
    df_columns, df = df.columns, df.withColumn("_apart", apart)
    w = Window.partitionBy(by, "_apart").orderBy(order)
    pos = df.withColumn("_pos", F.row_number().over(w))

    def point(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v")))

    upto = Window.partitionBy(by, "_apart").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    downto = Window.partitionBy(by, "_apart").orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = pos
    for c in cols:
        prev = F.last(point(c), ignorenulls=True).over(upto)
        out = out.withColumn(f"_prev_{c}", prev)
    for c in cols:
        out = out.withColumn(f"_next_{c}", F.last(point(c), ignorenulls=True).over(downto))
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        line = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        filled = (F.when(F.col(by).isNull() | F.col(c).isNotNull(), F.col(c))
                  .when(prev.isNull(), F.lit(None).cast("double"))
                  .when(nxt.isNull(), prev["v"])
                  .otherwise(line))
        out = out.withColumn(c, filled.cast("double"))
    return out.select(*df_columns)


def fill_group_mean(df: DataFrame, cols: list[str] = IMPUTED, by: str = "dim") -> DataFrame:
    """Fill remaining NULLs with the mean of the same ``by`` group; NULL groups untouched.

    The means are broadcast: groups are whole days in milk, of which a lactation has some hundred.
    """
    means = df.filter(F.col(by).isNotNull()).groupBy(by).agg(*[F.avg(c).alias(f"_gm_{c}") for c in cols])
    joined = df.join(F.broadcast(means), on=by, how="left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_gm_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def fill_global_mean(df: DataFrame, cols: list[str] = IMPUTED) -> DataFrame:
    """Fill remaining NULLs with the mean of the whole column (one-row broadcast join)."""
    means = df.agg(*[F.avg(c).alias(f"_cm_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_cm_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def impute(df: DataFrame, cols: list[str] = IMPUTED, by: str = "dim", order: str = "sample_id",
           ranges: int | None = None) -> DataFrame:
    """Interpolation within the group, then the group mean, then the column mean.

    Each mean is taken over the result of the step before, so the interpolated table, which is
    as narrow as ``df``, is written once and read again for them.
    """
    interpolated = materialize(interpolate_by_group(df, cols, by, order, ranges), "interpolated")
    return fill_global_mean(fill_group_mean(interpolated, cols, by), cols)


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` are all present (not NULL, not NaN)."""
    cond = None
    for c in cols:
        ok = present(c)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def binary_outcome(df: DataFrame, disease: str = "disease") -> DataFrame:
    """Rows with disease 0 or 1, the two outcomes the models compare."""
    return df.filter(F.col(disease).isin(0, 1))


def log2_positive(c: str = "cells"):
    """Base-2 logarithm, NULL at or below 0 and for NULL or NaN input."""
    x = F.col(c)
    return F.when(present(c) & (x > 0), F.log2(x))


def clean_samples(wide: DataFrame, ranges: int | None = None, keep: list[str] | None = None,
                  extra: dict | None = None, impute_values: bool = True) -> DataFrame:
    """Imputed, filtered, recoded sample rows ready for cohort building.

    Imputation runs on a narrow projection (sample_id, dim, yield, cell count) over all
    rows; the filtered rows are joined back to it, so the windows never carry spectra.
    Output: sample_id, dim, disease, disease_in, milkweightlbs, cells, parity (text
    class), totalfa, lactose, protein, time_group, then the ``keep`` columns unchanged
    and the ``extra`` named expressions (such as a packed band array) evaluated on the
    wide rows before the join, so only one array column travels instead of hundreds.
    Callers that use neither yield nor cell count may skip the imputation
    (``impute_values=False``); it never changes which rows are kept.
    """
    base = ["sample_id", "dim", "disease", "disease_in", "parity", "totalfa", "lactose", "protein"]
    keep = keep or []
    extra = extra or {}
    rows = binary_outcome(wide.filter(F.col("parity").isNotNull())).select(
        *base, *[F.col(f"`{c}`") for c in keep], *[e.alias(n) for n, e in extra.items()])
    if impute_values:
        narrow = wide.select("sample_id", "dim", *[nan_to_null(c).alias(c) for c in IMPUTED])
        imputed = impute(narrow, ranges=ranges).select("sample_id", *IMPUTED)
        # The optimizer counts an array as one value.  Left alone, it takes the spectra for a small
        # table and sends them all through the driver to broadcast them.
        joined = rows.hint("merge").join(imputed, on="sample_id", how="inner")
    else:
        joined = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in IMPUTED])
    return joined.select(
        "sample_id", "dim", "disease", "disease_in", "milkweightlbs", "cells",
        parity_bucket("parity").alias("parity"), "totalfa", "lactose", "protein",
        lead_time_bucket().alias("time_group"), *[F.col(f"`{c}`") for c in keep], *extra.keys())


def bucket_counts(clean: DataFrame) -> DataFrame:
    """Rows per lead-time bucket, ranked by count descending then label."""
    counts = clean.groupBy("time_group").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("time_group").asc())
    return counts.select("time_group", "n", F.row_number().over(w).cast("int").alias("rank"))
