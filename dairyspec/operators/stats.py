"""Group statistics behind the report figures: profiles, quartiles, densities, rank tests.

Order statistics and rank sums are computed from counts per distinct value, with
running totals split into value ranges, so a large group never has to be held or
sorted whole in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import rank_sum_p_udf
from .ranges import RANGE, suggest_ranges


def _list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


LARGE_GROUP = 100_000


def with_value_ranges(df: DataFrame, part, order: str, ranges: int) -> DataFrame:
    """Add ``_range`` from approximate quantiles of ``order`` within each large ``part`` group.

    Groups of up to ``LARGE_GROUP`` rows fit one task and stay whole, so the broadcast cut
    points do not grow with the number of small groups.
    """
    part = _list(part)
    if ranges <= 1:
        return df.withColumn(RANGE, F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(*part).agg(F.percentile_approx(order, probs, 10000).alias("_cuts"), F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > LARGE_GROUP).drop("_n")
    return (df.join(F.broadcast(cuts), on=part, how="left")
            .withColumn(RANGE, F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(order))), F.lit(0)))
            .drop("_cuts"))


def running_totals(df: DataFrame, part, order: str, cols: list[str], ranges: int | None = None,
                   prefix: str = "below_") -> DataFrame:
    """For each row, the sums of ``cols`` over rows with a smaller ``order`` in ``part``.

    Rows must be distinct in (part, order).  Sums run inside (part, range) and range
    offsets come from a table with one row per (part, range); by default the range
    count follows the optimizer's size estimate, one plain window for small inputs.
    """
    part = _list(part)
    if ranges is None:
        ranges = suggest_ranges(df)
    if ranges <= 1:
        w1 = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.coalesce(F.sum(c).over(w1), F.lit(0)).alias(f"{prefix}{c}") for c in cols])
    df = with_value_ranges(df, part, order, ranges)
    w = Window.partitionBy(*part, RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_loc_{c}") for c in cols])
    totals = df.groupBy(*part, RANGE).agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    earlier = Window.partitionBy(*part).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, RANGE, *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}")
                                          for c in cols])
    out = local.join(offsets, on=[*part, RANGE])
    return out.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in cols]).drop(RANGE)


def value_counts(long: DataFrame, keys, value: str = "value") -> DataFrame:
    """Counts per (keys, distinct value), NULL values skipped."""
    keys = _list(keys)
    return long.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def quartiles(counts: DataFrame, keys, value: str = "value", ranges: int | None = None,
              probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    ``counts`` holds (keys, value, c).  Quantile f sits at position (n-1)·f from 0; the
    two order statistics around it are found by their cumulative-count interval.
    Returns (keys, n, q0, q1, ...) with one column per requested probability.
    """
    keys = _list(keys)
    cum = running_totals(counts, keys, value, ["c"], ranges)
    sizes = counts.groupBy(*keys).agg(F.sum("c").alias("n"))
    targets = sizes.select(*keys, "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("qi", "f"))
    targets = targets.withColumn("h", (F.col("n") - 1) * F.col("f"))
    targets = targets.select("*", F.explode(F.array(F.floor("h"), F.ceil("h"))).alias("k")).dropDuplicates([*keys, "qi", "k"])
    hit = cum.join(F.broadcast(targets), on=keys).filter((F.col("below_c") <= F.col("k")) & (F.col("k") < F.col("below_c") + F.col("c")))
    stat = hit.groupBy(*keys, "n", "qi", "h").agg(
        F.min_by(value, "k").alias("v_lo"), F.max_by(value, "k").alias("v_hi"))
    stat = stat.withColumn("q", F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo")))
    wide = stat.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return wide


def box_statistics(long: DataFrame, keys, value: str = "value", ranges: int | None = None) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers, outlier count and mean per key group."""
    keys = _list(keys)
    counts = value_counts(long, keys, value)
    q = quartiles(counts, keys, value, ranges).select(*keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                                                     F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = counts.join(F.broadcast(q), on=keys)
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    agg = fenced.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col(value) >= lo_f, F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= hi_f, F.col(value))).alias("whisker_high"),
        F.sum(F.when((F.col(value) < lo_f) | (F.col(value) > hi_f), F.col("c")).otherwise(0)).alias("outliers"),
        (F.sum(F.col("c") * F.col(value)) / F.sum("c")).alias("mean"))
    return agg.select(*keys, F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("long"), "mean")


def density_profile(long: DataFrame, keys, value: str = "value", points: int = 512, ranges: int | None = None) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values over each group's range.

    Bandwidth 0.9·min(sd, IQR/1.34)·n^(-1/5), with the sd alone when that minimum is 0
    (then |value| for a constant group, then 1).  Groups under two values are dropped.
    The kernel sum runs over distinct values weighted by their counts.  One row
    per group is broadcast, so groups should be few (report groups).
    """
    keys = _list(keys)
    counts = value_counts(long, keys, value)
    q = quartiles(counts, keys, value, ranges).select(*keys, (F.col("q2") - F.col("q0")).alias("iqr"))
    moments = long.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    g = moments.join(q, on=keys).filter(F.col("n") >= 2)
    base = F.least(F.col("sd"), F.col("iqr") / 1.34)
    base = F.when(base > 0, base).when(F.col("sd") > 0, F.col("sd")).when(F.abs("lo") > 0, F.abs("lo")).otherwise(F.lit(1.0))
    g = g.withColumn("bw", 0.9 * base * F.pow(F.col("n").cast("double"), -0.2))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    g = g.select(*keys, "n", "bw", "lo", step.alias("step"))
    types = dict(counts.dtypes)
    schema = ", ".join([*[f"`{k}` {types[k]}" for k in keys], "kernels array<double>"])

    def kernel_sums(batches):
        held: dict = {}
        for table in batches:
            for key, part in table.groupby(keys, sort=False, dropna=False):
                x = part["lo"].iloc[0] + np.arange(points) * part["step"].iloc[0]
                z = (x - part[value].to_numpy(float)[:, None]) / part["bw"].iloc[0]
                held[key] = held.get(key, 0.0) + part["c"].to_numpy(float) @ np.exp(-0.5 * z * z)
        for key, kernels in held.items():
            yield pd.DataFrame([[*key, kernels.tolist()]], columns=[*keys, "kernels"])

    # A task sends one vector of ``points`` sums per group, however many values it read.
    summed = counts.join(F.broadcast(g), on=keys).select(*keys, value, "c", "bw", "lo", "step").mapInPandas(kernel_sums, schema)
    summed = summed.select(*keys, F.posexplode("kernels").alias("at", "kernel")).groupBy(*keys, "at").agg(F.sum("kernel").alias("kernel"))
    return summed.join(F.broadcast(g), on=keys).select(
        *keys, (F.col("at") + 1).alias("point"), (F.col("lo") + F.col("at") * F.col("step")).alias("x"),
        (F.col("kernel") / (F.col("n") * F.col("bw") * math.sqrt(2 * math.pi))).alias("density"))


def pairwise_rank_sum(long: DataFrame, family, group: str, levels: list[str], value: str = "value",
                      ranges: int | None = None) -> DataFrame:
    """Two-sided rank-sum test for every pair of groups that both have values.

    ``long`` holds (family..., group, value).  One pass counts each distinct value per
    group; running totals give, for each value, how many values of each group lie
    below it; each pair's U and tie term are sums over distinct values.  Pairs are
    ordered as in ``levels`` (group_a before group_b).
    """
    family = _list(family)
    k = len(levels)
    present = long.filter(F.col(value).isNotNull() & F.col(group).isin(*levels))
    counts = present.groupBy(*family, value).agg(
        *[F.count_if(F.col(group) == lv).alias(f"c{i}") for i, lv in enumerate(levels)])
    cum = running_totals(counts, family, value, [f"c{i}" for i in range(k)], ranges)
    pairs = [(a, b) for a in range(k) for b in range(a + 1, k)]

    # All pairs are summed side by side, so a distinct value stays one row.
    def u(a, b):
        return f"sum(c{a} * (below_c{b} + c{b} / 2D))"

    def ties(a, b):
        return f"sum(pow(double(c{a} + c{b}), 3) - (c{a} + c{b}))"

    sums = cum.groupBy(*family).agg(*[F.expr(f"sum(c{i})").alias(f"n{i}") for i in range(k)],
                                    *[F.expr(e(a, b)).alias(f"{e.__name__}_{a}_{b}") for a, b in pairs for e in (u, ties)])
    per_pair = sums.select(*family, F.expr("inline(array(" + ", ".join(
        f"named_struct('ia', {a}, 'ib', {b}, 'n_a', n{a}, 'n_b', n{b}, 'u', u_{a}_{b}, 'ties', ties_{a}_{b})" for a, b in pairs) + "))"))
    per_pair = per_pair.filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
    names = F.array(*[F.lit(lv) for lv in levels])
    tested = per_pair.select(
        *family, F.element_at(names, F.col("ia") + 1).alias("group_a"), F.element_at(names, F.col("ib") + 1).alias("group_b"),
        F.col("n_a").cast("long"), F.col("n_b").cast("long"), F.col("u").cast("double"),
        rank_sum_p_udf("u", "n_a", "n_b", "ties").alias("p"))
    return bh_adjust(tested, family, "p")


def bh_adjust(df: DataFrame, family, p: str = "p", out: str = "p_adj") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each family of tests.

    adj_i = min(1, min over j >= i of m·p_j / j) over the m defined p-values in
    ascending order; a NULL or NaN p stays NULL.  A family is the tests of one
    variable, a bounded set of pairs.
    """
    family = _list(family)
    ok = F.col(p).isNotNull() & ~F.isnan(p)
    defined = df.filter(ok)
    m = Window.partitionBy(*family)
    asc = Window.partitionBy(*family).orderBy(F.col(p).asc())
    ranked = defined.withColumn("_m", F.count(F.lit(1)).over(m)).withColumn("_i", F.row_number().over(asc))
    tail = Window.partitionBy(*family).orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    adj = ranked.withColumn(out, F.least(F.lit(1.0), F.min(F.col("_m") * F.col(p) / F.col("_i")).over(tail)))
    undefined = df.filter(~ok | F.col(p).isNull()).withColumn(p, F.lit(None).cast("double")).withColumn(out, F.lit(None).cast("double"))
    return adj.drop("_m", "_i").unionByName(undefined)


def p_value_cells(tests: DataFrame, family, levels: list[str], members: list[str], fmt: str = "%.4f/%.4f") -> DataFrame:
    """Lower-triangle cells 'raw/adjusted' for every pair of levels of each member of ``family``;
    'NA/NA' without a test."""
    family = _list(family)
    spark = tests.sparkSession
    grid = spark.createDataFrame([(levels[b], levels[a], a, b) for a in range(len(levels)) for b in range(a + 1, len(levels))],
                                 "row_group string, col_group string, ia int, ib int")
    fams = spark.createDataFrame([(member,) for member in members], tests.select(*family).schema)
    cells = fams.crossJoin(F.broadcast(grid))
    t = tests.select(*family, F.col("group_a").alias("col_group"), F.col("group_b").alias("row_group"), "p", "p_adj")
    joined = cells.join(t, on=[*family, "row_group", "col_group"], how="left")
    cell = F.when(F.col("p").isNull() | F.col("p_adj").isNull(), F.lit("NA/NA")).otherwise(F.format_string(fmt, "p", "p_adj"))
    return joined.select(*family, "row_group", "col_group", cell.alias("cell"))


def profile(long: DataFrame, keys, value: str = "value") -> DataFrame:
    """n, mean, sample sd (NULL below two values) and mean ± sd per key group."""
    keys = _list(keys)
    agg = long.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    return agg.select(*keys, F.col("n").cast("long"), "mean", sd.alias("sd"),
                      (F.col("mean") - sd).alias("low"), (F.col("mean") + sd).alias("high"))
