"""Cohorts and resampling: matched controls, size gate, balanced draws, folds, shuffles.

Every random choice is a seeded hash draw, so results do not depend on partitioning.
Ranked selections (k-of-n draws, fold assignment) number rows within
(group, hash range) and add per-range offsets, so a very large group is spread over
many tasks instead of being sorted in one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import CASE_BUCKETS
from ..functions.draws import draw
from .ranges import RANGE, exact_position, group_sizes, suggest_ranges, with_hash_ranges

MEMBER = ["time_group", "sample_id", "label", "dim"]


def ranked(df: DataFrame, keys: list[str], seed: int, purpose: str, ranges: int | None = None,
           out: str = "position") -> DataFrame:
    """1-based random position of each row within its key group."""
    if ranges is None:
        ranges = suggest_ranges(df)
    u = df.withColumn("_u", draw(seed, purpose, *keys, "sample_id"))
    u = with_hash_ranges(u, "_u", ranges) if ranges > 1 else u.withColumn(RANGE, F.lit(0))
    pos = exact_position(u, keys, [F.col("_u"), F.col("sample_id")], ranged=ranges > 1, out=out)
    return pos.drop("_u", RANGE)


def fold_of(position: str, size: str, k: int):
    """Fold 1..k of a 1-based position among ``size`` rows; the first n mod k folds get one more."""
    pos, n = F.col(position), F.col(size)
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((pos - big - 1) / q) + 1).cast("int")


def matched_cohorts(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Per case bucket: every case plus one control per distinct dim among its cases.

    The control of a dim is the healthy row with the smallest draw, shared by all
    buckets (a control may serve several).  A dim without healthy rows adds nothing.
    """
    cases = clean.filter(F.col("time_group") != "healthy").select(
        "time_group", "sample_id", F.lit(1).alias("label"), "dim")
    healthy = clean.filter(F.col("time_group") == "healthy").filter(F.col("dim").isNotNull())
    pick = healthy.groupBy("dim").agg(F.min_by("sample_id", draw(seed, "control", "sample_id")).alias("sample_id"))
    case_dims = cases.filter(F.col("dim").isNotNull()).select("time_group", "dim").distinct()
    controls = case_dims.join(pick, on="dim").select("time_group", "sample_id", F.lit(0).alias("label"), "dim")
    return cases.unionByName(controls)


def matched_cohorts_per_case(clean: DataFrame, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """Per case bucket and dim, min(cases, healthy rows) distinct random controls of that dim.

    Healthy rows of a dim are ranked once by a seeded draw; a bucket needing k controls
    for that dim takes the first k, so controls are distinct within a bucket.
    """
    cases = clean.filter(F.col("time_group") != "healthy").select(
        "time_group", "sample_id", F.lit(1).alias("label"), "dim")
    need = (cases.filter(F.col("dim").isNotNull()).groupBy("time_group", "dim")
            .agg(F.count(F.lit(1)).alias("k")))
    most = need.groupBy("dim").agg(F.max("k").alias("kmax"))
    healthy = clean.filter((F.col("time_group") == "healthy") & F.col("dim").isNotNull()).select("sample_id", "dim")
    order = ranked(healthy, ["dim"], seed, "control", ranges)
    order = order.join(F.broadcast(most), on="dim").filter(F.col("position") <= F.col("kmax"))
    controls = (need.join(order, on="dim").filter(F.col("position") <= F.col("k"))
                .select("time_group", "sample_id", F.lit(0).alias("label"), "dim"))
    return cases.unionByName(controls)


def day_matches(cases: dict[int, int], healthy: dict[int, int], days: int) -> list[tuple[int, int, int, int, int]]:
    """A largest one-to-one matching of cases and controls at most ``days`` apart, by day counts.

    Sweeps over the cases' days in order and gives each the earliest controls still free, which
    leaves the later ones to later cases.  Returns (case day, control day, how many, cases and
    controls of these days that were matched before).
    """
    free, used, found = sorted(healthy), dict.fromkeys(healthy, 0), []
    first = 0  # controls before this day are used up or too early for every case to come
    for day in sorted(cases):
        while first < len(free) and (free[first] < day - days or used[free[first]] == healthy[free[first]]):
            first += 1
        done, at = 0, first
        while done < cases[day] and at < len(free) and free[at] <= day + days:
            control = free[at]
            if n := min(cases[day] - done, healthy[control] - used[control]):
                found.append((day, control, n, done, used[control]))
                done, used[control] = done + n, used[control] + n
            at += 1
    return found


def pairs_within(clean: DataFrame, days: int = 7, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """As many case-control pairs per bucket as there can be with days in milk at most ``days`` apart.

    The matching is made on counts per day in milk, a table that the length of a lactation
    bounds.  Cases and healthy rows of a day are then numbered in random order to say who pairs
    with whom.  Returns time_group, sample_id and dim of the case, control_id and control_dim; no
    healthy row occurs twice in a bucket.
    """
    rows = clean.filter(F.col("dim").isNotNull()).select("time_group", "sample_id", "dim")
    counts = rows.groupBy("time_group", "dim").agg(F.count("*").alias("n"))
    healthy = counts.filter("time_group = 'healthy'").select("dim", F.lit(False).alias("sick"), "n")
    buckets = counts.filter("time_group != 'healthy'")
    both = buckets.select("time_group", "dim", F.lit(True).alias("sick"), "n").unionByName(
        buckets.select("time_group").distinct().crossJoin(F.broadcast(healthy)))

    def match(table):
        days_of = {sick: dict(zip(part["dim"].tolist(), part["n"].tolist())) for sick, part in table.groupby("sick")}
        found = day_matches(days_of.get(True, {}), days_of.get(False, {}), days)
        out = pd.DataFrame(found, columns=["dim", "control_dim", "n", "case_from", "control_from"])
        out.insert(0, "time_group", table["time_group"].iloc[0])
        return out

    matches = both.groupBy("time_group").applyInPandas(
        match, "time_group string, dim int, control_dim int, n long, case_from long, control_from long")
    places = matches.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "time_group", "dim", "control_dim", (F.col("case_from") + F.col("k")).alias("position"),
        (F.col("control_from") + F.col("k")).alias("control_position"))
    order = ranked(rows, ["time_group", "dim"], seed, "window", ranges)
    controls = order.filter("time_group = 'healthy'").select(
        F.col("dim").alias("control_dim"), F.col("position").alias("control_position"), F.col("sample_id").alias("control_id"))
    return (places.join(order, ["time_group", "dim", "position"]).join(controls, ["control_dim", "control_position"])
            .select("time_group", "sample_id", "dim", "control_id", "control_dim"))


def matched_cohorts_within(clean: DataFrame, days: int = 7, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """Per case bucket: every case, plus the controls of ``pairs_within``."""
    cases = clean.filter(F.col("time_group") != "healthy").select("time_group", "sample_id", F.lit(1).alias("label"), "dim")
    return cases.unionByName(pairs_within(clean, days, seed, ranges).select(
        "time_group", F.col("control_id").alias("sample_id"), F.lit(0).alias("label"), F.col("control_dim").alias("dim")))


def cohort_gate(cohorts: DataFrame, min_rows: int = 10, buckets=CASE_BUCKETS) -> DataFrame:
    """Cases, controls and total per case bucket (empty ones included), and whether it is kept."""
    spark = cohorts.sparkSession
    all_b = spark.createDataFrame([(b,) for b in buckets], "time_group string")
    counts = cohorts.groupBy("time_group").agg(F.count_if(F.col("label") == 1).alias("cases"),
                                               F.count_if(F.col("label") == 0).alias("controls"))
    j = all_b.join(counts, on="time_group", how="left").fillna(0, ["cases", "controls"])
    rows = F.col("cases") + F.col("controls")
    return j.select("time_group", F.col("cases").cast("long"), F.col("controls").cast("long"),
                    rows.cast("long").alias("rows"), (rows >= min_rows).alias("kept"),
                    F.when(rows >= min_rows, F.lit(None).cast("string")).when(rows == 0, F.lit("empty"))
                    .otherwise(F.lit("too few rows")).alias("reason"))


def kept_cohorts(cohorts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Members of cohorts with at least ``min_rows`` rows (semi join to the gate)."""
    big = cohorts.groupBy("time_group").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    return cohorts.join(big.select("time_group"), on="time_group", how="left_semi")


def _repeat(df: DataFrame, col: str, n: int) -> DataFrame:
    return df.withColumn(col, F.explode(F.sequence(F.lit(1), F.lit(n))))


def balanced_resamples(cohorts: DataFrame, repeats: int = 50, seed: int = 7, ranges: int | None = None,
                       keys=("time_group",)) -> DataFrame:
    """For each cohort and repeat, the smaller class whole plus an equal random share of the larger.

    Only identifiers are multiplied by the repeats; features are joined later.
    """
    keys = list(keys)
    reps = _repeat(cohorts.select(*keys, "sample_id", "label"), "repeat", repeats)
    sizes = cohorts.groupBy(*keys).agg(F.least(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).alias("m"))
    pos = ranked(reps, [*keys, "repeat", "label"], seed, "resample", ranges)
    out = pos.join(F.broadcast(sizes), on=keys).filter(F.col("position") <= F.col("m"))
    return out.select(*keys, F.col("repeat").cast("int"), "sample_id", "label")


def outer_folds(members: DataFrame, k: int = 5, repeats: int = 5, seed: int = 11, ranges: int | None = None,
                keys=("time_group",)) -> DataFrame:
    """Repeated shuffled k-fold split of each group, not stratified; sizes as ntile."""
    keys = list(keys)
    reps = _repeat(members, "cv_repeat", repeats)
    pos = ranked(reps, [*keys, "cv_repeat"], seed, "outer", ranges)
    pos = group_sizes(pos, [*keys, "cv_repeat"], "_n")
    return pos.withColumn("outer_fold", fold_of("position", "_n", k)).drop("position", "_n").withColumn(
        "cv_repeat", F.col("cv_repeat").cast("int"))


def inner_folds(outer: DataFrame, k: int = 5, seed: int = 13, ranges: int | None = None, keys=("time_group",)) -> DataFrame:
    """For each held-out outer fold, a shuffled k-fold split of the other folds' rows."""
    keys = list(keys)
    held = outer.select(*keys, "cv_repeat", F.col("outer_fold").alias("held_out")).distinct()
    # k rows per group and repeat, a number set by the configuration.
    train = outer.join(F.broadcast(held), on=[*keys, "cv_repeat"]).filter(F.col("outer_fold") != F.col("held_out"))
    pos = ranked(train, [*keys, "cv_repeat", "held_out"], seed, "inner", ranges)
    pos = group_sizes(pos, [*keys, "cv_repeat", "held_out"], "_n")
    return (pos.withColumn("inner_fold", fold_of("position", "_n", k)).drop("position", "_n", "outer_fold")
            .withColumnRenamed("held_out", "outer_fold"))


def permute_labels(draw_rows: DataFrame, permutations: int = 1000, seed: int = 17, ranges: int | None = None,
                   keys=("time_group",)) -> DataFrame:
    """Label shuffles of one balanced draw per group, keeping its class counts.

    Shuffling binary labels means choosing which members carry the positives: the
    first P members in a seeded random order, P the draw's positive count.
    """
    keys = list(keys)
    pos_count = draw_rows.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("_p"))
    reps = _repeat(draw_rows.select(*keys, "sample_id"), "permutation", permutations)
    pos = ranked(reps, [*keys, "permutation"], seed, "permute", ranges)
    out = pos.join(F.broadcast(pos_count), on=keys)
    return out.select(*keys, F.col("permutation").cast("int"), "sample_id",
                      F.when(F.col("position") <= F.col("_p"), 1).otherwise(0).alias("label"))
