"""Importance reports: group contrast, importance profile, overlay and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_quantile_udf, t_two_sided_udf

# Display bands of the importance profile, checked in this order (inclusive bounds).
PROFILE_BANDS = [("3000-2800", 2800.0, 3000.0), ("1800-1700", 1700.0, 1800.0), ("1585-1000", 1000.0, 1585.0)]


def contrast_rows(max_days: float = 3.0):
    """Rows that feed either mean of the group contrast: healthy, or a case within ``max_days``."""
    return _healthy() | _near_case(max_days)


def _healthy():
    return F.col("disease_in") == F.lit(float("inf"))


def _near_case(max_days: float):
    return (F.col("disease") == 1) & (F.col("disease_in") >= 0) & (F.col("disease_in") <= max_days)


def group_contrast(long: DataFrame, max_days: float = 3.0, keys=("wavenumber",)) -> DataFrame:
    """Per channel, |mean of healthy rows - mean of cases within ``max_days``|.

    Healthy rows have disease_in +Infinity; cases have disease 1 and 0 <= disease_in <=
    ``max_days``.  ``long`` holds (disease, disease_in, value) and the channel ``keys``.
    """
    keys = list(keys)
    agg = long.groupBy(*keys).agg(F.avg(F.when(_healthy(), F.col("value"))).alias("mean_h"),
                                  F.avg(F.when(_near_case(max_days), F.col("value"))).alias("mean_c"))
    return agg.select(*keys, "mean_h", "mean_c", F.abs(F.col("mean_h") - F.col("mean_c")).alias("contrast"))


def band_name(w="wavenumber"):
    c = F.col(w)
    expr = None
    for name, lo, hi in PROFILE_BANDS:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def importance_profile(imp: DataFrame, buckets: list[str]) -> DataFrame:
    """Mean, sd, n and band per model and wavenumber over ``buckets``, with display index.

    The index numbers one model's channels by band name descending, then wavenumber
    descending; a model has one row per channel, so the window is bounded by the axis.
    """
    agg = (imp.filter(F.col("time_group").isin(*buckets)).groupBy("model", "wavenumber")
           .agg(F.count("importance").alias("n"), F.avg("importance").alias("mean"),
                F.stddev_samp("importance").alias("sd")))
    agg = agg.withColumn("sd", F.when(F.col("n") >= 2, F.col("sd"))).withColumn("band", band_name())
    w = Window.partitionBy("model").orderBy(F.col("band").desc(), F.col("wavenumber").desc())
    return agg.select("model", "wavenumber", F.col("n").cast("long"), "mean", "sd", (F.col("mean") > 1).alias("above_one"),
                      "band", F.row_number().over(w).cast("int").alias("idx"))


def pair_on_wavenumber(importance: DataFrame, contrast: DataFrame) -> DataFrame:
    """(model, wavenumber, x = importance, y = contrast) joined on the channel to 2 decimals."""
    imp = importance.select("model", "wavenumber", F.round("wavenumber", 2).alias("_w"), F.col("importance").alias("x"))
    con = contrast.select(F.round("wavenumber", 2).alias("_w"), F.col("contrast").alias("y"))
    return imp.join(con, on="_w").drop("_w").filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def importance_overlay(importance: DataFrame, mean_abs: DataFrame) -> DataFrame:
    """Mean absorbance rescaled by max importance / max mean absorbance of each model."""
    imp = importance.select("model", "wavenumber", F.round("wavenumber", 2).alias("_w"), "importance",
                            F.max("importance").over(Window.partitionBy("model")).alias("_most"))
    spec = mean_abs.select(F.round("wavenumber", 2).alias("_w"), "mean_abs")
    joined = imp.join(spec, on="_w").drop("_w")
    w = Window.partitionBy("model")
    return joined.select("model", "wavenumber", "importance", "mean_abs",
                         (F.col("mean_abs") * F.col("_most") / F.max("mean_abs").over(w)).alias("scaled"))


def _fit_aggs(y: str, x: str):
    return [F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r2"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
            F.regr_sxy(y, x).alias("sxy"), F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my")]


def importance_regression(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Ordinary least squares y = intercept + slope·x per model, with tests and fit quality."""
    agg = pairs.groupBy("model").agg(*_fit_aggs("y", "x")).filter(F.col("n") >= min_pairs)
    n = F.col("n").cast("double")
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    s2 = sse / (n - 2)
    se_slope = F.sqrt(F.try_divide(s2, F.col("sxx")))
    se_int = F.sqrt(s2 * (F.lit(1.0) / n + F.try_divide(F.col("mx") * F.col("mx"), F.col("sxx"))))
    out = agg.select("model", F.col("n").cast("long").alias("n"), "intercept", "slope",
                     se_int.alias("se_intercept"), se_slope.alias("se_slope"), "r2", "sxx", "syy", "sxy",
                     (n - 2).alias("dof"))
    out = (out.withColumn("t_intercept", F.try_divide("intercept", "se_intercept"))
              .withColumn("t_slope", F.try_divide("slope", "se_slope")))
    out = (out.withColumn("p_intercept", t_two_sided_udf("t_intercept", "dof"))
              .withColumn("p_slope", t_two_sided_udf("t_slope", "dof")))
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - 2)
    f = F.col("t_slope") * F.col("t_slope")
    return out.select("model", "n", "intercept", "slope", "se_intercept", "se_slope", "t_intercept", "t_slope",
                      "p_intercept", "p_slope", "r2", adj.alias("adj_r2"), f.alias("f"))


def reverse_fit_band(pairs: DataFrame, level: float = 0.95) -> DataFrame:
    """Fit of importance on contrast per model, with the pointwise confidence band.

    For each pair: fitted value, and fitted ± t(level) · s · sqrt(1/n + (y - ȳ)²/Syy).
    """
    agg = pairs.groupBy("model").agg(*_fit_aggs("x", "y")).filter(F.col("n") >= 3)
    n = F.col("n").cast("double")
    s = F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / (n - 2))
    agg = agg.select("model", "n", "slope", "intercept", "sxx", "mx", s.alias("s"),
                     t_quantile_udf(F.lit(0.5 + level / 2), n - 2).alias("tq"))
    j = pairs.join(agg, on="model")
    fit = F.col("intercept") + F.col("slope") * F.col("y")
    half = F.col("tq") * F.col("s") * F.sqrt(F.lit(1.0) / F.col("n") + F.try_divide((F.col("y") - F.col("mx")) ** 2, F.col("sxx")))
    return j.select("model", "wavenumber", F.col("y").alias("contrast"), F.col("x").alias("importance"),
                    fit.alias("fitted"), (fit - half).alias("low"), (fit + half).alias("high"))
