"""Report jobs: spectral profiles, peak and covariate tests, box and density figures,
importance profiles and the model comparison table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import CASE_BUCKETS, REPORT_GROUPS, level_order, outcome_label, report_bucket
from ..operators import clean as C
from ..operators import features as X
from ..operators import importance as I
from ..operators import metrics as M
from ..operators import stats as S
from ..session import fresh_path, write_and_reload
from ..sources.results import read_result
from .samples import samples

NEAR_BUCKETS = ["3", "2", "1", "0"]


def _report_covariates(spark, data_dir) -> DataFrame:
    """(variable, report_group, value) for yield and log2 cell count on complete rows."""
    df, _ = samples(spark, data_dir)
    rows = C.complete_cases(df, C.REPORT_COVARIATES).select(
        report_bucket("disease_in").alias("report_group"), "milkweightlbs", "cells")
    rows = rows.filter(F.col("report_group").isNotNull())
    pairs = F.array(F.struct(F.lit("milkweightlbs").alias("variable"), F.col("milkweightlbs").cast("double").alias("value")),
                    F.struct(F.lit("log2_cells").alias("variable"), C.log2_positive("cells").alias("value")))
    return rows.select("report_group", F.inline(pairs)).filter(F.col("value").isNotNull())


def covariate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _report_covariates(spark, data_dir)
    return S.pairwise_rank_sum(long, "variable", "report_group", REPORT_GROUPS)


def covariate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, write_figures: bool = True) -> DataFrame:
    """Pairwise rank-sum tests of yield and log2 cell count between report groups.

    Besides the tests, the job publishes the figure tables built on the same rows: the
    'raw/adjusted' p-value matrix, box statistics and density profiles per group.
    """
    long = _report_covariates(spark, data_dir)
    tests = S.pairwise_rank_sum(long, "variable", "report_group", REPORT_GROUPS)
    tests = tests.select("variable", "group_a", "group_b", "n_a", "n_b", "u", "p", "p_adj")
    if write_figures:
        base = fresh_path(spark, "covariate_report", out_dir)
        tests.write.parquet(base + "/tests")
        written = spark.read.parquet(base + "/tests")
        S.p_value_cells(written, "variable", REPORT_GROUPS, ["milkweightlbs", "log2_cells"]).write.parquet(base + "/p_value_matrix")
        S.box_statistics(long, ["variable", "report_group"]).write.parquet(base + "/box_statistics")
        S.density_profile(long, ["variable", "report_group"]).write.parquet(base + "/density_profile")
        return written
    return tests


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers, outliers and mean of yield and log2 cell count per group."""
    return S.box_statistics(_report_covariates(spark, data_dir), ["variable", "report_group"])


def density_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of yield and log2 cell count per group at 512 points."""
    return S.density_profile(_report_covariates(spark, data_dir), ["variable", "report_group"])


def p_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """'raw/adjusted' p-value cells of the covariate tests, lower triangle."""
    tests = covariate_tests(spark, data_dir)
    return S.p_value_cells(tests, "variable", REPORT_GROUPS, ["milkweightlbs", "log2_cells"])


def _spectral_long(spark, data_dir, preset: str | None = None):
    df, layout = samples(spark, data_dir)
    band = layout.band(preset) if preset else layout
    return df, band, X.spectrum_long(df.withColumn("outcome", outcome_label("disease")), band,
                                     keys=("sample_id", "outcome", "disease", "disease_in"))


def spectrum_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sd per wavenumber for diseased and healthy samples in the report band."""
    _, _, long = _spectral_long(spark, data_dir, "report")
    long = long.filter(F.col("outcome").isNotNull())
    return S.profile(long, ["outcome", "wavenumber"])


def spectrum_profile_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spectrum and sd band per wavenumber over all samples."""
    _, _, long = _spectral_long(spark, data_dir)
    return S.profile(long, ["wavenumber"])


def peak_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sd at the six named peaks, for diseased and healthy samples."""
    df, layout = samples(spark, data_dir)
    peaks = X.pick_peaks(df.filter(F.col("disease").isNotNull()), layout, keys=("sample_id", "disease"))
    d = F.col("disease") == 1
    v = F.col("value")
    agg = peaks.groupBy("wavenumber").agg(
        F.avg(F.when(d, v)).alias("mean_d"), F.avg(F.when(~d, v)).alias("mean_h"),
        F.count(F.when(d, v)).alias("n_d"), F.count(F.when(~d, v)).alias("n_h"),
        F.stddev_samp(F.when(d, v)).alias("sd_d"), F.stddev_samp(F.when(~d, v)).alias("sd_h"))
    return agg.select("wavenumber", "mean_d", "mean_h", F.when(F.col("n_d") >= 2, F.col("sd_d")).alias("sd_d"),
                      F.when(F.col("n_h") >= 2, F.col("sd_h")).alias("sd_h"))


def peak_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum tests at the six peaks between every pair of report groups."""
    df, layout = samples(spark, data_dir)
    rows = df.withColumn("report_group", report_bucket("disease_in")).filter(F.col("report_group").isNotNull())
    long = X.pick_peaks(rows, layout, keys=("sample_id", "report_group"))
    tests = S.pairwise_rank_sum(long, "wavenumber", "report_group", REPORT_GROUPS)
    return tests.select("wavenumber", "group_a", "group_b", "n_a", "n_b", "u", "p", "p_adj")


def box_statistics_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every channel per outcome, for very large tables.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks; with
    accuracy 10000 the rank error is at most 1/10000 of the group size.
    """
    _, _, long = _spectral_long(spark, data_dir)
    long = long.filter(F.col("outcome").isNotNull() & F.col("value").isNotNull())
    agg = long.groupBy("outcome", "wavenumber").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return agg.select("outcome", "wavenumber", F.col("n").cast("long"), F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "min", "max")


def contrast(spark: SparkSession, data_dir: str, max_days: float = 3.0) -> DataFrame:
    """Group contrast with one row per spectral column, even when no row qualifies.

    Only healthy rows and near-diagnosis cases feed either mean, so they are selected
    before the spectrum is unrolled: the predicate reaches the Parquet scan and other
    rows are never exploded.  The means are keyed by channel position and joined onto
    the axis; both sides hold one row per column, a size set by the schema.
    """
    df, layout = samples(spark, data_dir)
    rows = df.filter(I.contrast_rows(max_days))
    long = X.spectrum_long(rows, layout, keys=("disease", "disease_in"))
    per_pos = I.group_contrast(long, max_days, keys=("pos",))
    return layout.axis(spark).join(per_pos, on="pos", how="left").select("wavenumber", "mean_h", "mean_c", "contrast")


def group_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """|mean healthy - mean of cases within three days| per wavenumber."""
    return contrast(spark, data_dir)


def importance_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max importance per model, bucket and wavenumber."""
    imp = read_result(spark, data_dir, "run_importance")
    return (imp.groupBy("model", "time_group", "wavenumber")
            .agg(F.count(F.lit(1)).alias("fits"), F.avg("importance").alias("mean"), F.max("importance").alias("max"))
            .select("model", "time_group", "wavenumber", F.col("fits").cast("long"), "mean", "max"))


def importance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance mean and sd over the near-diagnosis buckets, with band and display index."""
    imp = read_result(spark, data_dir, "run_importance")
    return I.importance_profile(imp, NEAR_BUCKETS)


def _mean_importance(spark, data_dir):
    imp = read_result(spark, data_dir, "run_importance")
    return (imp.filter(F.col("time_group").isin(*NEAR_BUCKETS)).groupBy("model", "wavenumber")
            .agg(F.avg("importance").alias("importance")))


def importance_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spectrum rescaled onto each model's importance scale."""
    _, _, long = _spectral_long(spark, data_dir)
    mean_abs = long.groupBy("wavenumber").agg(F.avg("value").alias("mean_abs"))
    return I.importance_overlay(_mean_importance(spark, data_dir), mean_abs)


def importance_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          write_reverse: bool = True) -> DataFrame:
    """Least squares of the group contrast on mean importance, per model.

    Also publishes the reverse fit (importance on contrast) with its 95% band.
    """
    pairs = I.pair_on_wavenumber(_mean_importance(spark, data_dir), contrast(spark, data_dir))
    fit = I.importance_regression(pairs)
    if write_reverse:
        base = fresh_path(spark, "importance_regression", out_dir)
        I.reverse_fit_band(pairs).write.parquet(base + "/reverse_fit")
    return fit


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer performance per model, feature set, bucket and metric with intervals."""
    metrics = read_result(spark, data_dir, "run_metrics").distinct()
    outer = metrics.filter(F.col("phase") == "outer")
    long = M.metrics_long(outer, ["model", "feature_type", "time_group"])
    ci = M.mean_ci_by_model(long, ["model", "feature_type", "time_group", "metric"])
    return ci.select("model", "feature_type", "time_group", level_order("time_group", CASE_BUCKETS).alias("bucket_order"),
                     "metric", "n", "mean", "ci_low", "ci_up")


def compare_studies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each study stands against the others for the same lead time and feature set.

    Also publishes the performance tables of all studies, stacked.
    """
    metrics = read_result(spark, data_dir, "run_metrics").distinct()
    stacked = write_and_reload(M.performance_table(metrics), fresh_path(spark, "stacked_studies", out_dir))
    return M.place_studies(stacked)
