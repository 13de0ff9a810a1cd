"""Jobs over stored study results: fold metrics, tuning summaries, intervals, p-values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..sources.results import read_result

FIT = ["run_id", "model", "time_group", "feature_type", "repeat", "cv_repeat", "outer_fold"]
EXPERIMENT = ["run_id", "time_group", "feature_type"]


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, sensitivity and specificity of every outer fit's held-out predictions."""
    return M.confusion_metrics(read_result(spark, data_dir, "run_holdout_scores"), FIT)


def roc_auc(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC of every outer fit's held-out scores."""
    return M.roc_auc(read_result(spark, data_dir, "run_holdout_scores"), FIT, ranges=ranges)


def pooled_outer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the pooled held-out predictions of each resample."""
    return M.pooled_outer_metrics(read_result(spark, data_dir, "run_holdout_scores"))


def candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean inner train and validation metrics per tuning candidate."""
    return M.candidate_metrics(read_result(spark, data_dir, "run_inner_metrics"))


def best_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning candidate of every outer fit by mean validation AUC."""
    cand = M.candidate_metrics(read_result(spark, data_dir, "run_inner_metrics"))
    best = M.best_parameter(cand)
    return best.select("run_id", "model", "time_group", "feature_type", "repeat", "cv_repeat", "outer_fold", "param",
                       "best_value", "best_val_auc")


def inner_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-resample mean of the inner metrics over all candidates and folds."""
    return M.inner_cv_summary(read_result(spark, data_dir, "run_inner_metrics"))


def _metrics_long(spark, data_dir):
    metrics = read_result(spark, data_dir, "run_metrics").distinct()
    return M.metrics_long(metrics, ["run_id", "model", "time_group", "feature_type", "phase"])


def mean_ci_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric over repeats with a normal interval (population sd)."""
    return M.mean_ci_normal(_metrics_long(spark, data_dir), [*EXPERIMENT, "phase", "metric"])


def mean_ci_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric over repeats with a 95% Student t interval (sample sd)."""
    return M.mean_ci_t(_metrics_long(spark, data_dir), [*EXPERIMENT, "phase", "metric"])


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide performance table: 3 phases × 4 metrics × (mean, ci_low, ci_up)."""
    metrics = read_result(spark, data_dir, "run_metrics").distinct()
    return M.performance_table(metrics)


def best_parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the chosen tuning value per bucket and feature set."""
    best = read_result(spark, data_dir, "run_best_params")
    return M.best_parameter_summary(best).select("run_id", "model", "time_group", "feature_type", "param", "n",
                                                "mean", "sd", "min", "max", "median")


def observed_last_repeat(metrics: DataFrame) -> DataFrame:
    """Outer metrics of the last repeat of each experiment, as (keys, metric, observed)."""
    outer = metrics.filter(F.col("phase") == "outer").distinct()
    last = outer.groupBy(*EXPERIMENT).agg(F.max("repeat").alias("repeat"))
    obs = outer.join(last, on=[*EXPERIMENT, "repeat"])
    return M.metrics_long(obs, EXPERIMENT).withColumnRenamed("value", "observed")


def permutation_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation p-value of each observed metric against its null distribution."""
    obs = observed_last_repeat(read_result(spark, data_dir, "run_metrics"))
    null = read_result(spark, data_dir, "run_null_metrics")
    null_long = M.metrics_long(null.select(*EXPERIMENT, *[F.col(f"null_{m}").alias(m) for m in M.METRICS]), EXPERIMENT)
    return M.permutation_p_values(obs, null_long, EXPERIMENT)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets, feature sets and wavenumbers per run, and its result row counts."""
    metrics = read_result(spark, data_dir, "run_metrics")
    imp = read_result(spark, data_dir, "run_importance")
    null = read_result(spark, data_dir, "run_null_metrics")
    base = metrics.groupBy("run_id").agg(
        F.first("model").alias("model"), F.count_distinct("time_group").alias("buckets"),
        F.count_distinct("feature_type").alias("feature_sets"))
    rows = metrics.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("metric_rows"))
    im = imp.groupBy("run_id").agg(F.count_distinct("wavenumber").alias("wavenumbers"),
                                   F.count(F.lit(1)).alias("importance_rows"))
    nu = null.groupBy("run_id").agg(F.count(F.lit(1)).alias("null_rows"))
    out = base.join(rows, "run_id", "left").join(im, "run_id", "left").join(nu, "run_id", "left")
    return out.select("run_id", "model", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                           ("buckets", "feature_sets", "metric_rows", "wavenumbers", "importance_rows",
                                            "null_rows")])


def valid_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer folds whose test or training part lacks a class."""
    return M.valid_folds(read_result(spark, data_dir, "run_holdout_scores"))


def alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored study, the alarm scores that keep false alarms within 1, 5 and 10 percent."""
    return M.alarm_thresholds(read_result(spark, data_dir, "run_holdout_scores"), ["run_id", "model", "time_group", "feature_type"])
