"""Cohort jobs: matched case-control cohorts, the size gate, resamples, folds and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts as J
from ..session import materialize
from .samples import cleaned


def _clean(spark, data_dir):
    clean, _ = cleaned(spark, data_dir, impute_values=False)
    return clean.select("sample_id", "dim", "time_group")


def matched_cohorts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All cases of each bucket plus one random healthy control per distinct case dim."""
    return J.matched_cohorts(_clean(spark, data_dir), seed).select(*J.MEMBER)


def matched_cohorts_per_case(spark: SparkSession, data_dir: str, seed: int = 42, ranges: int | None = None) -> DataFrame:
    """Each case with its own random healthy control of equal dim, distinct within a bucket."""
    return J.matched_cohorts_per_case(_clean(spark, data_dir), seed, ranges).select(*J.MEMBER)


def cohort_gate(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Which case buckets are large enough to model, and why the others are skipped."""
    return J.cohort_gate(J.matched_cohorts(_clean(spark, data_dir)), min_rows)


def _kept(spark, data_dir, min_rows=10):
    return materialize(J.kept_cohorts(J.matched_cohorts(_clean(spark, data_dir)), min_rows))


def balanced_resamples(spark: SparkSession, data_dir: str, repeats: int = 50, ranges: int | None = None) -> DataFrame:
    """Fifty class-balanced draws of every kept cohort."""
    return J.balanced_resamples(_kept(spark, data_dir), repeats, ranges=ranges)


def outer_folds(spark: SparkSession, data_dir: str, k: int = 5, repeats: int = 5, ranges: int | None = None) -> DataFrame:
    """Five repetitions of a shuffled five-fold split of every kept cohort."""
    members = _kept(spark, data_dir).select("time_group", "sample_id", "label")
    return J.outer_folds(members, k, repeats, ranges=ranges).select("time_group", "cv_repeat", "sample_id", "label",
                                                                     "outer_fold")


def inner_folds(spark: SparkSession, data_dir: str, k: int = 5, repeats: int = 5, ranges: int | None = None) -> DataFrame:
    """Five shuffled inner folds of each outer training set."""
    members = _kept(spark, data_dir).select("time_group", "sample_id", "label")
    outer = materialize(J.outer_folds(members, k, repeats, ranges=ranges))
    return J.inner_folds(outer, k, ranges=ranges).select("time_group", "cv_repeat", "outer_fold", "sample_id", "label",
                                                          "inner_fold")


def permute_labels(spark: SparkSession, data_dir: str, permutations: int = 1000, ranges: int | None = None) -> DataFrame:
    """A thousand label shuffles of one balanced draw per kept cohort."""
    one = J.balanced_resamples(_kept(spark, data_dir), 1, seed=23, ranges=ranges).drop("repeat")
    return J.permute_labels(materialize(one), permutations, ranges=ranges).select(
        "time_group", "permutation", "sample_id", "label")

