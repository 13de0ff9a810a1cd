"""Jobs on the sample table: loading, profiling, imputation, filters, recodes and buckets.

Each job takes a session and the folder holding ``milk_samples.parquet`` and returns a
DataFrame.  Jobs that publish a table write it under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import REPORT_GROUPS, level_order, nan_to_null, outcome_label, parity_bucket, report_bucket
from ..functions.buckets import lead_time_bucket as lead_time_expr
from ..operators import clean as C
from ..session import fresh_path, write_and_reload
from ..sources.samples import SpectralLayout, pack_spectrum, read_sample_table


def samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SpectralLayout]:
    """The wide sample table and its spectral layout."""
    df = read_sample_table(spark, data_dir)
    return df, SpectralLayout.of(df).validate()


def cleaned(spark: SparkSession, data_dir: str, bands: tuple[str, ...] = (), ranges: int | None = None,
            keep: list[str] | None = None, impute_values: bool = True) -> tuple[DataFrame, SpectralLayout]:
    """Cleaned rows (see ``clean_samples``) with one packed array per requested band.

    A band named 'all' is the full spectrum; others are band presets.  Each becomes a
    column ``band_<name>``.
    """
    df, layout = samples(spark, data_dir)
    extra = {f"band_{b}": (layout if b == "all" else layout.band(b)).array() for b in bands}
    return C.clean_samples(df, ranges=ranges, keep=keep, extra=extra, impute_values=impute_values), layout


def load_sample_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack the wavenumber columns into one ascending ``spectrum`` array and publish it.

    Validates that at least seven spectral columns exist, writes the packed table and
    its (pos, wavenumber) axis, and returns the packed table read back.
    """
    df, layout = samples(spark, data_dir)
    packed, _ = pack_spectrum(df, layout)
    base = fresh_path(spark, "packed_samples", out_dir)
    layout.axis(spark).write.parquet(base + "/axis")
    return write_and_reload(packed, base + "/samples")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing count for every column of the sample table."""
    df, _ = samples(spark, data_dir)
    return C.null_profile(df)


def _narrow(spark, data_dir):
    df, _ = samples(spark, data_dir)
    return df.select("sample_id", "dim", *[nan_to_null(c).alias(c) for c in C.IMPUTED])


def interpolate_within_dim(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Linear interpolation of yield and cell count over file order within each dim."""
    return C.interpolate_by_group(_narrow(spark, data_dir), ranges=ranges)


def fill_dim_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolation, then the dim-group mean for the gaps that remain."""
    return C.fill_group_mean(C.interpolate_by_group(_narrow(spark, data_dir)))


def fill_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolation, group mean, then the column mean for whatever is still missing."""
    return C.impute(_narrow(spark, data_dir))


def complete_cases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with all six report covariates present."""
    df, _ = samples(spark, data_dir)
    return C.complete_cases(df, C.REPORT_COVARIATES).select("sample_id", *C.REPORT_COVARIATES)


def binary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-keep flag (codes 0 and 1) and the Disease/Health report label."""
    df, _ = samples(spark, data_dir)
    return (df.filter(F.col("disease").isNotNull())
            .select("sample_id", "disease", F.col("disease").isin(0, 1).alias("model_keep"),
                    outcome_label("disease").alias("outcome")))


def parity_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity class '1', '2' or '2+' of every sample with a recorded lactation."""
    df, _ = samples(spark, data_dir)
    return df.filter(F.col("parity").isNotNull()).select("sample_id", "parity", parity_bucket().alias("parity_group"))


def lead_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling lead-time bucket of each healthy or diseased sample."""
    df, _ = samples(spark, data_dir)
    return C.binary_outcome(df).select("sample_id", "disease", "disease_in", lead_time_expr().alias("time_group"))


def lead_time_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead-time group from days to diagnosis alone, with its display order."""
    df, _ = samples(spark, data_dir)
    g = report_bucket("disease_in")
    return df.select("sample_id", "disease_in", g.alias("report_group"), level_order(g, REPORT_GROUPS).alias("bucket_order"))


def log2_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-2 log of the somatic cell count."""
    df, _ = samples(spark, data_dir)
    return df.select("sample_id", "cells", C.log2_positive("cells").alias("log2_cells"))


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples per lead-time bucket, largest first."""
    clean, _ = cleaned(spark, data_dir, impute_values=False)
    return C.bucket_counts(clean)


def clean_sample_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, ranges: int | None = None) -> DataFrame:
    """Impute, filter, recode and bucket the sample table, and publish the result.

    Writes, beside the cleaned table, the missing-value profile taken before cleaning
    and the bucket counts taken after it.  Returns the cleaned table read back.
    """
    df, layout = samples(spark, data_dir)
    base = fresh_path(spark, "clean_samples", out_dir)
    C.null_profile(df).write.parquet(base + "/null_profile")
    table = C.clean_samples(df, ranges=ranges, extra={"spectrum": layout.array()})
    written = write_and_reload(table, base + "/samples")
    C.bucket_counts(written).write.parquet(base + "/bucket_counts")
    return written
