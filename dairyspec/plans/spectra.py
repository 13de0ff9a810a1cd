"""Jobs that cut, filter, scale, reshape and assemble spectra and covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import parity_bucket
from ..functions.spectral import first_difference_expr, row_minmax_expr, savgol_expr, second_difference_expr
from ..operators import features as X
from ..operators.adjusted import adjusted_scan
from ..operators.outliers import spectral_outliers as find_outliers
from ..session import materialize
from .samples import cleaned, samples


def band_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spectrum cut to the 'original', 'rmR4' and 'report' bands."""
    df, layout = samples(spark, data_dir)
    return X.band_select(df, layout)


def _original(spark, data_dir):
    """(sample_id, x) with x the default band packed once, and the band length.

    The array is materialised as a column before any transform reads it, so the
    transforms refer to one value instead of repeating the packing expression.
    """
    df, layout = samples(spark, data_dir)
    band = layout.band("original")
    return df.select("sample_id", band.array().alias("x")), len(band)


def savgol_derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savitzky-Golay first derivative (window 7, quadratic) of the default band."""
    df, p = _original(spark, data_dir)
    return df.select("sample_id", savgol_expr(F.col("x"), p).alias("derivative"))


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central first difference along the default band."""
    df, p = _original(spark, data_dir)
    return df.select("sample_id", first_difference_expr(F.col("x"), p).alias("difference"))


def second_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central second difference with step two along the default band."""
    df, p = _original(spark, data_dir)
    return df.select("sample_id", second_difference_expr(F.col("x"), p).alias("difference"))


def spectrum_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default band scaled to [0, 1] within each row."""
    df, _ = _original(spark, data_dir)
    return df.select("sample_id", row_minmax_expr(F.col("x")).alias("scaled"))


def covariate_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric covariates of the cleaned table scaled to [0, 1] over all kept rows."""
    clean, _ = cleaned(spark, data_dir)
    scaled = X.column_minmax(materialize(clean), X.SCALED_COVARIATES)
    return scaled.select("sample_id", *[F.col(c).cast("double").alias(c) for c in X.SCALED_COVARIATES])


def one_hot_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense parity-class indicator over the sorted classes present among modelled rows."""
    df, _ = samples(spark, data_dir)
    rows = df.filter(F.col("parity").isNotNull() & F.col("disease").isin(0, 1)).select(
        "sample_id", parity_bucket().alias("parity_group"))
    return X.one_hot(rows, "parity_group").select("sample_id", "parity_group", "levels", "indicator")


def assemble_features(spark: SparkSession, data_dir: str,
                      feature_type: str = "my+scc+dim+parity+totalfa+lactose+protein+spc") -> DataFrame:
    """Full model feature vector of every cleaned sample, with one name per feature."""
    clean, layout = cleaned(spark, data_dir, bands=X.bands_needed([feature_type]))
    labelled = materialize(clean.withColumn("label", F.col("disease")))
    return X.assemble_features(labelled, layout, feature_type)


def pick_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorbance of every sample at the six named milk peaks, as long rows."""
    df, layout = samples(spark, data_dir)
    return X.pick_peaks(df, layout)


def spectrum_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample and wavenumber."""
    df, layout = samples(spark, data_dir)
    return X.spectrum_long(df, layout)


def spectrum_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long per-wavenumber rows pivoted back to one ``wn_`` column per wavenumber.

    The round trip of the whole sample table: long rows are built from the spectral
    columns and pivoted back by sample, so the result equals the input cells.
    """
    df, layout = samples(spark, data_dir)
    long = X.spectrum_long(df, layout)
    return X.spectrum_wide(long, wavenumbers=list(layout.wavenumbers))


def spectral_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose spectrum doesn't look like milk, to be looked at before they enter a study."""
    df, layout = samples(spark, data_dir)
    return find_outliers(df.select("sample_id", layout.band("original").array().alias("spectrum")))


def adjusted_spectrum_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cases differ from healthy animals of the same herd, parity and days in milk, per lead time."""
    clean, layout = cleaned(spark, data_dir, bands=("all",), keep=["herd_code"], impute_values=False)
    rows = clean.where("dim is not null and time_group is not null").withColumnRenamed("band_all", "spectrum")
    return adjusted_scan(rows, list(layout.wavenumbers))
