"""Spectral and covariate features: band cuts, derivatives, scaling and assembly.

Band cuts select the kept wavenumber columns straight from the wide table, so a scan
reads only those columns.  Row-wise transforms are array expressions; column-wise
scaling is one aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import PARITY_LEVELS, nan_to_null
from ..functions.spectral import (PEAKS, first_difference_expr, peak_column,
                                  row_minmax_expr, savgol_expr, second_difference_expr)
from ..sources.samples import SpectralLayout

# Covariate blocks in the fixed assembly order, each with its feature-set token.
COVARIATE_TOKENS = [("my", "milkweightlbs"), ("scc", "cells"), ("dim", "dim"), ("parity", "parity"),
                    ("totalfa", "totalfa"), ("lactose", "lactose"), ("protein", "protein")]
SCALED_COVARIATES = ["milkweightlbs", "cells", "dim", "totalfa", "lactose", "protein"]


def band_select(df: DataFrame, layout: SpectralLayout, presets=("original", "rmR4", "report"),
                keys=("sample_id",)) -> DataFrame:
    """One row per sample and preset with the kept wavenumbers and values, ascending."""
    parts = []
    for preset in presets:
        band = layout.band(preset)
        parts.append(df.select(*keys, F.lit(preset).alias("preset"),
                               band.wavenumber_array().alias("wavenumbers"),
                               band.array().alias("spectrum")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def savgol(x, length: int, window: int = 7, order: int = 2, deriv: int = 1):
    return savgol_expr(x, length, window, order, deriv)


def first_difference(x, length: int):
    return first_difference_expr(x, length)


def second_difference(x, length: int):
    return second_difference_expr(x, length)


def spectrum_minmax(x):
    return row_minmax_expr(x)


def column_minmax(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Scale each column to [0, 1] over its key group (or all rows); constants unchanged.

    Bounds come from one grouped aggregate joined back, so the scaling respects the
    resample it is computed in.
    """
    keys = keys or []
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    bounds = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    joined = df.join(bounds, on=keys) if keys else df.crossJoin(F.broadcast(bounds))
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi, x = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(c).cast("double")
            out.append(F.when(hi == lo, x).otherwise((x - lo) / (hi - lo)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def parity_levels(df: DataFrame, col: str = "parity", keys: list[str] | None = None) -> DataFrame:
    """Sorted parity classes present per key group (or overall), one small row per group."""
    keys = keys or []
    agg = F.array_sort(F.collect_set(col)).alias("levels")
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def one_hot(df: DataFrame, col: str = "parity", keys: list[str] | None = None) -> DataFrame:
    """Dense indicator of ``col`` over the sorted levels present; no level dropped.

    The level list is a set of at most a handful of classes per group, so it is joined
    back by broadcast.
    """
    keys = keys or []
    levels = parity_levels(df, col, keys)
    joined = df.join(F.broadcast(levels), on=keys) if keys else df.crossJoin(F.broadcast(levels))
    return joined.withColumn("indicator", F.transform("levels", lambda lv: F.when(lv == F.col(col), 1.0).otherwise(0.0)))


def pick_peaks(df: DataFrame, layout: SpectralLayout, peaks=PEAKS, keys=("sample_id",)) -> DataFrame:
    """Long rows (keys, wavenumber, value) at the named peaks that have a column."""
    present_cols = set(layout.columns)
    found = [(w, peak_column(w)) for w in peaks if peak_column(w) in present_cols]
    pairs = F.array(*[F.struct(F.lit(float(w)).alias("wavenumber"), nan_to_null(F.col(c)).alias("value"))
                      for w, c in found])
    return df.select(*keys, F.inline(pairs))


def spectrum_long(df: DataFrame, layout: SpectralLayout, keys=("sample_id",), spectrum: str | None = None) -> DataFrame:
    """One row per sample and channel: (keys, pos, wavenumber, value).

    From a packed ``spectrum`` array when given, else straight from the wide columns.
    """
    wn = layout.wavenumber_array()
    values = F.col(spectrum) if spectrum else layout.array()
    zipped = F.arrays_zip(F.sequence(F.lit(0), F.lit(len(layout) - 1)).alias("pos"), wn.alias("wavenumber"),
                          values.alias("value"))
    return df.select(*keys, F.inline(zipped)).select(*keys, F.col("pos").cast("int"), "wavenumber", "value")


def spectrum_wide(long: DataFrame, keys=("sample_id",), wavenumbers: list[float] | None = None) -> DataFrame:
    """Long (keys, wavenumber, value) rows back to one ``wn_`` column per wavenumber.

    The wavenumbers must be listed (from the axis) so the pivot needs no extra pass and
    the output schema is fixed.  A sample's rows are brought together first: the pivot holds a
    whole wide row for every sample of which a task has even one value.
    """
    names = {w: peak_column(w) for w in wavenumbers}
    piv = long.repartition(*keys).groupBy(*keys).pivot("wavenumber", [float(w) for w in wavenumbers]).agg(F.first("value"))
    return piv.select(*keys, *[F.col(f"`{float(w)}`").alias(names[w]) for w in wavenumbers])


def feature_blocks(feature_type: str) -> tuple[list[str], str | None]:
    """Covariate tokens and spectral block of a feature-set name such as 'my+scc+spc_de'.

    The spectral block is 'spc', 'spc_de' (derivative) or 'spc_rmR4'; '_max20' only
    selects a longer tuning grid and changes no feature.
    """
    name = feature_type.replace("_max20", "")
    tokens = name.split("+")
    spec = next((t for t in tokens if t.startswith("spc")), None)
    covs = [t for t in tokens if not t.startswith("spc")]
    known = {t for t, _ in COVARIATE_TOKENS}
    unknown = [t for t in covs if t not in known]
    if unknown or (spec and spec not in ("spc", "spc_de", "spc_rmR4")):
        raise ValueError(f"unknown feature set {feature_type!r}")
    return [t for t, _ in COVARIATE_TOKENS if t in covs], spec


def block_band(block: str) -> str:
    """Band preset a spectral block is cut from."""
    return "rmR4" if block == "spc_rmR4" else "original"


def bands_needed(feature_types) -> tuple[str, ...]:
    """Band presets the spectral blocks of some feature sets are cut from."""
    found = []
    for ft in feature_types:
        _, spec = feature_blocks(ft)
        if spec and block_band(spec) not in found:
            found.append(block_band(spec))
    return tuple(found)


def spectral_block(layout: SpectralLayout, block: str, band_col: str | None = None):
    """Column expression and channel names of a spectral block, row-scaled to [0, 1].

    'spc' is the default band, 'spc_rmR4' the band keeping 1800-2800, 'spc_de' the
    Savitzky-Golay derivative of the default band.  ``band_col`` names a column that
    already holds the packed band (``band_<preset>``) or, for 'spc_de', its
    derivative (see ``with_spectral_inputs``).  Scaling follows the cut and filter.
    """
    preset = block_band(block)
    band = layout.band(preset)
    col = band_col or ("_derivative" if block == "spc_de" else f"band_{preset}")
    return row_minmax_expr(F.col(col)), [str(w) for w in band.wavenumbers]


def with_spectral_inputs(df: DataFrame, layout: SpectralLayout, block: str | None) -> DataFrame:
    """Add the derivative column a 'spc_de' block reads, computed once per row."""
    if block != "spc_de":
        return df
    band = layout.band("original")
    return df.withColumn("_derivative", savgol_expr(F.col("band_original"), len(band)))


def assemble_features(df: DataFrame, layout: SpectralLayout, feature_type: str,
                      keys: list[str] | None = None, label: str = "label") -> DataFrame:
    """(keys, sample_id, label, features, names) for one feature set.

    Covariates are min-max scaled over the key group (all rows when no keys), parity is
    one-hot over the levels present, and the spectral block is row-scaled.  Blocks are
    concatenated in the fixed order my, scc, dim, parity, totalfa, lactose, protein,
    spectrum.
    """
    keys = keys or []
    covs, spec = feature_blocks(feature_type)
    df = with_spectral_inputs(df, layout, spec)
    cov_cols = [c for t, c in COVARIATE_TOKENS if t in covs and c != "parity"]
    scaled = column_minmax(df, cov_cols, keys) if cov_cols else df
    if "parity" in covs:
        scaled = one_hot(scaled, "parity", keys)
    pieces, names = [], []
    for token, c in COVARIATE_TOKENS:
        if token not in covs:
            continue
        if c == "parity":
            pieces.append(F.col("indicator"))
            names.append(F.transform("levels", lambda lv: F.concat(F.lit("parity_"), lv)))
        else:
            pieces.append(F.array(F.col(c).cast("double")))
            names.append(F.array(F.lit(c)))
    if spec:
        expr, wn_names = spectral_block(layout, spec)
        pieces.append(expr)
        names.append(F.array(*[F.lit(n) for n in wn_names]))
    features = F.concat(*pieces) if len(pieces) > 1 else pieces[0]
    name_col = F.concat(*names) if len(names) > 1 else names[0]
    return scaled.select(*keys, "sample_id", F.col(label).cast("int").alias("label"),
                         features.alias("features"), name_col.alias("names"))
