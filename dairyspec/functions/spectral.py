"""Spectral axis handling and array expressions along each spectrum.

A spectrum is an ``array<double>`` ordered by ascending wavenumber.  The axis (one
wavenumber per position) is known when the plan is built, so band masks and filter
weights become literals and every transform stays a JVM expression.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Named band presets: (low, high, low inclusive, high inclusive) outer bounds and the
# inclusive ranges removed inside them.
BAND_PRESETS = {
    # default model band: fingerprint and fat regions without water and the CO2 gap
    "original": ((1000.0, 3000.0, True, True), [(1580.0, 1700.0), (1800.0, 2800.0)]),
    # as 'original' but keeping 1800-2800
    "rmR4": ((1000.0, 3000.0, True, True), [(1580.0, 1700.0)]),
    # report band: open outer bounds, water band removed
    "report": ((1000.0, 3000.0, False, False), [(1580.0, 1700.0)]),
}

# Milk peaks the reports single out, in cm^-1.
PEAKS = [2923.87, 2854.44, 1747.38, 1157.2, 1542.94, 1041.48]

_WN_NAME = re.compile(r"^wn_(\d+)_(\d+)$")


def parse_wavenumber(name: str, prefix: str = "wn_") -> float | None:
    """Wavenumber encoded in a column name, or None for a non-spectral column.

    ``wn_925_76`` is 925.76.  With another prefix (for CSV headers such as ``1041.48``
    or R's ``X1041.48``) any name that is all digits once one dot is removed counts.
    """
    if prefix == "wn_":
        m = _WN_NAME.match(name)
        return float(f"{m.group(1)}.{m.group(2)}") if m else None
    stem = name[1:] if name.startswith("X") else name
    if stem.replace(".", "", 1).isdigit():
        return float(stem)
    return None


def spectral_columns(columns: list[str], prefix: str = "wn_") -> list[tuple[str, float]]:
    """(column name, wavenumber) of every spectral column, by ascending wavenumber."""
    found = [(c, parse_wavenumber(c, prefix)) for c in columns]
    return sorted([(c, w) for c, w in found if w is not None], key=lambda t: t[1])


def peak_column(wavenumber: float) -> str:
    """Column name of a wavenumber written to two decimals (1157.2 -> wn_1157_20)."""
    return "wn_" + f"{wavenumber:.2f}".replace(".", "_")


def band_keep(wavenumbers: list[float], preset: str) -> list[int]:
    """Positions kept by a band preset, compared as numbers."""
    (lo, hi, lo_inc, hi_inc), removed = BAND_PRESETS[preset]
    keep = []
    for i, w in enumerate(wavenumbers):
        inside = (w >= lo if lo_inc else w > lo) and (w <= hi if hi_inc else w < hi)
        if inside and not any(a <= w <= b for a, b in removed):
            keep.append(i)
    return keep


def savgol_matrix(window: int = 7, order: int = 2, deriv: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares polynomial derivative weights.

    Returns (interior, edges): ``interior`` weights the window centred on a point;
    ``edges`` has one row per output position of a window at the start of the series
    (the polynomial fitted to the first ``window`` points, differentiated at that
    position).  The end of the series uses the same rows mirrored in sign and order.
    """
    pos = np.arange(window, dtype=float)
    vander = np.vander(pos, order + 1, increasing=True)
    pinv = np.linalg.pinv(vander)  # rows: polynomial coefficients as weights of the points

    def deriv_row(x0: float) -> np.ndarray:
        row = np.zeros(window)
        for k in range(deriv, order + 1):
            fact = np.prod(np.arange(k - deriv + 1, k + 1, dtype=float))
            row += fact * (x0 ** (k - deriv)) * pinv[k]
        return row

    half = window // 2
    interior = deriv_row(float(half))
    edges = np.array([deriv_row(float(i)) for i in range(half)])
    return interior, edges


def _weighted_sum(x: Column, idx: list, weights) -> Column:
    terms = [F.get(x, i) * F.lit(float(w)) for i, w in zip(idx, weights)]
    return reduce(lambda a, b: a + b, terms)


def savgol_expr(x: Column, length: int, window: int = 7, order: int = 2, deriv: int = 1) -> Column:
    """Savitzky-Golay derivative of an array of known ``length``, unit spacing.

    Interior points use the centred weights in one indexed ``transform``; the first and
    last ``window // 2`` points are fixed weighted sums of the first or last window (the
    slope of the polynomial fitted there).  A NULL that has a weight makes that output
    NULL; the centre of an interior point has none.
    """
    if length < window:
        raise ValueError(f"Savitzky-Golay needs at least {window} points, got {length}")
    interior, edges = savgol_matrix(window, order, deriv)
    half = window // 2
    sign = -1.0 if deriv % 2 else 1.0
    head = [_weighted_sum(x, list(range(window)), edges[e]) for e in range(half)]
    tail = [_weighted_sum(x, list(range(length - window, length)), sign * edges[e][::-1])
            for e in reversed(range(half))]
    middle = F.transform(
        F.sequence(F.lit(half), F.lit(length - 1 - half)),
        lambda i: reduce(lambda a, b: a + b,
                         [F.get(x, i + (k - half)) * F.lit(float(w)) for k, w in enumerate(interior) if abs(w) > 1e-12]))
    if length == window:
        return F.array(*head, *tail)
    return F.concat(F.array(*head), middle, F.array(*tail))


def first_difference_expr(x: Column, length: int) -> Column:
    """(x[i+2] - x[i]) / 2 for i = 0 .. length-3, centred on x[i+1]."""
    return F.transform(F.sequence(F.lit(0), F.lit(length - 3)),
                       lambda i: (F.get(x, i + 2) - F.get(x, i)) / F.lit(2.0))


def second_difference_expr(x: Column, length: int) -> Column:
    """(x[i+4] - 2 x[i+2] + x[i]) / 4 for i = 0 .. length-5, centred on x[i+2]."""
    return F.transform(F.sequence(F.lit(0), F.lit(length - 5)),
                       lambda i: (F.get(x, i + 4) - F.lit(2.0) * F.get(x, i + 2) + F.get(x, i)) / F.lit(4.0))


def row_minmax_expr(x: Column) -> Column:
    """Scale an array to [0, 1] by its own non-NULL min and max; flat arrays unchanged.

    The array, its min and its max are bound once (one-element ``transform``s), so
    neither an expensive input nor the bounds are recomputed per element.
    """
    def scale(s):
        lo, hi = s["lo"], s["hi"]
        return F.when(hi == lo, s["x"]).otherwise(F.transform(s["x"], lambda v: (v - lo) / (hi - lo)))

    def bind(a):
        bounds = F.struct(a.alias("x"), F.array_min(a).alias("lo"), F.array_max(a).alias("hi"))
        return F.element_at(F.transform(F.array(bounds), scale), 1)

    return F.element_at(F.transform(F.array(x), bind), 1)


def dot_expr(x: Column, coef: Column) -> Column:
    """Inner product of two equal-length arrays, evaluated in the JVM."""
    return F.aggregate(F.zip_with(x, coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
