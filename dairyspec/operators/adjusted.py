"""Case-control differences per wavenumber, adjusted for herd, parity and days in milk.

A level per herd would add a column to the fit for every herd.  Instead, all terms are taken
relative to their mean within the herd, which gives the same effect and errors.  What is left is a
small cross-product matrix per wavenumber, and such matrices add up over herds.  So each herd is
summed up by itself, for all wavenumbers at once, and only sums travel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import t_two_sided
from .linear import SALTS, add_sums
from .stats import bh_adjust

# The terms of a fit besides the herd levels.  Parity has one level less than classes.
TERMS = ["dim", "parity = '2'", "parity = '2+'", "time_group != 'healthy'"]
CASE, ABSORBANCE = 3, 4
ROW, COLUMN = np.triu_indices(5)
DEPENDENT = 1e-10  # a term with less than this share of its spread left depends on the terms before it
ROUNDING = 1e-13


def _difference(a, b):
    """a - b, and zero where they differ by rounding only."""
    return np.where(np.abs(a - b) > ROUNDING * np.abs(b), a - b, 0.0)


def _summed(terms: np.ndarray, spectra: np.ndarray) -> np.ndarray:
    """Count, means and centred cross-products of the terms and the absorbance, one column per wavenumber."""
    there = ~np.isnan(spectra)
    n = there.sum(axis=0)
    divisor = np.maximum(n, 1)
    middle = terms.mean(axis=0)
    away = terms - middle
    shift = away.T @ there / divisor
    level = np.where(there, spectra, 0.0).sum(axis=0) / divisor
    rest = np.where(there, _difference(spectra, level), 0.0)
    products = np.empty((5, 5, spectra.shape[1]))
    products[:4, :4] = np.einsum("ri,rj,rw->ijw", away, away, there.astype(float), optimize=True) - n * shift[:, None] * shift[None]
    products[:4, ABSORBANCE] = away.T @ rest
    products[ABSORBANCE, ABSORBANCE] = (rest ** 2).sum(axis=0)
    return np.vstack([n, np.where(n > 0, middle[:, None] + shift, 0.0), level, products[ROW, COLUMN]])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The summary of two sets of rows together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    step = _difference(b[1:6], a[1:6])
    return np.vstack([n, a[1:6] + step * share, a[6:] + b[6:] + a[0] * share * step[ROW] * step[COLUMN]])


def _herd_parts(batches):
    """One summary per herd and bucket.  Rows come sorted by herd, so only one herd is held at a time."""
    herd, held = None, {}

    def done():
        return pd.DataFrame([(herd, group, state.ravel().tolist()) for group, state in held.items()],
                            columns=["herd_code", "time_group", "state"])

    for table in batches:
        for (code, group), part in table.groupby(["herd_code", "time_group"], dropna=False):
            if held and code != herd:
                yield done()
                held = {}
            herd = code
            state = _summed(np.vstack(part["terms"].to_numpy()), np.vstack(part["spectrum"].to_numpy()).astype(float))
            held[group] = _merged(held[group], state) if group in held else state
    if held:
        yield done()


def _within_herd(part: pd.DataFrame) -> pd.DataFrame:
    """Sums that a herd adds to every fit (its healthy rows), and what each bucket's cases add to that."""
    groups: dict = {}
    for group, state in zip(part["time_group"], part["state"]):
        state = np.asarray(state).reshape(21, -1)
        groups[group] = _merged(groups[group], state) if group in groups else state
    healthy = groups.pop("healthy", np.zeros((21, next(iter(groups.values())).shape[1]) if groups else (21, 0)))
    none = np.zeros_like(healthy[0])
    rows = [("healthy", np.vstack([healthy[0] > 0, healthy[0], none, healthy[6:]]))]
    for group, cases in groups.items():
        both = _merged(healthy, cases)
        rows.append((group, np.vstack([(both[0] > 0) & (healthy[0] == 0), none, cases[0], both[6:] - healthy[6:]])))
    salt = int(part["salt"].iloc[0])
    return pd.DataFrame([(group, salt, 1, sums.ravel().tolist()) for group, sums in rows], columns=["time_group", "salt", "n", "sums"])


def _effects(sums: np.ndarray) -> dict[str, np.ndarray]:
    """Effect, standard error and p of the case term for every wavenumber; NaN where undefined."""
    herds, controls, cases = sums[:3]
    c = np.empty((5, 5, sums.shape[1]))
    c[ROW, COLUMN] = c[COLUMN, ROW] = sums[3:]
    spread = np.einsum("iiw->iw", c).copy()
    fitted = herds.copy()
    for k in range(CASE):
        free = c[k, k] > DEPENDENT * spread[k]
        slopes = np.where(free, c[k] / np.where(free, c[k, k], 1.0), 0.0)
        c = c - c[k][:, None] * slopes[None]
        fitted += free
    left = np.where(c[CASE, CASE] > DEPENDENT * spread[CASE], c[CASE, CASE], np.nan)
    effect = c[CASE, ABSORBANCE] / left
    residual = c[ABSORBANCE, ABSORBANCE] - effect * c[CASE, ABSORBANCE]
    freedom = controls + cases - fitted - 1
    usable = (freedom > 0) & (residual > ROUNDING * spread[ABSORBANCE])
    se = np.sqrt(np.where(usable, residual, np.nan) / np.where(usable, freedom, 1) / left)
    p = [t_two_sided(e / s, f) if s > 0 else np.nan for e, s, f in zip(effect, se, freedom)]
    return {"cases": cases.astype(int), "controls": controls.astype(int), "effect": effect, "se": se, "p": p}


def adjusted_scan(rows: DataFrame, wavenumbers: list[float]) -> DataFrame:
    """Per case bucket and wavenumber, the difference of cases from healthy rows at equal herd, parity and dim.

    ``rows`` has sample_id, herd_code, time_group, dim, parity (text class) and spectrum.  A missing
    absorbance leaves its row out of that wavenumber's fit only.  Returns cases and controls (fitted
    rows), effect, its standard error, the two-sided p and p_adj (Benjamini-Hochberg within the
    bucket).  All four are NULL if the other terms tell who is a case; all but the effect also if no
    degrees of freedom or no residuals are left.  A wavenumber without a fitted case has no row.
    """
    terms = F.array(*[F.expr(f"double({t})") for t in TERMS])
    rows = rows.select("herd_code", "sample_id", "time_group", terms.alias("terms"), "spectrum")
    # A large herd spans several ranges, and a range holds whole runs of herds.
    sorted_rows = rows.repartitionByRange("herd_code", "sample_id").sortWithinPartitions("herd_code")
    parts = sorted_rows.drop("sample_id").mapInPandas(_herd_parts, "herd_code string, time_group string, state array<double>")
    herds = parts.withColumn("salt", F.pmod(F.xxhash64("herd_code"), F.lit(SALTS)).cast("int")).groupBy("herd_code").applyInPandas(
        _within_herd, "time_group string, salt int, n long, sums array<double>")
    sums = add_sums(herds, ["time_group"])
    healthy = sums.where("time_group = 'healthy'").select(F.col("sums").alias("healthy"))

    def fit(batches):
        for table in batches:
            for bucket, own, shared in zip(table["time_group"], table["sums"], table["healthy"]):
                found = pd.DataFrame(_effects((np.asarray(own) + np.asarray(shared)).reshape(18, -1)))
                found.insert(0, "time_group", bucket)
                found.insert(1, "wavenumber", wavenumbers)
                yield found[found["cases"] > 0]

    schema = "time_group string, wavenumber double, cases bigint, controls bigint, effect double, se double, p double"
    tests = sums.where("time_group != 'healthy'").join(F.broadcast(healthy), F.lit(True)).mapInPandas(fit, schema)
    tests = tests.select("time_group", "wavenumber", "cases", "controls", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("effect", "se", "p")])
    return bh_adjust(tests, ["time_group"])
