"""Linear models from distributed moments: ridge classifier and PLS-DA.

Both fits need only the count, sums and cross-products of the features.  They are summed per
sample group (healthy controls, each case bucket) in one pass over the rows, and the sums of a
bucket's cases and of the controls add up to those of its fit.  The healthy rows are therefore
read once for all buckets.  Each solve handles one p × p system, a size set by the feature
count, not by the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIDDLE = 0.5  # row-scaled features lie in [0, 1]; sums are taken about the middle
SALTS = 32


def _upper_index(p: int):
    return np.triu_indices(p)


def ridge_solve(n, mean, cxx, cxy, ybar, alpha: float):
    """Ridge on centred, unscaled data: β = (Cxx + αI)⁻¹ cxy, intercept ȳ - x̄ᵀβ."""
    p = len(mean)
    beta = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    return beta, float(ybar - mean @ beta)


def pls_components(cross, c_vec: np.ndarray, components: int, tol: float = 1e-12):
    """Weights W, loadings L and q, and τ of up to ``components`` PLS1 components.

    ``cross(w)`` is the product of the cross-product matrix C with ``w``, so that C need not be built.
    Each component: w = c/‖c‖, τ = wᵀCw, l = Cw/τ, q = cᵀw/τ, then C -= τ·l·lᵀ and c -= τ·q·l.  The
    products are corrected for the components before instead of changing C.  Stops early when
    ‖c‖ or τ vanishes.
    """
    scale0 = max(np.linalg.norm(c_vec), 1.0)
    weights, loadings = np.zeros((2, components, len(c_vec)))
    qs, taus = np.zeros((2, components))
    found = 0
    while found < components:
        norm = np.linalg.norm(c_vec)
        if norm <= tol * scale0:
            break
        w = c_vec / norm
        before = loadings[:found]
        cw = cross(w) - (taus[:found] * (before @ w)) @ before
        tau = float(w @ cw)
        if tau <= tol:
            break
        weights[found], loadings[found], taus[found] = w, cw / tau, tau
        qs[found] = float(c_vec @ w) / tau
        c_vec = c_vec - tau * qs[found] * loadings[found]
        found += 1
    return weights[:found].T, loadings[:found].T, qs[:found], taus[:found]


def pls_solve(n, mean, cxx, cxy, ybar, syy, components: int, tol: float = 1e-12, full: bool = False):
    """PLS1 on centred data scaled to unit sample sd, from its cross-products.

    Returns coefficients and intercept in original units, with the weights W, loadings q and τ
    per component (see ``pls_components``).
    """
    sd_x = np.sqrt(np.diag(cxx) / (n - 1)) if n > 1 else np.ones(len(mean))
    sd_x = np.where(sd_x > 0, sd_x, 1.0)
    sd_y = np.sqrt(syy / (n - 1)) if n > 1 else 1.0
    sd_y = sd_y if sd_y > 0 else 1.0
    W, L, q, tau = pls_components(lambda w: cxx @ (w / sd_x) / sd_x, cxy / (sd_x * sd_y), components, tol)
    coef = W @ np.linalg.solve(L.T @ W, q) * sd_y / sd_x if len(q) else np.zeros(len(mean))
    out = (coef, float(ybar - mean @ coef), W, q, tau)
    return out + (L, sd_x, sd_y) if full else out


def vip(W: np.ndarray, q: np.ndarray, tau: np.ndarray) -> np.ndarray:
    """Variable importance in projection; the mean of VIP² is 1."""
    p = W.shape[0]
    if W.shape[1] == 0:
        return np.full(p, np.nan)
    s = q ** 2 * tau
    return np.sqrt(p * (W ** 2 @ s) / s.sum())


def add_sums(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, n, sums) with the arrays of equal keys added up, from rows of keys, salt, n and sums.

    They are added in two steps, by ``salt`` first, so that no task gathers all arrays of a key.
    """
    def add(part: pd.DataFrame) -> pd.DataFrame:
        out = part.iloc[:1].copy()
        out["n"], out["sums"] = int(part["n"].sum()), [np.sum(np.vstack(part["sums"].to_numpy()), axis=0).tolist()]
        return out

    schema = parts.schema
    return parts.groupBy(*keys, "salt").applyInPandas(add, schema).groupBy(*keys).applyInPandas(add, schema).drop("salt")


def packed_sums(rows: DataFrame, keys: list[str], features: str = "features", middle: float = MIDDLE) -> DataFrame:
    """(keys, n, sums) per group: Σx about ``middle``, then the upper triangle of Σxxᵀ, in one array.

    Sums add and subtract, so the moments of any union of groups, or of all rows but a group,
    follow from them.  Each task sends one array per group, and they are merged in two steps, so
    that a group met by every task does not gather all of its arrays in one.
    """
    types = dict(rows.dtypes)
    schema = ", ".join([*[f"{k} {types[k]}" for k in keys], "salt int", "n long", "sums array<double>"])

    def partial(batches):
        held: dict = {}
        for table in batches:
            for key, part in table.groupby(keys, sort=False, dropna=False):
                x = np.vstack(part[features].to_numpy()).astype(float) - middle
                sums = np.concatenate([x.sum(axis=0), (x.T @ x)[_upper_index(x.shape[1])]])
                n, before = held.get(key, (0, 0.0))
                held[key] = n + len(x), before + sums
        for at, (key, (n, sums)) in enumerate(held.items()):
            salt = int(abs(sums[0]) * 1e6 + n + at) % SALTS
            yield pd.DataFrame([[*key, salt, n, sums.tolist()]], columns=[f.split()[0] for f in schema.split(", ")])

    return add_sums(rows.select(*keys, features).mapInPandas(partial, schema), keys)


def square(cells: np.ndarray, p: int) -> np.ndarray:
    """The symmetric p × p matrix whose upper triangle is ``cells``."""
    out = np.zeros((p, p))
    out[_upper_index(p)] = cells
    return out + np.triu(out, 1).T


def moments_from_sums(case: tuple, control: tuple, labels: tuple[float, float] = (1.0, -1.0)):
    """n, mean x, Cxx, cxy, mean y and syy of both classes together, from their (n, sums).

    ``labels`` are the values of y for cases and controls.
    """
    n, sums = case[0] + control[0], np.asarray(case[1]) + np.asarray(control[1])
    p = int((np.sqrt(9 + 8 * len(sums)) - 3) / 2 + 0.5)
    total, ybar = sums[:p], (case[0] * labels[0] + control[0] * labels[1]) / n
    cross = square(sums[p:], p) - np.outer(total, total) / n
    cxy = labels[0] * np.asarray(case[1])[:p] + labels[1] * np.asarray(control[1])[:p] - ybar * total
    syy = case[0] * (labels[0] - ybar) ** 2 + control[0] * (labels[1] - ybar) ** 2
    return n, MIDDLE + total / n, cross, cxy, ybar, syy


def ridge_from_sums(case: tuple, control: tuple, alpha: float = 1.0) -> tuple[np.ndarray, float] | None:
    """Ridge coefficients and intercept on ±1 labels from the (n, sums) of both classes; None if one is empty."""
    if case[0] <= 0 or control[0] <= 0:
        return None
    return ridge_solve(*moments_from_sums(case, control)[:5], alpha)


FIT_SCHEMA = T.StructType([
    T.StructField("time_group", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType()),
    T.StructField("vip", T.ArrayType(T.DoubleType())),
])


def case_control_fits(sums: DataFrame, buckets: list[str], method: str, control: str = "healthy",
                      alpha: float = 1.0, components: int = 2, labels=(1.0, -1.0)) -> DataFrame:
    """One fit per case bucket on its cases plus all controls, from the ``packed_sums`` by ``time_group``.

    ``labels`` gives the (case, control) label values: ±1 for ridge, 1/0 for PLS-DA.
    The controls' sums are one row, which meets the row of each bucket.
    """
    controls = sums.where(F.col("time_group") == control).select(F.col("n").alias("controls_n"), F.col("sums").alias("controls_sums"))
    pairs = sums.where(F.col("time_group").isin(*buckets)).join(F.broadcast(controls), F.lit(True))

    def fit(batches):
        for table in batches:
            for r in table.itertuples():
                n, mean, cxx, cxy, ybar, syy = moments_from_sums((r.n, r.sums), (r.controls_n, r.controls_sums), labels)
                if method == "ridge":
                    (coef, icpt), v = ridge_solve(n, mean, cxx, cxy, ybar, alpha), None
                else:
                    coef, icpt, W, q, tau = pls_solve(n, mean, cxx, cxy, ybar, syy, components)
                    v = vip(W, q, tau).tolist()
                yield pd.DataFrame({"time_group": [r.time_group], "rows": [int(n)], "coef": [coef.tolist()],
                                    "intercept": [icpt], "vip": [v]})

    return pairs.mapInPandas(fit, FIT_SCHEMA)
