"""Spectra that don't look like the others: lamp faults, bad fills, foreign samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .linear import packed_sums, square
from .stats import quartiles, value_counts

COMPONENTS = 2
LEAST_SAMPLES = 4


def spectral_outliers(rows: DataFrame, fence: float = 3.0) -> DataFrame:
    """(sample_id, t2, q, outlier) from the first two principal components of ``spectrum``.

    t2 is how far a sample lies out along the components, in units of their variance; q is what
    they leave unexplained.  An outlier exceeds the upper quartile of either by more than ``fence``
    interquartile ranges.  Samples with a missing or infinite value take no part and get NULLs, as
    do all samples if fewer than four are complete.  A component without variance adds nothing to t2.
    """
    complete = F.forall("spectrum", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = materialize(rows.select("sample_id", F.when(complete, F.col("spectrum")).alias("spectrum")), "outlier_spectra")
    known = rows.where("spectrum is not null")
    # Sums are taken relative to one of the spectra, so that a level they all share costs no precision.
    start = known.agg(F.min_by("spectrum", "sample_id")).first()[0]
    relative = F.zip_with("spectrum", F.lit(start or []).cast("array<double>"), lambda v, s: v - s)
    # One row: its size is set by the number of channels.
    found = packed_sums(known.select(F.lit(0).alias("all"), relative.alias("features")), ["all"], middle=0.0).first() if start else None
    if found is None or found["n"] < LEAST_SAMPLES:
        return rows.selectExpr("sample_id", "double(null) as t2", "double(null) as q", "boolean(null) as outlier")

    n, p = found["n"], len(start)
    total, products = np.array(found["sums"][:p]), np.array(found["sums"][p:])
    size, axes = np.linalg.eigh((square(products, p) - np.outer(total, total) / n) / (n - 1))
    size, axes, centre = size[-COMPONENTS:], axes[:, -COMPONENTS:], total / n
    weight = np.where(size > 1e-12 * size[-1], 1 / np.where(size > 0, size, 1.0), 0.0)

    def distances(batches):
        for table in batches:
            out = pd.DataFrame({"sample_id": table["sample_id"], "t2": np.nan, "q": np.nan})
            there = table["features"].notna().to_numpy()
            if there.any():
                x = np.vstack(table["features"][there].to_numpy()) - centre
                scores = x @ axes
                out.loc[there, "t2"] = scores ** 2 @ weight
                out.loc[there, "q"] = ((x - scores @ axes.T) ** 2).sum(axis=1)
            yield out

    measured = rows.select("sample_id", relative.alias("features")).mapInPandas(distances, "sample_id bigint, t2 double, q double")
    measured = materialize(measured.select("sample_id", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("t2", "q")]), "outlier_distances")
    long = measured.select(F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("t2", "q")])))
    bounds = quartiles(value_counts(long, "measure"), "measure").withColumn("bound", F.expr(f"q2 + {fence} * (q2 - q0)")).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("bound"))).alias(f"{c}_bound") for c in ("t2", "q")])
    return measured.join(F.broadcast(bounds), F.lit(True)).selectExpr("sample_id", "t2", "q", "t2 > t2_bound or q > q_bound as outlier")
