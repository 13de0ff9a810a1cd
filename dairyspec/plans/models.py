"""Per-bucket model fits over the whole cleaned table: ridge, PLS-DA and their importance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import CASE_BUCKETS
from ..functions.spectral import dot_expr, row_minmax_expr
from ..operators import linear as L
from ..operators.clean import clean_samples
from ..operators.metrics import roc_auc
from ..session import materialize
from .samples import samples


def spectral_rows(spark: SparkSession, data_dir: str, preset: str = "original", keep: tuple[str, ...] = ()):
    """(sample_id, time_group, features) with the row-scaled band, complete rows only.

    ``keep`` names columns of the sample table to carry along.
    """
    df, layout = samples(spark, data_dir)
    band = layout.band(preset)
    more = {c: F.col(c) for c in keep if c not in ("dim", "disease", "disease_in")}  # those are there anyway
    clean = clean_samples(df, extra={f"band_{preset}": band.array(), **more}, impute_values=False)
    rows = clean.select("sample_id", "time_group", *keep, row_minmax_expr(F.col(f"band_{preset}")).alias("features"))
    rows = rows.filter(F.forall("features", lambda v: v.isNotNull()))
    return rows, band


def _fits(spark, data_dir, method: str, **kw):
    rows, band = spectral_rows(spark, data_dir)
    rows = materialize(rows)
    sums = L.packed_sums(rows, ["time_group"])
    labels = (1.0, -1.0) if method == "ridge" else (1.0, 0.0)
    fits = L.case_control_fits(sums, CASE_BUCKETS, method, labels=labels, **kw)
    return rows, band, fits


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge classifier (alpha 1, ±1 labels) per case bucket against all healthy rows."""
    _, _, fits = _fits(spark, data_dir, "ridge", alpha=alpha)
    return fits.select("time_group", "rows", "coef", "intercept")


def coefficient_importance(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """|ridge coefficient| per bucket and wavenumber."""
    _, band, fits = _fits(spark, data_dir, "ridge", alpha=alpha)
    wn = band.wavenumber_array()
    return fits.select("time_group", F.inline(F.arrays_zip(wn.alias("wavenumber"),
                                                           F.transform("coef", lambda c: F.abs(c)).alias("importance"))))


def pls_da_fit(spark: SparkSession, data_dir: str, components: int = 2) -> DataFrame:
    """Two-component PLS-DA per bucket, with every used sample's continuous score."""
    rows, _, fits = _fits(spark, data_dir, "pls", components=components)
    # One row holds all models, at most one per bucket.  A healthy row is scored by each of them, a case by its bucket's.
    models = fits.agg(F.collect_list(F.struct("time_group", "coef", "intercept")).alias("models"))
    used = F.filter("models", lambda m: (F.col("time_group") == "healthy") | (m["time_group"] == F.col("time_group")))
    return rows.join(F.broadcast(models), F.lit(True)).select(
        "sample_id", (F.col("time_group") != "healthy").cast("int").alias("label"),
        F.inline(F.transform(used, lambda m: F.struct(
            m["time_group"].alias("time_group"), (m["intercept"] + dot_expr(F.col("features"), m["coef"])).alias("score"),
            m["intercept"].alias("intercept"), m["coef"].alias("coef"))))).select(
        "time_group", "sample_id", "label", "score", "intercept", "coef")


def vip_scores(spark: SparkSession, data_dir: str, components: int = 2) -> DataFrame:
    """VIP of each bucket's two-component PLS-DA model, per wavenumber."""
    _, band, fits = _fits(spark, data_dir, "pls", components=components)
    wn = band.wavenumber_array()
    return fits.select("time_group", F.inline(F.arrays_zip(wn.alias("wavenumber"), F.col("vip").alias("vip"))))


def herd_holdout_study(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """How well a ridge model of all other herds finds the cases of each herd.

    A model without a herd needs no fit of its own over the rows: the herd's sums are taken from
    the total.  Each herd's rows then meet its models once, and AUCs are exact.  NULL where a herd
    has no controls, or where the other herds lack a class.
    """
    rows, _ = spectral_rows(spark, data_dir, keep=("herd_code",))
    rows = materialize(rows, "herd_rows")
    sums = materialize(L.packed_sums(rows, ["time_group", "herd_code"]), "herd_sums")

    def total(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"time_group": part["time_group"].iloc[:1], "all_n": [int(part["n"].sum())],
                             "all_sums": [np.sum(np.vstack(part["sums"].to_numpy()), axis=0).tolist()]})

    # Herds are added up in hash parts first, however many there are; the totals are one row per bucket.
    schema = "time_group string, all_n long, all_sums array<double>"
    parts = sums.groupBy("time_group", F.pmod(F.xxhash64("herd_code"), F.lit(L.SALTS))).applyInPandas(total, schema)
    totals = materialize(parts.withColumnsRenamed({"all_n": "n", "all_sums": "sums"}).groupBy("time_group").applyInPandas(total, schema),
                         "bucket_sums")
    controls = sums.where("time_group = 'healthy'").select("herd_code", F.col("n").alias("healthy_n"), F.col("sums").alias("healthy_sums"))
    healthy = totals.where("time_group = 'healthy'").select(F.col("all_n").alias("controls_n"), F.col("all_sums").alias("controls_sums"))
    left_out = (sums.where("time_group != 'healthy'").join(controls, "herd_code", "left")
                .join(F.broadcast(totals), "time_group").join(F.broadcast(healthy), F.lit(True), "left"))

    def without(n, sums, herd_n, herd_sums):
        if n is None or pd.isna(n):
            return 0, 0.0
        return (n, np.asarray(sums)) if herd_n is None or pd.isna(herd_n) else (int(n - herd_n), np.asarray(sums) - np.asarray(herd_sums))

    def fit(batches):
        for table in batches:
            fits = [L.ridge_from_sums(without(r.all_n, r.all_sums, r.n, r.sums),
                                      without(r.controls_n, r.controls_sums, r.healthy_n, r.healthy_sums), alpha)
                    for r in table.itertuples()]
            yield pd.DataFrame({"time_group": table["time_group"], "herd_code": table["herd_code"],
                                "coef": [f and f[0].tolist() for f in fits], "intercept": [f and f[1] for f in fits]})

    models = left_out.mapInPandas(fit, "time_group string, herd_code string, coef array<double>, intercept double")
    per_herd = materialize(models.groupBy("herd_code").agg(F.collect_list(F.struct("time_group", "coef", "intercept")).alias("models")), "herd_models")
    # A healthy row is scored by all models of its herd, a case by that of its bucket.
    used = F.filter("models", lambda m: (F.col("time_group") == "healthy") | (m["time_group"] == F.col("time_group")))
    scores = rows.join(per_herd, "herd_code").select(
        "herd_code", (F.col("time_group") != "healthy").cast("int").alias("label"),
        F.inline(F.transform(used, lambda m: F.struct(
            m["time_group"].alias("time_group"),
            F.round(m["intercept"] + dot_expr(F.col("features"), m["coef"]), 9).alias("score")))))
    keys = ["time_group", "herd_code"]
    scores = materialize(scores, "herd_scores")
    counts = scores.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("cases"), F.count_if(F.col("label") == 0).alias("controls"))
    return counts.join(roc_auc(scores, keys).select(*keys, "auc"), keys, "left")


def fit_warning_model(spark: SparkSession, data_dir: str, before: str, days: int = 3, alpha: float = 1.0) -> DataFrame:
    """(coef, intercept) of a ridge model of disease within ``days``, from tests before a moment.

    One row; both values are NULL if the earlier tests lack a class.
    """
    rows, _ = spectral_rows(spark, data_dir, keep=("test_time", "disease", "disease_in"))
    sick = (F.col("disease") == 1) & F.col("disease_in").between(0, days)
    rows = rows.where(F.col("test_time") < F.lit(before).cast("timestamp_ntz")).where(sick | (F.col("disease") == 0))
    # Two rows: the sums of both classes.
    found = {r["disease"]: (r["n"], r["sums"]) for r in L.packed_sums(rows, ["disease"]).collect()}
    fitted = L.ridge_from_sums(found.get(1, (0, 0.0)), found.get(0, (0, 0.0)), alpha)
    return spark.createDataFrame([(fitted[0].tolist(), fitted[1]) if fitted else (None, None)], "coef array<double>, intercept double")
