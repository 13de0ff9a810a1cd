"""Jobs without reference SQL, checked against brute-force versions or round trips."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dairyspec.operators.linear import pls_solve
from dairyspec.plans import export, models, reports, spectra


def _rows_by_bucket(spark, folder):
    rows, band = models.spectral_rows(spark, folder)
    data = {}
    for r in rows.collect():
        data.setdefault(r.time_group, []).append(np.array(r.features))
    return data, band


def test_ridge_and_pls_fits_match_direct_solves(spark, data_root):
    folder = f"{data_root}/sf0.1"
    data, band = _rows_by_bucket(spark, folder)
    healthy = np.vstack(data["healthy"])
    ridge = {r.time_group: r for r in models.ridge_fit(spark, folder).collect()}
    pls = {r.time_group: r for r in models.pls_da_fit(spark, folder).collect()}
    vip = models.vip_scores(spark, folder).toPandas()
    for tg, fit in ridge.items():
        cases = np.vstack(data[tg])
        X = np.vstack([healthy, cases])
        y = np.concatenate([-np.ones(len(healthy)), np.ones(len(cases))])
        xc, yc = X - X.mean(0), y - y.mean()
        beta = np.linalg.solve(xc.T @ xc + np.eye(X.shape[1]), xc.T @ yc)
        assert fit.rows == len(y)
        assert np.allclose(fit.coef, beta, atol=1e-7)
        assert fit.intercept == pytest.approx(y.mean() - X.mean(0) @ beta, abs=1e-7)
        y01 = (y > 0).astype(float)
        yc01 = y01 - y01.mean()
        coef, icpt, W, q, tau = pls_solve(len(y), X.mean(0), xc.T @ xc, xc.T @ yc01, y01.mean(), yc01 @ yc01, 2)
        assert np.allclose(pls[tg].coef, coef, atol=1e-7)
        v = vip[vip.time_group == tg].vip.to_numpy()
        assert np.mean(v ** 2) == pytest.approx(1.0)
    assert len(band) == len(next(iter(ridge.values())).coef)


def test_spectrum_wide_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    wide = spectra.spectrum_wide(spark, folder)
    raw = spark.read.parquet(f"{folder}/milk_samples.parquet")
    cols = [c for c in raw.columns if c.startswith("wn_")]
    expr = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols]
    a = raw.select("sample_id", *expr).exceptAll(wide.select("sample_id", *cols))
    b = wide.select("sample_id", *cols).exceptAll(raw.select("sample_id", *expr))
    assert a.count() == 0 and b.count() == 0


def test_box_statistics_approx_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = reports.box_statistics_approx(spark, folder).toPandas()
    raw = spark.read.parquet(f"{folder}/milk_samples.parquet").toPandas()
    raw = raw[raw.disease.notna()]
    raw["outcome"] = np.where(raw.disease == 1, "Disease", "Health")
    for col, w in [("wn_1041_48", 1041.48), ("wn_2923_87", 2923.87)]:
        for outcome, grp in raw.groupby("outcome"):
            vals = np.sort(grp[col].dropna().to_numpy())
            row = approx[(approx.outcome == outcome) & (np.isclose(approx.wavenumber, w))].iloc[0]
            n = len(vals)
            for f, got in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
                ranks = np.nonzero(vals == got)[0]
                assert len(ranks) and np.min(np.abs(ranks - f * (n - 1))) <= max(1.0, 0.001 * n)


def test_written_result_files_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    written = {(r.model, r.file): r.rows for r in export.write_study_results(spark, folder, scratch).collect()}
    best = spark.read.parquet(f"{folder}/run_best_params.parquet")
    for model in ("pls", "ridge"):
        n = best.filter(F.col("model") == model).count()
        got = sum(v for (m, f), v in written.items() if m == model and f.startswith("best_") and "summary" not in f)
        assert got == n
    pre = glob.glob(os.path.join(scratch, "**", "pre.csv"), recursive=True)
    assert pre
    header = spark.read.option("header", True).csv(pre[0])
    assert header.columns[:2] == ["time_group", "feature"]
    assert header.groupBy("run_id", "time_group", "feature").count().filter("count > 1").count() == 0
    assert header.filter(~F.col("time_group").startswith("t_")).count() == 0
