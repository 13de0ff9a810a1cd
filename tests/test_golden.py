"""Small hand-worked cases for the cleaning, spectral, model, metric and test operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dairyspec.functions import distributions as D
from dairyspec.functions.buckets import lead_time_bucket, parity_bucket, report_bucket
from dairyspec.functions.spectral import (band_keep, first_difference_expr, row_minmax_expr, savgol_expr,
                                          second_difference_expr)
from dairyspec.operators import clean as C
from dairyspec.operators import importance as I
from dairyspec.operators import metrics as M
from dairyspec.operators import stats as S


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def approx_list(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=tol)


def test_interpolation_and_group_fills(spark):
    data = [(i + 1, 7, v) for i, v in enumerate([None, 10.0, None, None, 40.0, None])]
    data += [(7, 8, None), (8, 8, None), (9, 9, 7.0), (10, None, None)]
    df = spark.createDataFrame(data, "sample_id long, dim int, milkweightlbs double").withColumn(
        "cells", F.col("milkweightlbs"))
    for ranges in (1, 3):
        out = C.interpolate_by_group(df, ranges=ranges).orderBy("sample_id")
        approx_list([r[0] for r in rows(out, "milkweightlbs")][:6], [None, 10, 20, 30, 40, 40])
    grp = C.fill_group_mean(C.interpolate_by_group(df)).orderBy("sample_id")
    assert rows(grp, "milkweightlbs")[0][0] == pytest.approx(28.0)
    full = C.impute(df).orderBy("sample_id")
    got = dict(rows(full, "sample_id", "milkweightlbs"))
    assert got[1] == pytest.approx(28.0)
    assert got[7] == pytest.approx(25.0) and got[8] == pytest.approx(25.0)


def test_interpolation_ranges_match_single_window(spark):
    rng = np.random.default_rng(3)
    data = [(i, int(rng.integers(0, 3)), None if rng.random() < 0.4 else float(rng.normal())) for i in range(400)]
    df = spark.createDataFrame(data, "sample_id long, dim int, milkweightlbs double").withColumn(
        "cells", F.col("milkweightlbs"))
    one = dict(rows(C.interpolate_by_group(df, ranges=1), "sample_id", "milkweightlbs"))
    many = dict(rows(C.interpolate_by_group(df, ranges=7), "sample_id", "milkweightlbs"))
    assert one.keys() == many.keys()
    for k in one:
        assert (one[k] is None and many[k] is None) or one[k] == pytest.approx(many[k])


def test_buckets(spark):
    df = spark.createDataFrame([(1, v) for v in [35.0, 11.0, 10.0, 7.5, 0.0, -1.0, None]] + [(0, float("inf"))],
                               "disease int, disease_in double")
    got = rows(df.select(lead_time_bucket().alias("b"), report_bucket().alias("r")), "b", "r")
    assert [g[0] for g in got[:7]] == [">10", ">10", "10-8", "0", "0", "0", "0"]
    assert [g[1] for g in got] == [None, ">10", "10-8", None, "0", None, None, "healthy"]
    par = spark.createDataFrame([(1,), (2,), (3,)], "parity int").select(parity_bucket().alias("p"))
    assert [r.p for r in par.collect()] == ["1", "2", "2+"]


def test_band_presets():
    axis = [999, 1000, 1580, 1700, 1701, 1800, 2800, 3000]
    pick = lambda p: [axis[i] for i in band_keep(axis, p)]
    assert pick("original") == [1000, 1701, 3000]
    assert pick("rmR4") == [1000, 1701, 1800, 2800, 3000]
    assert pick("report") == [1701, 1800, 2800]


def test_spectral_filters(spark):
    df = spark.createDataFrame([([float(i * i) for i in range(9)], [float(v) for v in (1, 3, 2, 5, 4, 8, 7, 9, 6)])],
                               "a array<double>, b array<double>")
    r = df.select(savgol_expr(F.col("a"), 9).alias("sa"), savgol_expr(F.col("b"), 9).alias("sb")).first()
    approx_list(r.sa, [0, 2, 4, 6, 8, 10, 12, 14, 16], 1e-9)
    approx_list(r.sb, [v / 84 for v in (78, 82, 86, 90, 93, 69, 19, -31, -81)], 1e-9)
    d = spark.createDataFrame([([0.0, 1.0, 4.0, 9.0, 16.0],)], "x array<double>").select(
        first_difference_expr(F.col("x"), 5).alias("d1"), second_difference_expr(F.col("x"), 5).alias("d2")).first()
    assert d.d1 == [2.0, 4.0, 6.0] and d.d2 == [2.0]
    mm = spark.createDataFrame([([2.0, 4.0, 6.0],), ([5.0, 5.0, 5.0],)], "x array<double>").select(
        row_minmax_expr(F.col("x")).alias("m")).collect()
    assert mm[0].m == [0.0, 0.5, 1.0] and mm[1].m == [5.0, 5.0, 5.0]


def test_intervals(spark):
    df = spark.createDataFrame([("a", v) for v in [0.6, 0.7, 0.8, 0.7, 0.7]], "k string, value double")
    n = M.mean_ci_normal(df, ["k"]).first()
    t = M.mean_ci_t(df, ["k"]).first()
    assert n.mean == pytest.approx(0.7)
    assert n.ci_up - n.mean == pytest.approx(0.055437, abs=1e-6)
    assert t.ci_up - t.mean == pytest.approx(0.087799, abs=1e-6)
    assert D.t_quantile(0.975, 4) == pytest.approx(2.776445, abs=1e-6)
    assert D.t_quantile(0.975, 49) == pytest.approx(2.009575, abs=1e-6)


def test_permutation_p_value(spark):
    obs = spark.createDataFrame([("a", "auc", 0.7)], "k string, metric string, observed double")
    null = spark.createDataFrame([("a", "auc", v) for v in [0.5, 0.7, 0.8, 0.6]], "k string, metric string, value double")
    assert M.permutation_p_values(obs, null, ["k"]).first().p == pytest.approx(0.6)


def test_box_and_density(spark):
    df = spark.createDataFrame([("v", "g", float(x)) for x in [1, 2, 3, 4, 5, 6, 7, 100]],
                               "variable string, grp string, value double")
    for ranges in (1, 3):
        b = S.box_statistics(df, ["variable", "grp"], ranges=ranges).first()
        assert (b.q1, b.median, b.q3) == (pytest.approx(2.75), pytest.approx(4.5), pytest.approx(6.25))
        assert (b.whisker_low, b.whisker_high, b.outliers, b.mean) == (1.0, 7.0, 1, pytest.approx(16.0))
    dens = S.density_profile(df, ["variable", "grp"]).collect()
    assert len(dens) == 512
    xs = np.array([r.x for r in sorted(dens, key=lambda r: r.point)])
    ys = np.array([r.density for r in sorted(dens, key=lambda r: r.point)])
    h = 1.550914
    vals = np.array([1, 2, 3, 4, 5, 6, 7, 100.0])
    brute = np.exp(-0.5 * ((xs[:, None] - vals) / h) ** 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose(ys, brute, rtol=1e-9)


def test_rank_sum_and_bh(spark):
    assert D.rank_sum_p(0, 3, 3, 0) == pytest.approx(0.1)
    long = spark.createDataFrame(
        [("v", "a", float(x)) for x in [1, 2, 2, 3]] + [("v", "b", float(x)) for x in [2, 3, 4, 5]],
        "variable string, grp string, value double")
    for ranges in (1, 2):
        t = S.pairwise_rank_sum(long, "variable", "grp", ["a", "b"], ranges=ranges).first()
        assert t.u == pytest.approx(2.5) and t.p == pytest.approx(0.136658, abs=1e-6)
    ps = spark.createDataFrame([("f", p) for p in [0.01, 0.03, 0.04, 0.2]], "fam string, p double")
    adj = sorted(r.p_adj for r in S.bh_adjust(ps, "fam").collect())
    approx_list(adj, [0.04, 0.053333, 0.053333, 0.2])


def test_rank_sum_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(0, 20, 60).astype(float)
    b = rng.integers(3, 25, 70).astype(float)
    long = spark.createDataFrame([("v", "a", float(x)) for x in a] + [("v", "b", float(x)) for x in b],
                                 "variable string, grp string, value double")
    got = S.pairwise_rank_sum(long, "variable", "grp", ["a", "b"], ranges=4).first()
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert got.u == pytest.approx(u)
    _, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    assert got.p == pytest.approx(D.rank_sum_p(u, len(a), len(b), float((counts ** 3 - counts).sum())))


def test_regression(spark):
    pairs = spark.createDataFrame([("m", float(i), float(x), float(y)) for i, (x, y) in
                                   enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))],
                                  "model string, wavenumber double, x double, y double")
    r = I.importance_regression(pairs).first()
    assert r.slope == pytest.approx(0.6) and r.intercept == pytest.approx(2.2)
    assert r.se_slope == pytest.approx(0.282843, abs=1e-6) and r.t_slope == pytest.approx(2.121320, abs=1e-6)
    assert r.p_slope == pytest.approx(0.124027, abs=1e-6) and r.r2 == pytest.approx(0.6)


def test_read_wide_csv(spark, scratch):
    from dairyspec.sources.samples import SpectralLayout, pack_spectrum, read_wide_csv

    path = f"{scratch}/wide.csv"
    with open(path, "w") as fh:
        # A made-up wide table: unnamed row label, R-style spectral headers, NA and Inf tokens.
        fh.write(",disease,disease_in,X1041.48,X1000.5,X999.0,X1100.25,X1200,X1300,X1400,day_group\n")
        fh.write("1,0,Inf,0.5,0.4,0.3,0.6,0.7,0.8,0.9,early\n")
        fh.write("2,1,3,NA,0.2,0.1,0.3,0.4,0.5,0.6,late\n")
    df = read_wide_csv(spark, path)
    layout = SpectralLayout.of(df)
    assert list(layout.wavenumbers) == [999.0, 1000.5, 1041.48, 1100.25, 1200.0, 1300.0, 1400.0]
    packed, _ = pack_spectrum(df, layout)
    rows = {r.sample_id: r for r in packed.collect()}
    assert rows[1].disease_in == float("inf") and rows[2].disease_in == 3.0
    assert rows[1].spectrum == [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert rows[2].spectrum[2] is None and rows[2].day_group == "late"


def test_group_contrast_has_a_row_per_channel_and_ignores_other_rows(spark, scratch):
    from dairyspec.plans.reports import group_contrast

    channels = [f"wn_{w}_00" for w in range(1000, 1008)]
    # Made-up sample table: one healthy row, one case two days out, and rows that feed neither mean.
    rows = [(1, 0, float("inf"), *[1.0] * 8), (2, 1, 2.0, *[3.0] * 8), (3, 1, 9.0, *[50.0] * 8),
            (4, 2, 1.0, *[70.0] * 8)]
    schema = "sample_id long, disease int, disease_in double, " + ", ".join(f"{c} double" for c in channels)
    spark.createDataFrame(rows, schema).write.parquet(scratch + "/with/milk_samples.parquet")
    got = group_contrast(spark, scratch + "/with").orderBy("wavenumber").collect()
    assert [r["wavenumber"] for r in got] == [float(w) for w in range(1000, 1008)]
    assert all(r["mean_h"] == 1.0 and r["mean_c"] == 3.0 and r["contrast"] == 2.0 for r in got)
    spark.createDataFrame(rows[2:], schema).write.parquet(scratch + "/without/milk_samples.parquet")
    none = group_contrast(spark, scratch + "/without").collect()
    assert len(none) == 8 and all(r["mean_h"] is None and r["contrast"] is None for r in none)
