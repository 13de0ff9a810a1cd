"""Inputs at the edge of what the jobs accept, all made up for these tests."""

import pytest
from pyspark.sql import functions as F

from dairyspec.functions.spectral import savgol_expr
from dairyspec.operators import importance, metrics, stats


def test_a_null_at_the_centre_leaves_the_derivative(spark):
    x = [float(i * i) for i in range(12)]
    x[5] = None
    found = spark.createDataFrame([(x,)], "x array<double>").select(savgol_expr(F.col("x"), 12).alias("d")).first().d
    assert found[5] == pytest.approx(10.0)
    assert [i for i, v in enumerate(found) if v is not None] == [5]


def test_a_constant_model_does_not_fail_the_regression(spark):
    rows = [("flat", float(i), 1.0, float(i)) for i in range(5)] + [("level", float(i), float(i), 2.0) for i in range(5)] \
        + [("good", float(i), float(i), 2.0 * i + (i % 2)) for i in range(5)]
    pairs = spark.createDataFrame(rows, "model string, wavenumber double, x double, y double")
    found = {r.model: r for r in importance.importance_regression(pairs).collect()}
    assert set(found) == {"flat", "level", "good"}
    assert found["flat"].slope is None and found["good"].slope == pytest.approx(2.0)
    assert len(importance.reverse_fit_band(pairs).collect()) == 15


def test_a_fit_without_scores_keeps_its_row(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.1), (1, 0, 0.9), (2, 1, None), (2, 0, None)]
    scores = spark.createDataFrame(rows, "fit int, label int, score double")
    for ranges in (1, 4):
        area = metrics.roc_auc(scores, "fit", ranges=ranges)
        assert {(r.fit, r.positives, r.negatives, r.auc) for r in area.collect()} == {(1, 1, 2, 0.75), (2, 0, 0, None)}


def test_value_ranges_split_only_large_groups(spark, monkeypatch):
    rows = spark.createDataFrame([("large", float(i), 1) for i in range(60)] + [("small", float(i), 1) for i in range(5)],
                                 "part string, value double, n int")
    monkeypatch.setattr(stats, "LARGE_GROUP", 20)
    split = stats.with_value_ranges(rows, "part", "value", 4).groupBy("part").agg(F.countDistinct(stats.RANGE).alias("n"))
    assert {r.part: r.n for r in split.collect()} == {"large": 4, "small": 1}
    below = stats.running_totals(rows, "part", "value", ["n"], 4).collect()
    assert all(r.below_n == r.value for r in below) and len(below) == 65


def test_a_variable_without_tests_keeps_its_cells(spark):
    tests = spark.createDataFrame([("a", "x", "y", 0.5, 0.25)], "variable string, group_a string, group_b string, p double, p_adj double")
    cells = stats.p_value_cells(tests, "variable", ["x", "y", "z"], ["a", "b"]).collect()
    assert {(r.variable, r.row_group, r.col_group): r.cell for r in cells} == {
        (v, row, col): "0.5000/0.2500" if (v, row, col) == ("a", "y", "x") else "NA/NA"
        for v in "ab" for row, col in (("y", "x"), ("z", "x"), ("z", "y"))}


def test_the_overlay_scales_by_the_largest_importance(spark):
    imp = spark.createDataFrame([("m", 1.0, 2.0), ("m", 2.0, 8.0)], "model string, wavenumber double, importance double")
    spectrum = spark.createDataFrame([(1.0, 4.0)], "wavenumber double, mean_abs double")
    assert importance.importance_overlay(imp, spectrum).first().scaled == 8.0
