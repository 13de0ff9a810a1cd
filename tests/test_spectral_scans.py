"""The adjusted spectral scan and the outlier search against direct versions."""

import numpy as np
import pytest

from dairyspec.functions.distributions import t_two_sided
from dairyspec.operators.adjusted import adjusted_scan
from dairyspec.operators.outliers import spectral_outliers
from dairyspec.plans import spectra
from dairyspec.sources.samples import SpectralLayout, read_sample_table

WAVENUMBERS = [1000.0, 1100.0, 1200.0, 1300.0]
SCHEMA = "sample_id long, herd_code string, time_group string, dim int, parity string, spectrum array<double>"


def _made_rows(shift=0.0):
    """Made-up tests: herd 'd' has cases only, '2' occurs in one herd only, and the last channel never varies."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        herd = "aaaabbcd"[i % 8]
        group = "3" if herd == "d" or rng.random() < 0.2 else "10-8" if rng.random() < 0.1 else "healthy"
        spectrum = (rng.normal(0.1, 0.02, 4) + 0.03 * (group == "3") + 0.5 * (herd == "b") + shift * (herd == "a")).tolist()
        spectrum[3] = 0.3
        if i % 17 == 4:
            spectrum[1] = None
        if group == "10-8":
            spectrum[2] = None
        rows.append((i, herd, group, int(rng.integers(3, 300)), "2" if herd == "c" else "1" if rng.random() < 0.5 else "2+", spectrum))
    # A bucket whose only case is alone in its herd: the herd tells that it is one.
    return [*rows, (900, "e", "1", 20, "1", [0.2, 0.2, 0.2, 0.2])]


def _direct_fit(rows, bucket, channel):
    used = [r for r in rows if r[2] in ("healthy", bucket) and r[5][channel] is not None]
    others = np.array([[r[3], *[r[4] == c for c in ("1", "2", "2+")], *[r[1] == h for h in "abcde"]] for r in used], dtype=float)
    case = np.array([r[2] == bucket for r in used], dtype=float)
    y = np.array([r[5][channel] for r in used])
    full = np.column_stack([others, case])
    rank = np.linalg.matrix_rank(full)
    counts = (int(case.sum()), int((1 - case).sum()))
    if rank == np.linalg.matrix_rank(others):
        return *counts, None, None, None
    effect = np.linalg.pinv(full)[-1] @ y
    freedom, residual = len(used) - rank, y - full @ (np.linalg.pinv(full) @ y)
    if freedom <= 0 or np.abs(residual).max() < 1e-12:
        return *counts, effect, None, None
    rest = case - others @ (np.linalg.pinv(others) @ case)
    se = np.sqrt(residual @ residual / freedom / (rest @ rest))
    return *counts, effect, se, t_two_sided(effect / se, freedom)


def test_adjusted_scan_matches_fits_with_a_level_per_herd(spark):
    rows = _made_rows()
    got = {(r.time_group, r.wavenumber): r for r in adjusted_scan(spark.createDataFrame(rows, SCHEMA).repartition(5), WAVENUMBERS).collect()}
    expected = {(b, w): _direct_fit(rows, b, k) for b in ("3", "10-8", "1") for k, w in enumerate(WAVENUMBERS)}
    assert set(got) == {k for k, v in expected.items() if v[0]}
    for key, row in got.items():
        cases, controls, *figures = expected[key]
        assert (row.cases, row.controls) == (cases, controls)
        for value, wanted in zip((row.effect, row.se, row.p), figures):
            assert (value is None) == (wanted is None), (key, row, figures)
            assert value is None or value == pytest.approx(wanted, rel=1e-7, abs=1e-12)
        assert (row.p_adj is None) == (row.p is None)
    assert got["1", 1000.0].effect is None and got["3", 1300.0].se is None


def test_a_herd_wide_shift_changes_no_effect(spark):
    results = [sorted(adjusted_scan(spark.createDataFrame(_made_rows(shift), SCHEMA), WAVENUMBERS).where("wavenumber < 1300").collect())
               for shift in (0.0, 25.0)]
    for before, after in zip(*results):
        assert before[:4] == after[:4]
        assert [v for v in before[4:] if v is not None] == pytest.approx([v for v in after[4:] if v is not None], rel=1e-6)


def test_adjusted_scan_of_an_empty_table(spark):
    assert adjusted_scan(spark.createDataFrame([], SCHEMA), WAVENUMBERS).collect() == []


def test_outliers_match_a_direct_decomposition(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = read_sample_table(spark, folder)
    band = SpectralLayout.of(table).band("original")
    rows = table.select("sample_id", *band.columns).toPandas().set_index("sample_id")
    known = rows[np.isfinite(rows).all(axis=1)]
    x = known.to_numpy() - known.to_numpy().mean(axis=0)
    u, s, v = np.linalg.svd(x, full_matrices=False)
    t2 = (u[:, :2] ** 2).sum(axis=1) * (len(x) - 1)
    q = ((x - (u[:, :2] * s[:2]) @ v[:2]) ** 2).sum(axis=1)

    def far(d):
        low, high = np.quantile(d, [0.25, 0.75])
        return d > high + 3 * (high - low)

    expected = {i: row for i, *row in zip(known.index, t2, q, far(t2) | far(q))}
    got = spectra.spectral_outliers(spark, folder).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.sample_id in expected:
            assert (row.t2, row.q) == pytest.approx(expected[row.sample_id][:2], rel=1e-6, abs=1e-12)
            assert row.outlier == expected[row.sample_id][2]
        else:
            assert row.t2 is row.q is row.outlier is None
    assert sum(r.t2 or 0 for r in got) == pytest.approx(2 * (len(x) - 1))


def test_too_few_complete_spectra_give_no_outliers(spark):
    rows = [(1, [0.1, 0.2]), (2, [0.1, None]), (3, [0.1, float("inf")]), (4, [0.3, 0.2]), (5, [0.1, 0.5])]
    for made in (rows, rows[1:3], []):
        got = spectral_outliers(spark.createDataFrame(made, "sample_id long, spectrum array<double>")).collect()
        assert [tuple(r)[1:] for r in got] == [(None, None, None)] * len(made)
