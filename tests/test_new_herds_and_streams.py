"""Models without one herd, warning scores and attached instrument files against direct versions."""

import datetime
import struct

import numpy as np
import pytest

from dairyspec.functions.spectral import BAND_PRESETS, band_keep
from dairyspec.plans import models
from dairyspec.sources.samples import SpectralLayout, read_wide_csv

WAVENUMBERS = [900.0, 1000.0, 1100.0, 1200.0, 1300.0, 1400.0, 1500.0, 1600.0, 2900.0, 3100.0]
COVARIATES = "milkweightlbs double, cells double, parity int, totalfa double, lactose double, protein double"


def _bucket(d):
    return ">10" if d > 10 else "10-8" if 8 <= d <= 10 else {3.0: "3", 2.0: "2", 1.0: "1"}.get(d, "0")


@pytest.fixture(scope="module")
def tests_made(spark, tmp_path_factory):
    """A made-up sample table: herd 'c' has no controls, herd 'd' the only case of its bucket, and spectra repeat."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(160):
        herd = "abcd"[i % 4]
        disease = 1 if herd == "c" or i % 3 == 0 else [0, 0, 2][i % 3]
        days = float(rng.choice([1.0, 2.0, 20.0])) if disease else float("inf")
        if i == 3:
            disease, days = 1, 9.0
        spectrum = rng.integers(0, 4, len(WAVENUMBERS)).astype(float).tolist()
        if i % 29 == 5:
            spectrum[3] = None
        time = datetime.datetime(2023, 6, 1) + datetime.timedelta(days=int(rng.integers(0, 500)), minutes=i)
        rows.append((i, f"JM006 {i % 7}", herd, i // 2, time, 50, disease, days, 60.0, 100.0, None if i % 31 == 7 else 2, 3.0, 4.0, 3.0, *spectrum))
    schema = ("sample_id long, vial string, herd_code string, cow_id long, test_time timestamp_ntz, dim int, disease int, disease_in double, "
              + COVARIATES + "".join(f", wn_{w:.2f} double".replace(".", "_") for w in WAVENUMBERS))
    folder = str(tmp_path_factory.mktemp("herds"))
    spark.createDataFrame(rows, schema).write.parquet(folder + "/milk_samples.parquet")
    return folder, rows


def _features(row):
    x = [row[14 + k] for k in band_keep(WAVENUMBERS, "original")]
    if None in x:
        return None
    return [(v - min(x)) / (max(x) - min(x)) if max(x) > min(x) else v for v in x]


def _ridge(x, y):
    x, y = np.array(x), np.array(y, dtype=float)
    centred = x - x.mean(0)
    coef = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return coef, y.mean() - x.mean(0) @ coef


def test_models_without_a_herd_match_direct_fits(spark, tests_made):
    folder, rows = tests_made
    used = [(r[2], "healthy" if r[6] == 0 else _bucket(r[7]), _features(r)) for r in rows if r[6] in (0, 1) and r[10] and _features(r)]
    expected = {}
    for bucket in {b for _, b, _ in used} - {"healthy"}:
        here = [(herd, 1 if b == bucket else -1, x) for herd, b, x in used if b in (bucket, "healthy")]
        for herd in {h for h, y, _ in here if y == 1}:
            fitted, held = [r for r in here if r[0] != herd], [r for r in here if r[0] == herd]
            cases = [x for _, y, x in held if y == 1]
            controls = [x for _, y, x in held if y == -1]
            auc = None
            if controls and len({y for _, y, _ in fitted}) == 2:
                coef, level = _ridge([x for *_, x in fitted], [y for _, y, _ in fitted])
                a, b = (np.round(np.array(part) @ coef + level, 9) for part in (cases, controls))
                auc = float(np.mean((a[:, None] > b) + (a[:, None] == b) / 2))
            expected[bucket, herd] = (len(cases), len(controls), auc)
    found = {(r.time_group, r.herd_code): (r.cases, r.controls, r.auc) for r in models.herd_holdout_study(spark, folder).collect()}
    assert found.keys() == expected.keys() and any(v[2] is None for v in expected.values())
    for key, (cases, controls, auc) in expected.items():
        assert found[key][:2] == (cases, controls) and found[key][2] == (auc if auc is None else pytest.approx(auc, abs=1e-9))


def _upload(time, values=(1.0, 2.0, 3.0), version=0x4B, first=1000.0, last=1002.0):
    year, month, day, hour, minute = time
    head = bytearray(512)
    head[1] = version
    struct.pack_into("<idd", head, 4, len(values), first, last)
    struct.pack_into("<I", head, 32, minute | hour << 6 | day << 11 | month << 16 | year << 20)
    return bytes(head) + bytes(32) + struct.pack(f"<{len(values)}f", *values)


def test_csv_types_follow_from_the_header(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text("index,herd_code,parity,disease_in,test_time,other,1000,1001.5\n7,00120034,2.0,Inf,2023-01-02 03:04:05,01,0.5,NA\n")
    df = read_wide_csv(spark, str(path))
    assert tuple(df.first()) == (7, "00120034", 2, float("inf"), datetime.datetime(2023, 1, 2, 3, 4, 5), "01", 0.5, None)
    assert SpectralLayout.of(df).wavenumbers == (1000.0, 1001.5) and "original" in BAND_PRESETS
