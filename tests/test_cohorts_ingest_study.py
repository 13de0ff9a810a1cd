"""Laws of the random cohort operators, instrument decoding round trips, and the study."""

import os
import random
import shutil
import struct
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from dairyspec.operators import cohorts as J
from dairyspec.plans import study as ST


def clean_rows(spark):
    """Invented cohort input: cases in two buckets, healthy rows sharing some dims."""
    rng = np.random.default_rng(1)
    rows = []
    sid = 0
    for _ in range(300):
        sid += 1
        rows.append((sid, int(rng.integers(5, 15)), "healthy"))
    for tg in (">10", "3"):
        for _ in range(40):
            sid += 1
            rows.append((sid, int(rng.integers(5, 20)), tg))
    rows.append((sid + 1, None, "3"))
    return spark.createDataFrame(rows, "sample_id long, dim int, time_group string")


def test_matched_cohort_laws(spark):
    clean = clean_rows(spark)
    coh = J.matched_cohorts(clean).toPandas()
    base = clean.toPandas()
    healthy_dims = set(base[base.time_group == "healthy"].dim)
    for tg, grp in coh.groupby("time_group"):
        case_dims = set(base[(base.time_group == tg)].dim.dropna())
        controls = grp[grp.label == 0]
        assert len(controls) == len(case_dims & healthy_dims)
        assert set(controls.dim) <= case_dims
        assert (grp.label == 1).sum() == (base.time_group == tg).sum()


def test_per_case_laws(spark):
    clean = clean_rows(spark)
    base = clean.toPandas()
    for ranges in (1, 4):
        coh = J.matched_cohorts_per_case(clean, ranges=ranges).toPandas()
        for (tg, dim), cases in base[base.time_group != "healthy"].dropna().groupby(["time_group", "dim"]):
            ctrl = coh[(coh.time_group == tg) & (coh.dim == dim) & (coh.label == 0)]
            assert len(ctrl) == min(len(cases), ((base.time_group == "healthy") & (base.dim == dim)).sum())
            assert ctrl.sample_id.is_unique


def test_resample_fold_and_permutation_laws(spark):
    coh = J.kept_cohorts(J.matched_cohorts(clean_rows(spark)), 10)
    draws = J.balanced_resamples(coh, 7, ranges=3).toPandas()
    for _, g in draws.groupby(["time_group", "repeat"]):
        assert (g.label == 1).sum() == (g.label == 0).sum()
        assert g.sample_id.is_unique
    members = coh.select("time_group", "sample_id", "label")
    outer = J.outer_folds(members, 5, 2, ranges=3)
    op = outer.toPandas()
    for _, g in op.groupby(["time_group", "cv_repeat"]):
        n = len(g)
        sizes = g.outer_fold.value_counts().sort_index().tolist()
        assert sizes == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    inner = J.inner_folds(outer, 5, ranges=2).toPandas()
    merged = inner.merge(op, on=["time_group", "cv_repeat", "sample_id"], suffixes=("", "_own"))
    assert (merged.outer_fold != merged.outer_fold_own).all()
    one = J.balanced_resamples(coh, 1).drop("repeat")
    perms = J.permute_labels(one, 25, ranges=2).toPandas()
    ref = one.toPandas()
    for (tg, _), g in perms.groupby(["time_group", "permutation"]):
        r = ref[ref.time_group == tg]
        assert set(g.sample_id) == set(r.sample_id) and g.label.sum() == r.label.sum()


def test_draws_do_not_depend_on_partitioning(spark):
    coh = J.kept_cohorts(J.matched_cohorts(clean_rows(spark)), 10)
    a = sorted(map(tuple, J.balanced_resamples(coh.repartition(1), 3).collect()))
    b = sorted(map(tuple, J.balanced_resamples(coh.repartition(16), 3).collect()))
    assert a == b


def spc_bytes(first, last, values, version=0x4B):
    """A made-up instrument file in the supported layout (for tests only)."""
    head = bytearray(512)
    head[1] = version
    head[4:8] = struct.pack("<i", len(values))
    head[8:24] = struct.pack("<dd", first, last)
    return bytes(head) + bytes(32) + np.asarray(values, "<f4").tobytes()


def write_files(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)


def test_study_restart_equals_uninterrupted(spark, data_root, scratch):
    cfg = ST.light_config("ridge", feature_sets=("spc", "my+scc"), repeats=2, wave_units=7)
    full = ST.run_study(spark, f"{data_root}/sf0.1", cfg, folder=os.path.join(scratch, "full"))
    part = os.path.join(scratch, "part")
    with pytest.raises(ST.StudyStopped):
        ST.run_study(spark, f"{data_root}/sf0.1", cfg, folder=part, max_waves=2)
    log = os.path.join(part, "records", "log")
    before = sorted(map(tuple, spark.read.parquet(log).collect()))
    assert len(before) == 14
    # Made up for the test: the job died after it wrote its third wave and before it logged it.
    waves = os.path.join(part, "records", "waves")
    shutil.copytree(os.path.join(waves, before[0][-1]), os.path.join(waves, "died"))
    with pytest.raises(ValueError, match="repeats"):
        ST.run_study(spark, f"{data_root}/sf0.1", replace(cfg, repeats=3), folder=part)
    resumed = ST.run_study(spark, f"{data_root}/sf0.1", cfg, folder=part)
    # Finished units keep their wave, and every unit is logged once.
    after = sorted(map(tuple, spark.read.parquet(log).collect()))
    assert set(before) < set(after) and len({row[:-1] for row in after}) == len(after)
    for name in ("run_metrics", "run_holdout_scores", "run_best_params"):
        a = sorted(map(tuple, full[name].collect()))
        b = sorted(map(tuple, resumed[name].collect()))
        assert a == b and len(a) > 0
    # The planted signal near diagnosis is found from the spectrum.
    perf = {(r.time_group, r.feature_type): r.outer_auc_mean for r in full["performance"].collect()}
    near = [v for (tg, ft), v in perf.items() if ft == "spc" and tg in ("0", "1", "2", "3") and v is not None]
    assert near and max(near) > 0.6


def _most_pairs(cases, healthy, days):
    """Size of a largest matching, by augmenting paths."""
    partner = {}

    def place(case, seen):
        for i, day in enumerate(healthy):
            if abs(day - cases[case]) <= days and i not in seen:
                seen.add(i)
                if i not in partner or place(partner[i], seen):
                    partner[i] = case
                    return True
        return False

    return sum(place(case, set()) for case in range(len(cases)))


def test_day_matching_is_as_large_as_it_can_be(spark):
    rng = random.Random(4)
    for _ in range(200):
        cases, healthy = ([rng.randint(1, 60) for _ in range(rng.randint(0, 14))] for _ in range(2))
        found = J.day_matches(Counter(cases), Counter(healthy), 7)
        assert all(abs(a - b) <= 7 for a, b, *_ in found)
        assert sum(n for _, _, n, *_ in found) == _most_pairs(cases, healthy, 7)
    rows = [(i, rng.choice([None, *range(1, 50)]), rng.choice(["healthy", "healthy", "1", ">10"])) for i in range(120)]
    clean = spark.createDataFrame(rows, "sample_id long, dim int, time_group string")
    pairs = J.pairs_within(clean, 3, ranges=4).collect()
    days = {i: day for i, day, _ in rows}
    for group in ("1", ">10"):
        here = [p for p in pairs if p.time_group == group]
        assert len(here) == len({p.sample_id for p in here}) == len({p.control_id for p in here}) == _most_pairs(
            [d for _, d, g in rows if g == group and d], [d for _, d, g in rows if g == "healthy" and d], 3)
        assert all(abs(days[p.sample_id] - days[p.control_id]) <= 3 for p in here)
    cohort = J.matched_cohorts_within(clean, 3)
    assert cohort.count() == len(pairs) + sum(g != "healthy" for _, _, g in rows)


def test_permutation_null_keeps_class_counts(spark, data_root):
    cfg = ST.light_config("pls", permutations=4, feature_sets=("spc",), repeats=1)
    out = ST.run_study(spark, f"{data_root}/sf0.1", cfg)
    null = out["run_null_metrics"].toPandas()
    assert len(null) > 0 and set(null.permutation) == {1, 2, 3, 4}
    p = out["p_values"].toPandas().dropna(subset=["p"])
    assert ((p.p > 0) & (p.p <= 1)).all()


def test_study_without_kept_cohorts_returns_empty_tables(spark, data_root):
    from dairyspec.plans import study

    cfg = study.light_config("ridge", feature_sets=("spc",), min_rows=10**9, permutations=2)
    out = study.run_study(spark, data_root + "/sf0.001", cfg)
    assert out["skipped"].count() == len(cfg.buckets)
    for name in ("performance", "run_holdout_scores", "run_metrics", "run_null_metrics", "p_values"):
        assert out[name].count() == 0, name


def test_package_is_shipped_once_per_application(spark):
    import zipfile

    from dairyspec.session import ship_package

    archive = ship_package(spark)
    assert ship_package(spark) == archive
    names = zipfile.ZipFile(archive).namelist()
    assert "dairyspec/__init__.py" in names and "dairyspec/operators/moment_cv.py" in names
    assert "dairyspec/plans/sql/group_contrast.sql" in names and not any("__pycache__" in n for n in names)


def test_partitioned_stage_keeps_types_order_and_prunes(spark):
    from dairyspec.session import materialize

    df = spark.createDataFrame([("3", "spc", 1, 0.5), (">10", "my+scc", 2, 1.5), ("3", "my+scc", 3, 2.5)],
                               "time_group string, feature_type string, repeat int, v double")
    stage = materialize(df, "partitioned", ["time_group", "feature_type"])
    assert stage.schema == df.schema
    picked = stage.filter("time_group = '3' AND feature_type = 'spc'")
    assert [tuple(r) for r in picked.collect()] == [("3", "spc", 1, 0.5)]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time_group" in plan
