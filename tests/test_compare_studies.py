"""The comparison of studies against a plain count over all pairs of them."""

import math

from dairyspec.operators.metrics import place_studies
from dairyspec.plans import reports


def check_places(rows):
    for row in rows:
        peers = [r for r in rows if (r.time_group, r.feature_type) == (row.time_group, row.feature_type)]
        means = [round(r.outer_auc_mean, 9) for r in peers if r.outer_auc_mean is not None]
        assert row.studies == len(peers)
        if row.outer_auc_mean is None:
            assert row.place is None and row.behind is None
        else:
            own = round(row.outer_auc_mean, 9)
            assert row.place == 1 + sum(m > own for m in means)
            assert math.isclose(row.behind, max(means) - own, abs_tol=1e-12)


def test_ties_and_missing_means(spark):
    means = [(1, "spc", 0.8), (2, "spc", 0.8 + 1e-12), (3, "spc", 0.7), (4, "spc", None), (5, "spc_max20", None), (6, "my", 0.5)]
    table = spark.createDataFrame([(i, "ridge", "3", name, mean, None, None) for i, name, mean in means],
                                  "run_id long, model string, time_group string, feature_type string, "
                                  "outer_auc_mean double, outer_auc_ci_low double, outer_auc_ci_up double")
    rows = place_studies(table).collect()
    check_places(rows)
    assert {r.run_id: r.place for r in rows} == {1: 1, 2: 1, 3: 3, 4: None, 5: None, 6: 1}


def test_stored_studies(spark, data_root):
    rows = reports.compare_studies(spark, f"{data_root}/sf0.01").collect()
    check_places(rows)
    assert rows and len({(r.run_id, r.time_group, r.feature_type) for r in rows}) == len(rows)
