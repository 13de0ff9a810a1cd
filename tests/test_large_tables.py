"""Wide rows must not gather in one place: the driver, one task or one Python batch."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dairyspec.operators.clean import clean_samples
from dairyspec.operators.features import spectrum_wide

LISTING = "path string, modification_time timestamp, length long, content binary"
DAMAGED = b"\0\0"  # a broken upload, made up for these tests


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("extra", ["spectrum", "band_original"])
def test_spectra_are_not_broadcast_when_samples_are_cleaned(spark, extra):
    wide = spark.range(20).selectExpr(
        "id as sample_id", "int(id % 3) as dim", "int(id % 2) as disease", "5D as disease_in", "1 as parity", "3D as totalfa",
        "4D as lactose", "3D as protein", "double(id) as milkweightlbs", "100D as cells")
    clean = clean_samples(wide, extra={extra: F.array(F.lit(0.5), F.lit(0.7))})
    assert "SortMergeJoin [sample_id" in _plan(clean) and "BroadcastHashJoin [sample_id" not in _plan(clean)
    assert clean.count() == 20


def test_a_sample_is_pivoted_where_its_rows_meet(spark):
    long = spark.range(6).selectExpr("id % 3 as sample_id", "1000D + int(id / 3) as wavenumber", "double(id) as value")
    wide = spectrum_wide(long, wavenumbers=[1000.0, 1001.0])
    assert _plan(wide).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, wide.collect())) == [(0, 0.0, 3.0), (1, 1.0, 4.0), (2, 2.0, 5.0)]
