"""Study result tables: reading stored runs, stacking models and exporting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_TABLES = ["run_metrics", "run_inner_metrics", "run_best_params", "run_holdout_scores",
                 "run_importance", "run_null_metrics"]


def read_result(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored result table (Parquet) from ``data_dir``."""
    if name not in RESULT_TABLES:
        raise ValueError(f"unknown result table {name!r}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def union_model_results(results: dict[str, DataFrame], model_col: str = "model") -> DataFrame:
    """Tag each model's table with its name and stack them by column name, keeping duplicates.

    Columns that a table lacks are NULL there.
    """
    frames = [df.withColumn(model_col, F.lit(m)) for m, df in results.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


FILE_KEYS = ["time_group", "feature", "feature_type", "param"]
FILE_COUNTERS = ["run_id", "repeat", "cv_repeat", "outer_fold", "inner_fold", "fold", "permutation"]


def read_result_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The exported result files of several models (model -> CSV path) as one table with a ``model`` column.

    Files are matched by column name, so their columns may come in any order and some may be
    missing.  Lead-time labels lose the 't_' that some of the files have.  Counters are whole
    numbers and all other columns but the keys are measures.
    """
    def typed(path: str) -> DataFrame:
        table = spark.read.option("header", True).csv(path)
        kinds = {c: "string" if c in FILE_KEYS else "bigint" if c in FILE_COUNTERS else "double" for c in table.columns}
        return table.select(*[(F.regexp_replace(c, "^t_", "") if c == "time_group" else F.col(f"`{c}`").cast(kind)).alias(c)
                              for c, kind in kinds.items()])

    return union_model_results({model: typed(path) for model, path in paths.items()})
