"""Export study results as the classic per-model result files (CSV folders)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..session import fresh_path
from ..sources.results import read_result

# File stem of the winners table per tuned parameter.
BEST_FILES = {"n_components": "best_components", "alpha": "best_alphas", "n_estimators": "best_n_estimators",
              "units": "best_units"}


def _prefixed(col: str = "time_group"):
    return F.concat(F.lit("t_"), F.col(col)).alias(col)


def result_files(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """File name -> DataFrame (with a ``model`` column) for the eight result files.

    ``tables`` holds run_metrics, run_inner_metrics, run_best_params, run_importance and,
    when present, run_null_metrics and skipped.  Lead-time labels get a 't_' prefix in
    the performance, importance, permutation and p-value files only.  The last column,
    ``run_id``, tells apart the runs of one model.
    """
    files: dict[str, DataFrame] = {}
    metrics = tables["run_metrics"].distinct()
    perf = M.performance_table(metrics, ["run_id", "model", "time_group", "feature_type"])
    files["pre.csv"] = perf.select("model", _prefixed(), F.col("feature_type").alias("feature"),
                                   *[c for c in perf.columns if c not in ("run_id", "model", "time_group", "feature_type")], "run_id")
    imp = tables["run_importance"]
    files["imp.csv"] = imp.select("model", _prefixed(), F.col("feature_type").alias("feature"), "repeat", "cv_repeat",
                                  "outer_fold", "wavenumber",
                                  F.col("importance"), "run_id")
    best = tables["run_best_params"]
    files["best.csv"] = best.select("model", "param", "time_group", "feature_type", "repeat", "cv_repeat",
                                    F.col("outer_fold").alias("fold"), F.col("best_value"), "best_val_auc", "run_id")
    summ = M.best_parameter_summary(best)
    files["best_summary.csv"] = summ.select("model", "param", "time_group", "feature_type", "mean",
                                            F.col("sd").alias("std"), "min", "max", "median", "run_id")
    inner = tables["run_inner_metrics"]
    files["detailed_cv_metrics.csv"] = inner.select(
        "model", "param", "repeat", "cv_repeat", "outer_fold", "inner_fold", "param_value", *M.INNER_METRICS,
        "time_group", "feature_type", "run_id")
    if "run_null_metrics" in tables:
        null = tables["run_null_metrics"]
        files["permu.csv"] = null.select("model", _prefixed(), F.col("feature_type").alias("feature"), "permutation",
                                         *[f"null_{m}" for m in M.METRICS], "run_id")
        obs = metrics.filter(F.col("phase") == "outer")
        keys = ["run_id", "model", "time_group", "feature_type"]
        last = obs.groupBy(*keys).agg(F.max("repeat").alias("repeat"))
        obs_long = M.metrics_long(obs.join(last, [*keys, "repeat"]), keys).withColumnRenamed("value", "observed")
        null_long = M.metrics_long(null.select(*keys, *[F.col(f"null_{m}").alias(m) for m in M.METRICS]), keys)
        p = M.permutation_p_values(obs_long, null_long, keys)
        wide = p.groupBy(*keys).pivot("metric", M.METRICS).agg(F.first("p"))
        files["p_values.csv"] = wide.select("model", *M.METRICS, _prefixed(), F.col("feature_type").alias("feature"), "run_id")
    if "skipped" in tables:
        files["skipped.csv"] = tables["skipped"]
    return files


def write_result_files(spark: SparkSession, files: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each file once per model under ``out/<model>/``; empty files are not written.

    Winners files take the name of their parameter (best_alphas.csv, ...).  Returns
    (model, file, rows) for what was written.
    """
    written = []
    models = sorted({r[0] for df in files.values() if "model" in df.columns
                     for r in df.select("model").distinct().collect()})
    for model in models:
        for name, df in files.items():
            part = df.filter(F.col("model") == model) if "model" in df.columns else df
            if name in ("best.csv", "best_summary.csv", "detailed_cv_metrics.csv"):
                params = [r[0] for r in part.select("param").distinct().collect()]
                for prm in params:
                    stem = BEST_FILES.get(prm, f"best_{prm}")
                    fname = {"best.csv": f"{stem}.csv", "best_summary.csv": f"{stem}_summary.csv"}.get(name, name)
                    sub = part.filter(F.col("param") == prm)
                    if name == "best.csv":
                        sub = sub.withColumnRenamed("best_value", f"best_{prm}")
                    if name == "detailed_cv_metrics.csv":
                        sub = sub.withColumnRenamed("param_value", prm)
                    path = f"{out}/{model}/{fname}"
                    sub.drop("model", "param").write.option("header", True).csv(path)
                    written.append((model, fname, path))
                continue
            path = f"{out}/{model}/{name}"
            body = part.drop("model")
            if body.limit(1).count() == 0:
                continue
            body.write.option("header", True).csv(path)
            written.append((model, name, path))
    counts = [spark.read.option("header", True).csv(p).select(F.lit(m).alias("model"), F.lit(f).alias("file"))
              .groupBy("model", "file").count() for m, f, p in written]
    if not counts:
        return spark.createDataFrame([], "model string, file string, rows bigint")
    return reduce(DataFrame.unionByName, counts).withColumnRenamed("count", "rows")


def write_study_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the stored run tables as per-model result files; returns what was written."""
    tables = {n: read_result(spark, data_dir, n) for n in
              ("run_metrics", "run_inner_metrics", "run_best_params", "run_importance", "run_null_metrics")}
    return write_result_files(spark, result_files(tables), fresh_path(spark, "result_files", out_dir))
