"""Exported result files read back as one table."""

from dairyspec.plans.evaluation import performance_table
from dairyspec.plans.export import result_files, write_result_files
from dairyspec.sources.results import read_result, read_result_files


def test_exported_performance_tables_read_back_as_one(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    tables = {n: read_result(spark, folder, n) for n in ("run_metrics", "run_inner_metrics", "run_best_params", "run_importance")}
    written = write_result_files(spark, {"pre.csv": result_files(tables)["pre.csv"]}, scratch).collect()
    models = {r["model"] for r in written}
    back = read_result_files(spark, {m: f"{scratch}/{m}/pre.csv" for m in models}).withColumnRenamed("feature", "feature_type")
    wanted = performance_table(spark, folder)
    assert {"run_id", "time_group", "feature_type"} <= set(wanted.columns) <= set(back.columns)
    assert len(models) > 1 and sorted(map(str, back.select(*wanted.columns).collect())) == sorted(map(str, wanted.collect()))


def test_files_are_matched_by_column_name(spark, scratch):
    for name, lines in {"ridge": "repeat,auc,time_group\n1,0.5,t_3\n1,0.5,t_3", "pls": "time_group,repeat\n>10,2"}.items():
        spark.createDataFrame([(lines,)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    rows = read_result_files(spark, {m: f"{scratch}/{m}" for m in ("ridge", "pls")}).select("model", "time_group", "repeat", "auc").collect()
    assert sorted(map(tuple, rows), key=str) == [("pls", ">10", 2, None), ("ridge", "3", 1, 0.5), ("ridge", "3", 1, 0.5)]
