"""The case-control study as Spark jobs: cohorts, resamples, nested CV and result tables.

``run_study`` composes the pieces: clean the sample table (covariates only); match
cohorts and drop the small ones; build the spectral blocks once per cohort member;
draw balanced resamples (identifiers only); join each wave's members to their
features; run one nested cross-validation per (model, bucket, feature set, resample)
task, or the distributed moment route for oversize linear resamples; and derive the
result tables with the same evaluation operators that read stored runs.

The unit of work is one resample of one model, bucket and feature set.  Units are run in
waves.  A wave's records are written first, and then its units are added to the study's log,
which commits them.  A resumed run reads the log and runs only the units that are missing in it.
Since every draw is seeded by its keys, the final tables equal those of an uninterrupted run.
The study's folder also holds its configuration, so that it can't be resumed with another one.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import CASE_BUCKETS
from ..functions.spectral import row_minmax_expr, savgol_expr
from ..operators import cohorts as J
from ..operators import metrics as M
from ..operators.label_shuffles import null_metrics as shuffled_null_metrics
from ..operators.moment_cv import nested_cv_moments
from ..operators.nested_cv import FEATURE_SETS, OUT_SCHEMA, CVConfig, nested_cv_groups
from ..operators.features import feature_blocks
from ..session import fresh_path, materialize, write_and_reload
from ..sources.samples import read_wide_csv
from .export import result_files, write_result_files
from .samples import cleaned
from .samples import samples as wide_samples

COVARIATES = ["milkweightlbs", "cells", "dim", "totalfa", "lactose", "protein", "parity"]
PERMUTATIONS = 1000  # label shuffles behind a p-value
KEYS = ["run_id", "model", "time_group", "feature_type", "repeat"]


@dataclass
class StudyConfig:
    """What one study run covers and how it resamples."""

    models: tuple = ("ridge",)
    feature_sets: tuple = tuple(FEATURE_SETS)
    buckets: tuple = tuple(CASE_BUCKETS)
    repeats: int = 50
    min_rows: int = 10
    # 'dim': one control per distinct case dim; 'per_case': one per case of equal dim;
    # 'window': as many one-to-one pairs within ``window_days`` as there can be.
    matching: str = "dim"
    window_days: int = 7
    permutations: int = 0
    run_id: int = 1
    seed: int = 42
    wave_units: int = 1500  # units committed together; no effect on results
    cv: CVConfig = field(default_factory=CVConfig)


class StudyStopped(Exception):
    """Raised when a run stops early after ``max_waves`` waves (an interruption)."""


def sample_features(spark: SparkSession, data_dir, members: DataFrame | None = None,
                    clean: DataFrame | None = None) -> tuple[DataFrame, object]:
    """Cleaned samples with covariates and the three pre-scaled spectral blocks.

    With ``members`` (a table with ``sample_id``), spectra are packed, derived and
    scaled only for those samples, so the spectral work follows the cohorts rather than
    the whole table.  ``clean`` is the cleaned covariate table when already built.
    """
    wide, layout = wide_samples(spark, data_dir)
    if clean is None:
        clean, _ = cleaned(spark, data_dir)
    bands = wide.select("sample_id", layout.band("original").array().alias("band_original"),
                        layout.band("rmR4").array().alias("band_rmR4"))
    if members is not None:
        bands = bands.join(members.select("sample_id").distinct(), on="sample_id", how="left_semi")
    clean = clean.join(bands.hint("merge"), on="sample_id")  # never broadcast: see clean_samples
    n_orig = len(layout.band("original"))
    # The derivative is its own column first, so the scaling refers to it rather than
    # repeating the filter expression four times.
    step = clean.select("sample_id", "time_group", *COVARIATES, "band_original", "band_rmR4",
                        savgol_expr(F.col("band_original"), n_orig).alias("_de"))
    return step.select(
        "sample_id", "time_group", *COVARIATES,
        row_minmax_expr(F.col("band_original")).alias("spc"),
        row_minmax_expr(F.col("_de")).alias("spc_de"),
        row_minmax_expr(F.col("band_rmR4")).alias("spc_rmR4")), layout


def study_cohorts(samples: DataFrame, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """Kept cohort members and the gate table (counts and skip reasons)."""
    base = samples.select("sample_id", "dim", "time_group")
    if cfg.matching == "per_case":
        cohorts = J.matched_cohorts_per_case(base, cfg.seed)
    elif cfg.matching == "window":
        cohorts = J.matched_cohorts_within(base, cfg.window_days, cfg.seed)
    else:
        cohorts = J.matched_cohorts(base, cfg.seed)
    cohorts = cohorts.filter(F.col("time_group").isin(*cfg.buckets))
    gate = J.cohort_gate(cohorts, cfg.min_rows, list(cfg.buckets))
    return J.kept_cohorts(cohorts, cfg.min_rows), gate


def experiment_grid(spark: SparkSession, cfg: StudyConfig) -> DataFrame:
    """(model, feature_type, block) rows: the small experiment table crossed onto memberships."""
    rows = []
    for m in cfg.models:
        for ft in cfg.feature_sets:
            _, spec = feature_blocks(ft)
            rows.append((m, ft, spec))
    return spark.createDataFrame(rows, "model string, feature_type string, block string")


BLOCKS = ("spc", "spc_de", "spc_rmR4")


def _with_block(rows: DataFrame, blocks=BLOCKS) -> DataFrame:
    """``rows`` with ``spec`` taken from the row's block; only ``blocks`` are read."""
    spec = F.lit(None).cast("array<double>")
    for b in blocks:
        spec = F.when(F.col("block") == b, F.col(b)).otherwise(spec)
    return rows.withColumn("spec", spec).drop("block", *BLOCKS)


def cohort_features(kept: DataFrame, feats: DataFrame) -> DataFrame:
    """Features of every kept cohort member, once per bucket it belongs to, laid out by bucket."""
    used = kept.select("time_group", "sample_id").distinct()
    return materialize(used.join(feats.drop("time_group").hint("merge"), on="sample_id"), "member_features", ["time_group"])


@dataclass
class StudyInputs:
    """The study inputs as identifiers, joined to features one wave at a time.

    ``members`` holds (time_group, unit, sample_id, label) per resample or shuffle,
    ``grid`` the experiments, and ``feats`` each cohort member's features once per
    bucket it belongs to, laid out by bucket (``cohort_features``).  No table stores a
    member's features once per resample and feature set; each wave builds only its own rows.
    """

    members: DataFrame
    feats: DataFrame
    grid: DataFrame
    unit: str

    @classmethod
    def of(cls, members: DataFrame, member_feats: DataFrame, grid: DataFrame, unit: str) -> "StudyInputs":
        """``member_feats`` from ``cohort_features`` of cohorts that hold every member."""
        return cls(materialize(members, f"members_{unit}", ["time_group"]), member_feats, grid, unit)

    def sizes(self) -> DataFrame:
        """(model, time_group, feature_type, unit, rows): one row per unit of work."""
        return self.members.groupBy("time_group", self.unit).agg(F.count("*").alias("rows")).crossJoin(
            F.broadcast(self.grid.drop("block")))

    def rows(self, units: DataFrame) -> DataFrame:
        """Full input rows of some units; only the spectral blocks of their feature sets are read."""
        units = units.join(F.broadcast(self.grid), ["model", "feature_type"])
        blocks = [r[0] for r in units.select("block").where("block is not null").distinct().orderBy("block").collect()]
        return _with_block(self.members.join(F.broadcast(units), ["time_group", self.unit])
                           .join(self.feats, on=["time_group", "sample_id"]), blocks)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def keep_configuration(spark: SparkSession, folder: str, settings: dict) -> None:
    """Store a study's settings in its folder, or check that they equal the stored ones."""
    path, text = f"{folder}/configuration", json.dumps(settings, sort_keys=True, default=str)
    if not _exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)
        return
    stored = json.loads(spark.read.text(path).first()[0])
    changed = sorted(k for k in {*stored, *settings} if stored.get(k) != json.loads(text).get(k))
    if changed:
        raise ValueError(f"the study in {folder} was started with other settings: {', '.join(changed)}")


def run_records(spark: SparkSession, inputs, cfg: StudyConfig, folder: str, unit: str = "repeat",
                with_inner: bool = True, max_waves: int | None = None) -> DataFrame | None:
    """Nested-CV records of every unit, running only those that the log in ``folder`` lacks.

    ``inputs`` is a ``StudyInputs`` (each wave joins its own members to the cohort features)
    or a ready input DataFrame.  Resamples up to ``max_group_rows`` rows run whole in one task
    each; larger ridge and PLS-DA resamples run the distributed moment route, and both write
    the same records.  A wave that died while writing left no entry in the log, so its files
    are never read and its units run again.
    """
    keys = ["model", "time_group", "feature_type", unit]
    if isinstance(inputs, StudyInputs):
        sizes, rows_of = inputs.sizes(), inputs.rows
    else:
        inputs = materialize(inputs, "study_inputs")
        sizes = inputs.groupBy(*keys).agg(F.count("*").alias("rows"))

        def rows_of(units: DataFrame) -> DataFrame:
            return inputs.join(F.broadcast(units), keys, "left_semi")
    key_schema = f"model string, time_group string, feature_type string, {unit} int"
    log = spark.createDataFrame([], f"{key_schema}, wave string")
    log_path = f"{folder}/log"

    def logged() -> DataFrame:
        return spark.read.schema(log.schema).parquet(log_path) if _exists(spark, log_path) else log

    # One row per unit, a number that the configuration sets.
    todo = sizes.select(*keys, "rows").join(logged(), keys, "left_anti").orderBy(*keys).collect()
    for number, at in enumerate(range(0, len(todo), cfg.wave_units)):
        if number == max_waves:
            raise StudyStopped(f"stopped after {number} waves")
        chosen = todo[at:at + cfg.wave_units]
        # Enough tasks for all cores, whatever the rows' size: the work is in the fits.
        tasks = min(len(chosen), 8 * spark.sparkContext.defaultParallelism)
        parts = []
        for large in (False, True):
            units = [tuple(r[k] for k in keys) for r in chosen if (r["rows"] > cfg.cv.max_group_rows) == large]
            if units:
                rows = rows_of(spark.createDataFrame(units, key_schema))
                parts.append(nested_cv_moments(rows, cfg.cv, unit, with_inner) if large else
                             nested_cv_groups(rows.repartition(tasks, *keys), cfg.cv, unit, with_inner))
        wave = uuid.uuid4().hex
        reduce(DataFrame.unionByName, parts).write.parquet(f"{folder}/waves/{wave}")
        spark.createDataFrame([(*(r[k] for k in keys), wave) for r in chosen], log.schema).coalesce(1).write.mode("append").parquet(log_path)
    waves = [r[0] for r in logged().select("wave").distinct().collect()]
    return spark.read.parquet(*[f"{folder}/waves/{w}" for w in waves]) if waves else None


def result_tables(records: DataFrame, cfg: StudyConfig, layout) -> dict[str, DataFrame]:
    """The run tables derived from the records, in the stored-run schemas."""
    rec = records.withColumn("run_id", F.lit(cfg.run_id).cast("long"))
    fit = [*KEYS, "cv_repeat", "outer_fold"]
    hold = rec.filter(F.col("kind") == "holdout").select(*fit, "sample_id", "label", "score", "prediction")
    inner = rec.filter(F.col("kind") == "inner").select(*fit, "inner_fold", "param", "param_value",
                                                        *M.INNER_METRICS)
    best = rec.filter(F.col("kind") == "best").select(*fit, "param", F.col("param_value").alias("best_value"),
                                                      "best_val_auc")
    band = layout.band("original")
    imp = rec.filter(F.col("kind") == "importance").select(
        *fit, F.inline(F.arrays_zip(band.wavenumber_array().alias("wavenumber"), F.col("importance").alias("importance"))))
    pooled = M.pooled_outer_metrics(hold, KEYS)
    score_models = [m for m in cfg.models if cfg.cv.auc_on.get(m, "prediction" if m == "ridge" else "score")
                    == "score"]
    outer = pooled.select(*KEYS, F.lit("outer").alias("phase"),
                          F.when(F.col("model").isin(*score_models), F.col("auc_score"))
                          .otherwise(F.col("auc_prediction")).alias("auc"), "acc", "sen", "spc")
    summary = M.inner_cv_summary(inner, KEYS)
    phases = [summary.select(*KEYS, F.lit(f"inner_{ph}").alias("phase"),
                             *[F.col(f"{ph}_{m}").alias(m) for m in M.METRICS]) for ph in ("train", "val")]
    metrics = outer.unionByName(phases[0]).unionByName(phases[1])
    return {"run_holdout_scores": hold, "run_inner_metrics": inner, "run_best_params": best,
            "run_importance": imp, "run_metrics": metrics}


def null_metrics(records: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row of four null metrics per label permutation, from pooled held-out rows."""
    rec = records.withColumn("run_id", F.lit(cfg.run_id).cast("long")).withColumnRenamed("repeat", "permutation")
    keys = ["run_id", "model", "time_group", "feature_type", "permutation"]
    hold = rec.filter(F.col("kind") == "holdout")
    pooled = M.pooled_outer_metrics(hold, keys)
    score_models = [m for m in cfg.models if cfg.cv.auc_on.get(m, "prediction" if m == "ridge" else "score")
                    == "score"]
    auc = F.when(F.col("model").isin(*score_models), F.col("auc_score")).otherwise(F.col("auc_prediction"))
    return pooled.select(*keys, auc.alias("null_auc"), F.col("acc").alias("null_acc"), F.col("sen").alias("null_sen"),
                         F.col("spc").alias("null_spc"))


def _null_tables(spark: SparkSession, kept: DataFrame, member_feats: DataFrame, grid: DataFrame, cfg: StudyConfig,
                 folder: str, max_waves: int | None) -> DataFrame:
    """Null metrics of every label shuffle of one balanced draw per cohort.

    Cohorts that fit in a task are decomposed once for all shuffles (``label_shuffles``).  The
    others run each shuffle as a unit of its own.
    """
    one = materialize(J.balanced_resamples(kept, 1, seed=cfg.seed + 1).drop("repeat"), "shuffled_members")
    shuffles = J.permute_labels(one, cfg.permutations, seed=cfg.seed + 2)
    small = one.groupBy("time_group").agg(F.count("*").alias("n")).where(F.col("n") <= cfg.cv.max_group_rows).select("time_group")
    small = materialize(small, "small_cohorts")
    labels = shuffles.join(F.broadcast(small), "time_group").groupBy("time_group", "sample_id").agg(
        F.array_sort(F.collect_list(F.struct("permutation", "label"))).alias("drawn"))
    rows = _with_block(labels.withColumn("labels", F.col("drawn.label")).drop("drawn").join(member_feats, ["time_group", "sample_id"])
                       .crossJoin(F.broadcast(grid)))
    found = shuffled_null_metrics(rows, cfg.cv, max(1, grid.count() * len(cfg.buckets)))
    found = materialize(found, "null_metrics").select(F.lit(cfg.run_id).cast("long").alias("run_id"), "*")
    rest = shuffles.join(F.broadcast(small), "time_group", "left_anti")
    if not rest.isEmpty():
        records = run_records(spark, StudyInputs.of(rest, member_feats, grid, "permutation"), cfg,
                              f"{folder}/null_records", "permutation", False, max_waves)
        found = found.unionByName(null_metrics(records, cfg))
    return found


def run_study(spark: SparkSession, data, cfg: StudyConfig, out_dir: str | None = None,
              folder: str | None = None, max_waves: int | None = None, observed: bool = True) -> dict[str, DataFrame]:
    """Run (or resume, when ``folder`` holds an earlier run) a whole study.

    ``data`` is the folder of the sample table, or the wide table itself.  Returns the run
    tables, the performance table, the best-parameter summary, the cohorts with the reason why
    one was skipped and, with permutations, the null metrics and p-values.  Each is written to
    a folder of its own under the study's and read back from there.  Without ``observed``, only
    the cohorts and the null metrics are made.
    """
    folder = folder or fresh_path(spark, "study", out_dir)
    settings = {k: v for k, v in asdict(cfg).items() if k != "wave_units"}
    keep_configuration(spark, folder, settings | {"data": data if isinstance(data, str) else "given table"})
    # Cohorts come from the narrow cleaned table; spectra are prepared for members only.
    clean = materialize(cleaned(spark, data)[0], "clean")
    kept, gate = study_cohorts(clean, cfg)
    kept = materialize(kept)
    feats, layout = sample_features(spark, data, kept, clean)
    member_feats = cohort_features(kept, feats)
    grid = experiment_grid(spark, cfg)
    results = f"{folder}/results/{uuid.uuid4().hex}"

    def written(name: str, table: DataFrame) -> DataFrame:
        laid_out = ["model", "time_group"] if name == "run_importance" else None
        return write_and_reload(table, f"{results}/{name}", laid_out)

    out = {"cohorts": written("cohorts", gate.coalesce(1))}
    out["skipped"] = out["cohorts"].filter(~F.col("kept")).select("time_group", "reason")
    if cfg.permutations > 0:
        out["run_null_metrics"] = written(
            "run_null_metrics", _null_tables(spark, kept, member_feats, grid, cfg, folder, max_waves))
    if not observed:
        return out
    draws = J.balanced_resamples(kept, cfg.repeats, seed=cfg.seed)
    inputs = StudyInputs.of(draws, member_feats, grid, "repeat")
    records = run_records(spark, inputs, cfg, folder + "/records", "repeat", True, max_waves)
    if records is None:  # no cohort kept: every table is empty, with its schema
        records = spark.createDataFrame([], OUT_SCHEMA)
    for name, table in result_tables(records, cfg, layout).items():
        out[name] = written(name, table)
    keys = ["run_id", "model", "time_group", "feature_type"]
    out["performance"] = written("performance", M.performance_table(out["run_metrics"], keys))
    out["best_summary"] = written("best_summary", M.best_parameter_summary(out["run_best_params"]))
    if cfg.permutations > 0:
        null = out["run_null_metrics"]
        obs = out["run_metrics"].filter(F.col("phase") == "outer")
        last = obs.groupBy(*keys).agg(F.max("repeat").alias("repeat"))
        obs_long = M.metrics_long(obs.join(last, [*keys, "repeat"]), keys).withColumnRenamed("value", "observed")
        null_long = M.metrics_long(null.select(*keys, *[F.col(f"null_{m}").alias(m) for m in M.METRICS]), keys)
        out["p_values"] = written("p_values", M.permutation_p_values(obs_long, null_long, keys))
    return out


def study_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per model, kept bucket and feature set: cohort, number of fits and mean metrics.

    The metrics are means over the resamples' pooled held-out metrics, NULL if one is undefined.
    """
    keys = ["model", "time_group", "feature_type"]
    means = tables["run_metrics"].where("phase = 'outer'").groupBy(*keys).agg(*[M.all_or_null_mean(m).alias(m) for m in M.METRICS])
    counts = [tables[name].groupBy(*keys).agg(F.count("*").alias(column)) for name, column in (
        ("run_best_params", "outer_fits"), ("run_inner_metrics", "inner_rows"), ("run_importance", "importance_rows"))]
    found = reduce(lambda a, b: a.join(b, keys, "left"), counts, means.join(tables["cohorts"], "time_group"))
    return found.select(*keys, "cases", "controls", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("outer_fits", "inner_rows", "importance_rows")],
                        *M.METRICS)


# ----------------------------------------------------------------------------- jobs
def light_config(model: str, **kw) -> StudyConfig:
    """A small configuration for quick runs: 3 resamples and one CV repeat."""
    base = dict(models=(model,), repeats=3, cv=CVConfig(cv_repeats=1))
    base.update(kw)
    return StudyConfig(**base)


def _study_job(spark, data_dir, model, cfg=None, out_dir=None) -> DataFrame:
    cfg = cfg or StudyConfig(models=(model,))
    return run_study(spark, data_dir, cfg, out_dir)["performance"]


def ridge_study(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None):
    """Whole ridge study; returns the performance table.  All tables are written to the study's folder."""
    return _study_job(spark, data_dir, "ridge", cfg, out_dir)


def pls_da_study(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None):
    """Whole PLS-DA study with VIP importance and component tuning."""
    return _study_job(spark, data_dir, "pls", cfg, out_dir)


def per_case_study(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Ridge and PLS-DA study on per-case matched cohorts; returns the performance table.

    Each case gets its own control of equal days in milk, so cohorts and resamples
    grow with the table.  Resamples above ``max_group_rows`` are cross-validated by
    the distributed moment route; smaller ones run whole in one task.
    """
    cfg = cfg or StudyConfig(models=("ridge", "pls"), matching="per_case")
    return _study_job(spark, data_dir, "ridge", cfg, out_dir)


def permutation_study(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Ridge study with a label-permutation null per cohort and feature set; returns p-values."""
    cfg = cfg or StudyConfig(permutations=PERMUTATIONS)
    return run_study(spark, data_dir, cfg, out_dir)["p_values"]


def permutation_null(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Four null metrics per label shuffle of one balanced cohort draw."""
    cfg = cfg or StudyConfig(permutations=PERMUTATIONS)
    return run_study(spark, data_dir, cfg, out_dir, observed=False)["run_null_metrics"]


def nested_cv(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None):
    """Held-out scores of every outer fit of every resample (ridge, every feature set)."""
    cfg = cfg or StudyConfig()
    return run_study(spark, data_dir, cfg, out_dir)["run_holdout_scores"]


def study_restart(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None,
                  stop_after: int = 1) -> DataFrame:
    """Interrupt a study after ``stop_after`` waves, resume it, and return its metrics.

    The resumed run reads the committed units instead of computing them again.
    """
    cfg = cfg or StudyConfig()
    folder = fresh_path(spark, "study", out_dir)
    try:
        run_study(spark, data_dir, cfg, folder=folder, max_waves=stop_after)
    except StudyStopped:
        pass
    return run_study(spark, data_dir, cfg, folder=folder)["run_metrics"]


def study_importance(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Importance of every channel in every outer fit of the ridge and PLS-DA studies.

    Shows how stable the informative bands are across resamples and folds: absolute
    coefficients for ridge, variable importance in projection for PLS-DA.
    """
    cfg = cfg or StudyConfig(models=("ridge", "pls"), feature_sets=CVConfig().importance_feature_types)
    return run_study(spark, data_dir, cfg, out_dir)["run_importance"].drop("run_id", "feature_type")


def study_dim_window(spark: SparkSession, data_dir: str, cfg: StudyConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Ridge and PLS-DA study whose controls may be up to a week in milk away from their case.

    Small tables have few healthy animals on a case's very day, so this gives them cohorts that
    can be modelled.  Writes the matched pairs beside the result tables.
    """
    cfg = cfg or StudyConfig(models=("ridge", "pls"), matching="window")
    folder = fresh_path(spark, "study", out_dir)
    found = study_summary(run_study(spark, data_dir, cfg, folder=folder))
    clean = cleaned(spark, data_dir, impute_values=False)[0].select("sample_id", "dim", "time_group")
    J.pairs_within(clean, cfg.window_days, cfg.seed).write.parquet(f"{folder}/pairs")
    return found.drop("outer_fits", "inner_rows", "importance_rows")


def member_metrics(spark: SparkSession, data, cfg: StudyConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Per-case matched ridge and PLS-DA study in which each cohort member counts once.

    A member is predicted diseased if most of its held-out predictions say so.  ``silent`` are
    the cases that are not.  Returns one row per model and bucket with the AUC of the predictions.
    """
    cfg = cfg or StudyConfig(models=("ridge", "pls"), matching="per_case", feature_sets=("spc",))
    held = run_study(spark, data, cfg, out_dir)["run_holdout_scores"]
    members = held.groupBy("model", "time_group", "sample_id", "label").agg((F.avg("prediction") > 0.5).cast("int").alias("prediction"))
    found = members.groupBy("model", "time_group").agg(
        F.count_if(F.col("label") == 1).alias("cases"), F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("silent"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.avg(F.when(F.col("label") == 1, F.col("prediction"))).alias("sen"),
        F.avg(F.when(F.col("label") == 0, 1 - F.col("prediction"))).alias("spc"))
    return found.select("model", "time_group", "cases", "silent", ((F.col("sen") + F.col("spc")) / 2).alias("auc"), "acc", "sen", "spc")


def csv_study(spark: SparkSession, path: str, cfg: StudyConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole ridge study of a wide CSV file, ending with its result files as CSV.

    Returns the cohort, the number of fits and the mean metrics of each bucket and feature set.
    """
    cfg = cfg or StudyConfig()
    folder = fresh_path(spark, "study", out_dir)
    tables = run_study(spark, read_wide_csv(spark, path), cfg, folder=folder)
    write_result_files(spark, result_files(tables), f"{folder}/files")
    return study_summary(tables).drop("model")
