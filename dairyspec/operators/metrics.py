"""Evaluation: confusion metrics, exact ROC AUC, tuning summaries and intervals.

All operators work on long prediction or metric rows keyed by experiment columns, so
the same code serves the study's own outputs and stored result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_quantile_udf
from .stats import running_totals

METRICS = ["auc", "acc", "sen", "spc"]
PHASES = ["outer", "inner_train", "inner_val"]
FIT_KEYS = ["run_id", "time_group", "feature_type", "repeat", "cv_repeat", "outer_fold"]
REPEAT_KEYS = ["run_id", "time_group", "feature_type", "repeat"]
INNER_METRICS = [f"{p}_{m}" for p in ("train", "val") for m in METRICS]


def _list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def confusion_counts(df: DataFrame, keys, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, tp, fp, tn, fn per key group."""
    keys = _list(keys)
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def _ratio(num, den):
    return F.when(den > 0, num / den)


def confusion_metrics(df: DataFrame, keys, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """acc, sen and spc per key group; NULL where a denominator is 0."""
    keys = _list(keys)
    c = confusion_counts(df, keys, label, prediction)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    return c.select(*keys, F.col("rows").cast("long"), _ratio(tp + tn, F.col("rows")).alias("acc"),
                    _ratio(tp, tp + fn).alias("sen"), _ratio(tn, tn + fp).alias("spc"))


def roc_auc(df: DataFrame, keys, score: str = "score", label: str = "label", ranges: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per key group; ties count one half.

    Rows without a score do not count, but a group that has only such rows stays, with a NULL
    area.  Counts positives and negatives per distinct score, then a running count of
    negatives below each score gives U = Σ pos(v)·(neg below v + neg(v)/2).
    """
    keys = _list(keys)
    counts = (df.groupBy(*keys, score)
              .agg(F.count_if((F.col(label) == 1) & F.col(score).isNotNull()).alias("pos"),
                   F.count_if((F.col(label) == 0) & F.col(score).isNotNull()).alias("neg")))
    cum = running_totals(counts, keys, score, ["neg"], ranges)
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / 2.0)).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives") * F.col("negatives")))
    return agg.select(*keys, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.cast("double").alias("auc"))


def classification_metrics(df: DataFrame, keys, score: str = "score", label: str = "label",
                           prediction: str = "prediction", auc_on: str = "score") -> DataFrame:
    """(keys, auc, acc, sen, spc) with the AUC taken on ``auc_on``."""
    keys = _list(keys)
    cm = confusion_metrics(df, keys, label, prediction)
    auc = roc_auc(df, keys, auc_on, label).select(*keys, "auc")
    return cm.join(auc, on=keys, how="left").select(*keys, "rows", "auc", "acc", "sen", "spc")


def pooled_outer_metrics(scores: DataFrame, keys=None) -> DataFrame:
    """Metrics of the pooled held-out predictions of all outer fits of one resample."""
    keys = _list(keys or ["run_id", "model", "time_group", "feature_type", "repeat"])
    cm = confusion_metrics(scores, keys)
    a1 = roc_auc(scores, keys, "score").select(*keys, F.col("auc").alias("auc_score"))
    a2 = roc_auc(scores, keys, "prediction").select(*keys, F.col("auc").alias("auc_prediction"))
    return (cm.join(a1, on=keys, how="left").join(a2, on=keys, how="left")
            .select(*keys, "rows", "auc_score", "auc_prediction", "acc", "sen", "spc"))


def all_or_null_mean(c: str):
    """Mean that is NULL as soon as one value is NULL."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def candidate_metrics(inner: DataFrame, keys=None) -> DataFrame:
    """Mean train and validation metrics per tuning candidate over its inner folds."""
    keys = _list(keys or ["run_id", "model", "time_group", "feature_type", "repeat", "cv_repeat", "outer_fold",
                          "param", "param_value"])
    return inner.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("folds"),
                                     *[all_or_null_mean(c).alias(c) for c in INNER_METRICS])


def best_parameter(candidates: DataFrame, fit_keys=None, value: str = "param_value",
                   score: str = "val_auc") -> DataFrame:
    """Candidate with the highest mean validation AUC per outer fit.

    Ties, and fits whose candidates are all undefined, go to the smallest value (the
    earliest grid position).  Scores are rounded to 12 places first, so summation order
    cannot change the winner.  Each fit's window holds only its grid.
    """
    fit_keys = _list(fit_keys or ["run_id", "model", "time_group", "feature_type", "repeat", "cv_repeat", "outer_fold",
                                  "param"])
    w = Window.partitionBy(*fit_keys).orderBy(F.round(score, 12).desc_nulls_last(), F.col(value).asc())
    best = candidates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select(*fit_keys, F.col(value).alias("best_value"), F.col(score).alias("best_val_auc"))


def inner_cv_summary(inner: DataFrame, keys=None) -> DataFrame:
    """Mean of every inner metric over all candidates and folds of a resample, NULLs skipped."""
    keys = _list(keys or ["run_id", "model", "time_group", "feature_type", "repeat"])
    return inner.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in INNER_METRICS])


def metrics_long(df: DataFrame, keys, metrics=METRICS) -> DataFrame:
    """(keys, metric, value) from one column per metric."""
    keys = _list(keys)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(*keys, F.inline(pairs))


def _mean_ci(long: DataFrame, keys, method_col=None, normal: bool | None = None, z: float = 1.96,
             confidence: float = 0.95) -> DataFrame:
    keys = _list(keys)
    agg = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("_nn"), F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_sdp"), F.stddev_samp("value").alias("_sds"))
    complete = F.col("_nn") == F.col("n")
    mean = F.when(complete, F.col("_mean"))
    root_n = F.sqrt(F.col("n").cast("double"))
    half_normal = F.lit(z) * F.col("_sdp") / root_n
    tq = t_quantile_udf(F.lit(0.5 + confidence / 2), (F.col("n") - 1).cast("double"))
    half_t = F.when(F.col("n") >= 2, tq * F.col("_sds") / root_n)
    if method_col is not None:
        half = F.when(method_col, half_normal).otherwise(half_t)
    else:
        half = half_normal if normal else half_t
    out = agg.withColumn("_half", F.when(complete, half))
    return out.select(*keys, F.col("n").cast("long"), mean.alias("mean"),
                      (mean - F.col("_half")).alias("ci_low"), (mean + F.col("_half")).alias("ci_up"))


def mean_ci_normal(long: DataFrame, keys, z: float = 1.96) -> DataFrame:
    """mean ± z · population sd / √n, not clipped; NULL when any value is NULL."""
    return _mean_ci(long, keys, normal=True, z=z)


def mean_ci_t(long: DataFrame, keys, confidence: float = 0.95) -> DataFrame:
    """mean ± t(n-1) · sample sd / √n, not clipped; NULL interval below two values."""
    return _mean_ci(long, keys, normal=False, confidence=confidence)


def mean_ci_by_model(long: DataFrame, keys, model: str = "model", normal_models=("pls",)) -> DataFrame:
    """Normal interval for the models that report one (PLS-DA), t interval for the rest."""
    return _mean_ci(long, keys, method_col=F.col(model).isin(*normal_models))


def performance_table(metrics: DataFrame, keys=None) -> DataFrame:
    """Wide table: <phase>_<metric>_{mean, ci_low, ci_up} per run, bucket and feature set."""
    keys = _list(keys or ["run_id", "model", "time_group", "feature_type"])
    long = metrics_long(metrics, [*keys, "phase"])
    ci = mean_ci_by_model(long, [*keys, "phase", "metric"])
    cols = []
    for ph in PHASES:
        for m in METRICS:
            sel = (F.col("phase") == ph) & (F.col("metric") == m)
            for stat in ("mean", "ci_low", "ci_up"):
                cols.append(F.max(F.when(sel, F.col(stat))).alias(f"{ph}_{m}_{stat}"))
    return ci.groupBy(*keys).agg(*cols)


def place_studies(performance: DataFrame) -> DataFrame:
    """Each study's outer AUC, its place among studies of the same bucket and feature set, and how far it
    is behind the best of them.

    Means that agree to nine decimals share a place.  A study without a mean has no place and
    takes none from others, but counts in ``studies``.
    """
    peers = Window.partitionBy("time_group", "feature_type")
    mean = F.round("outer_auc_mean", 9)
    return performance.select(
        "run_id", "model", "time_group", "feature_type", "outer_auc_mean", "outer_auc_ci_low", "outer_auc_ci_up",
        F.count("*").over(peers).alias("studies"),
        F.when(mean.isNotNull(), F.rank().over(peers.orderBy(mean.desc_nulls_last()))).cast("long").alias("place"),
        (F.max(mean).over(peers) - mean).alias("behind"))


def best_parameter_summary(best: DataFrame, keys=None, value: str = "best_value") -> DataFrame:
    """n, mean, sd, min, max and median of the chosen value, rounded half-even to 2 places.

    A group is one experiment's outer fits, bounded by the study configuration, so the
    exact median is safe.
    """
    keys = _list(keys or ["run_id", "model", "time_group", "feature_type", "param"])
    agg = best.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.median(value).alias("median"))
    return agg.select(*keys, F.col("n").cast("long"), F.bround("mean", 2).alias("mean"),
                      F.when(F.col("n") >= 2, F.bround("sd", 2)).alias("sd"), F.bround("min", 2).alias("min"),
                      F.bround("max", 2).alias("max"), F.bround("median", 2).alias("median"))


def permutation_p_values(observed: DataFrame, null: DataFrame, keys) -> DataFrame:
    """(count(null >= observed) + 1) / (n + 1) per key and metric, n the defined nulls.

    ``observed`` holds (keys, metric, observed); ``null`` holds (keys, metric, value).
    """
    keys = _list(keys)
    j = null.join(observed, on=[*keys, "metric"])
    agg = j.groupBy(*keys, "metric", "observed").agg(
        F.count("value").alias("n"), F.count_if(F.col("value") >= F.col("observed")).alias("_ge"))
    p = F.when(F.col("observed").isNotNull(), (F.col("_ge") + 1) / (F.col("n") + 1))
    return agg.select(*keys, "metric", "observed", F.col("n").cast("long"), p.cast("double").alias("p"))


def valid_folds(scores: DataFrame, fit_keys=FIT_KEYS, fold: str = "outer_fold") -> DataFrame:
    """Class counts of each outer fit's test and training parts, and whether both hold two classes."""
    fit_keys = list(fit_keys)
    split_keys = [k for k in fit_keys if k != fold]
    y = F.col("label")
    test = scores.groupBy(*fit_keys).agg(F.count_if(y == 1).alias("test_pos"), F.count_if(y == 0).alias("test_neg"))
    total = scores.groupBy(*split_keys).agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    j = test.join(total, on=split_keys)
    out = j.select(*fit_keys, F.col("test_pos").cast("long"), F.col("test_neg").cast("long"),
                   (F.col("_pos") - F.col("test_pos")).cast("long").alias("train_pos"),
                   (F.col("_neg") - F.col("test_neg")).cast("long").alias("train_neg"))
    return out.withColumn("valid", (F.col("test_pos") > 0) & (F.col("test_neg") > 0) & (F.col("train_pos") > 0)
                          & (F.col("train_neg") > 0))


def alarm_thresholds(scores: DataFrame, keys: list[str], max_false_pct: tuple[int, ...] = (1, 5, 10),
                     ranges: int | None = None) -> DataFrame:
    """The score from which to raise an alarm, for each share of false alarms that is put up with.

    Of the scores whose false alarms stay within ``max_false_pct`` percent of the controls, the one
    that catches most cases; of equal catches, the highest.  Rows without a score don't count.
    ``threshold`` is NULL if none catches a case, and all results are NULL without cases or controls.
    """
    scored = F.col("score").isNotNull() & ~F.isnan("score")
    labels = [F.count_if(scored & (F.col("label") == v)).alias(c) for v, c in ((1, "cases"), (0, "controls"))]
    totals = scores.groupBy(*keys).agg(*labels)
    below = running_totals(scores.where(scored).groupBy(*keys, "score").agg(*labels), keys, "score", ["cases", "controls"], ranges)
    alarms = below.drop("cases", "controls").join(totals, keys).select(
        *keys, "score", "controls", (F.col("cases") - F.col("below_cases")).alias("caught"),
        (F.col("controls") - F.col("below_controls")).alias("false_alarms"))
    best = alarms.where("caught > 0").groupBy(*keys).agg(*[
        F.max(F.when(100 * F.col("false_alarms") <= pct * F.col("controls"), F.struct("caught", "score", "false_alarms"))).alias(f"best_{pct}")
        for pct in max_false_pct])
    each = F.inline(F.array(*[F.struct(F.lit(pct).alias("max_false_pct"), F.col(f"best_{pct}").alias("best")) for pct in max_false_pct]))
    known = (F.col("cases") > 0) & (F.col("controls") > 0)

    def count(name):
        return F.when(known, F.coalesce(F.col(f"best.{name}"), F.lit(0))).cast("long")

    return totals.join(best, keys, "left").select(*keys, "cases", "controls", each).select(
        *keys, "max_false_pct", "cases", "controls", F.when(known, F.col("best.score")).alias("threshold"),
        count("caught").alias("caught"), count("false_alarms").alias("false_alarms"), (count("caught") / F.col("cases")).alias("sensitivity"))
