"""Nested cross-validation of the linear learners from fold moments.

The in-task route (``nested_cv``) runs a whole resample in one task, which is right
for the study's many small cohorts.  A resample too large for one task takes this
route instead; ridge and PLS-DA need only sums over rows, so no task ever holds more
than a bounded slice of a resample:

1. Features are assembled with Spark expressions exactly as the in-task route builds
   them: the pre-scaled spectral block first, covariates min-max scaled over their
   resample, parity one-hot over the classes present.  Rows with a missing feature
   are dropped before the folds are drawn.
2. Folds come from the Spark fold operators (repeated outer folds, an inner split of
   each outer training set), drawn by seeded hashes.  Each row carries its roles as
   one array, so features are never copied per fold.
3. Shifted sums (count, positives, Σx, Σyx and the upper triangle of Σxxᵀ, all about
   0.5, the middle of the features' [0, 1] range) are summed per
   (resample, repeat, held-out outer fold, inner fold) cell in Arrow batches and
   merged by a grouped sum.  Sums add, so every inner training set and every outer
   training set is a sum of cells.
4. One task per (resample, repeat, outer fold) solves the p × p systems of every
   inner fit and of the outer refit, for every candidate, with the solvers the
   in-task route and the per-bucket fits use.
5. Rows are scored in hash parts of bounded size; the models of a resample (a size
   set by the grid and the feature count) are copied to each part.  Metrics,
   winners, held-out records and importance then come from the evaluation operators.

The records have the in-task route's schema, so the study's tables treat both alike.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from . import cohorts as J
from . import metrics as M
from .features import COVARIATE_TOKENS, feature_blocks
from .learners import pls_grid
from .linear import ridge_solve, vip
from .nested_cv import LEARNERS, OUT_SCHEMA, CVConfig, stable_seed
from .ranges import suggest_ranges

SHIFT = 0.5  # features lie in [0, 1]; sums are taken about the middle
# Rows of one resample scored together in one task.  Each row yields about
# 21 · candidates · cv_repeats score rows (held-out, validation and training roles),
# so a part of 4,000 rows emits a few million rows at the study's grid sizes.
SCORE_ROWS = 4_000
FLUSH_VALUES = 32_000_000  # partial sums one task holds (256 MB) before emitting them
SLICE_BYTES = 512 << 20  # input rows per task of the moment pass
ROLE_BASE = 1000  # a role is cv_repeat·1000² + outer_fold·1000 + inner_fold (0 = held out)


def _keys(unit: str) -> list[str]:
    return ["model", "time_group", "feature_type", unit]


def assemble_features(data: DataFrame, unit: str = "repeat") -> DataFrame:
    """(keys, sample_id, label, features, steps) with the in-task route's feature layout.

    Per-resample bounds and parity classes are one small row per resample, broadcast
    back onto its rows.  ``steps`` is the length of the spectral block (0 without one).
    """
    keys = _keys(unit)
    types = sorted(r[0] for r in data.select("feature_type").distinct().collect())
    parts = []
    for ft in types:
        covs, spec = feature_blocks(ft)
        sub = data.filter(F.col("feature_type") == ft)
        scaled = [c for t, c in COVARIATE_TOKENS if t in covs and c != "parity"]
        aggs = [F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in scaled]
        aggs += [F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in scaled]
        if "parity" in covs:
            aggs.append(F.sort_array(F.collect_set("parity")).alias("_levels"))
        if aggs:
            # One row per resample of this feature set: bounded by the configuration.
            sub = sub.join(F.broadcast(sub.groupBy(*keys).agg(*aggs)), on=keys)
        blocks = [F.col("spec")] if spec else []
        for token, c in COVARIATE_TOKENS:
            if token not in covs:
                continue
            if c == "parity":
                blocks.append(F.transform("_levels", lambda lv: F.coalesce((F.col("parity") == lv).cast("double"),
                                                                           F.lit(0.0))))
            else:
                x, lo, hi = F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
                blocks.append(F.array(F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(x)))
        feats = F.concat(*blocks) if len(blocks) > 1 else blocks[0]
        steps = F.size("spec") if spec else F.lit(0)
        parts.append(sub.select(*keys, "sample_id", F.col("label").cast("int").alias("label"),
                                feats.alias("features"), steps.cast("int").alias("steps")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = F.col("features").isNotNull() & F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v))
    return out.filter(ok)


def fold_roles(rows: DataFrame, cfg: CVConfig, unit: str = "repeat") -> DataFrame:
    """(keys, sample_id, roles): every (cv_repeat, outer fold, inner fold) role of a row.

    A row held out by outer fold f has inner fold 0 for f; for every other outer fold
    it has the inner fold of f's training split.  Only identifiers are shuffled.
    """
    keys = _keys(unit)
    members = rows.select(*keys, "sample_id")
    outer = J.outer_folds(members, cfg.outer_folds, cfg.cv_repeats, seed=stable_seed(cfg.seed, "outer"), keys=keys)
    inner = J.inner_folds(outer, cfg.inner_folds, seed=stable_seed(cfg.seed, "inner"), keys=keys)
    held = outer.select(*keys, "sample_id", "cv_repeat", "outer_fold", F.lit(0).alias("inner_fold"))
    roles = held.unionByName(inner.select(*keys, "sample_id", "cv_repeat", "outer_fold", "inner_fold"))
    code = (F.col("cv_repeat") * ROLE_BASE * ROLE_BASE + F.col("outer_fold") * ROLE_BASE + F.col("inner_fold"))
    return roles.groupBy(*keys, "sample_id").agg(F.collect_list(code.cast("int")).alias("roles"))


def _decode(codes: np.ndarray):
    return codes // (ROLE_BASE * ROLE_BASE), (codes // ROLE_BASE) % ROLE_BASE, codes % ROLE_BASE


def _explode_roles(pdf: pd.DataFrame):
    lens = pdf["roles"].map(len).to_numpy()
    row = np.repeat(np.arange(len(pdf)), lens)
    codes = np.concatenate([np.asarray(r, dtype=np.int64) for r in pdf["roles"]]) if len(pdf) else np.zeros(0, int)
    return row, *_decode(codes)


def _cell_frame(acc: dict, cell: list[str]) -> pd.DataFrame:
    frames = []
    for key, vals in acc.items():
        frame = pd.DataFrame({"idx": np.arange(len(vals), dtype=np.int64) - 2, "v": vals})
        for k, v in zip(cell, key):
            frame[k] = v
        frames.append(frame)
    return pd.concat(frames, ignore_index=True)[[*cell, "idx", "v"]]


def cell_sums(rows: DataFrame, unit: str = "repeat", flush_values: int = FLUSH_VALUES) -> DataFrame:
    """Shifted sums per (keys, cv_repeat, outer_fold, inner_fold) as (idx, v) cells.

    idx -2 is the row count, -1 the positives, then Σx, Σyx and the upper triangle of
    Σxxᵀ (all about SHIFT).  Held-out cells (inner fold 0) carry only the two counts.
    A task emits one set of sums per cell it meets, so the shuffle grows with the
    number of tasks times p², not with the rows: ``rows`` should hold contiguous
    slices of a resample per partition (see ``nested_cv_moments``).
    """
    keys = _keys(unit)
    cell = [*keys, "cv_repeat", "outer_fold", "inner_fold"]
    schema = (f"model string, time_group string, feature_type string, {unit} int, cv_repeat int, "
              "outer_fold int, inner_fold int, idx long, v double")

    def partial(batches):
        # Sums are carried across the batches of a task and emitted once, or earlier
        # when they would hold more than ``flush_values`` numbers.
        acc: dict = {}
        held = 0
        for pdf in batches:
            for gkey, sub in pdf.groupby(keys, sort=False):
                X = np.vstack(sub["features"].to_numpy()).astype(float) - SHIFT
                y = sub["label"].to_numpy(float)
                row, cv, f, j = _explode_roles(sub)
                iu = np.triu_indices(X.shape[1])
                combo = pd.DataFrame({"row": row, "cv": cv, "f": f, "j": j})
                for (c, o, i), part in combo.groupby(["cv", "f", "j"], sort=False):
                    r = part["row"].to_numpy()
                    yr = y[r]
                    head = [float(len(r)), float(yr.sum())]
                    if i == 0:
                        vals = np.array(head)
                    else:
                        Xr = X[r]
                        vals = np.concatenate([head, Xr.sum(0), yr @ Xr, (Xr.T @ Xr)[iu]])
                    k = (*gkey, int(c), int(o), int(i))
                    if k in acc:
                        acc[k] += vals
                    else:
                        acc[k] = vals
                        held += len(vals)
            if held > flush_values:
                yield _cell_frame(acc, cell)
                acc, held = {}, 0
        if acc:
            yield _cell_frame(acc, cell)

    sums = rows.select(*keys, "label", "features", "roles").mapInPandas(partial, schema)
    return sums.groupBy(*cell, "idx").agg(F.sum("v").alias("v"))


WEIGHT_FIELDS = [T.StructField("cv_repeat", T.IntegerType()), T.StructField("outer_fold", T.IntegerType()),
                 T.StructField("fit", T.IntegerType()), T.StructField("param_value", T.DoubleType()),
                 T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType()),
                 T.StructField("importance", T.ArrayType(T.DoubleType()))]


def _moments(vec: np.ndarray, n: float, npos: float, p: int):
    """Count, mean, centred Cxx and cxy, mean label and centred Σy² from shifted sums."""
    a, b = vec[:p], vec[p:2 * p]
    s = np.zeros((p, p))
    iu = np.triu_indices(p)
    s[iu] = vec[2 * p:]
    s = s + s.T - np.diag(np.diag(s))
    ybar = npos / n
    return n, SHIFT + a / n, s - np.outer(a, a) / n, b - ybar * a, ybar, npos * (1.0 - ybar)


def fold_models(cells: DataFrame, cfg: CVConfig, unit: str = "repeat", importance_steps: dict | None = None,
                with_inner: bool = True) -> DataFrame:
    """Every inner fit (fit = inner fold) and outer refit (fit = 0) for every candidate.

    One task per (resample, cv_repeat, outer fold) receives that fold's cells, a size
    set by the feature count.  Outer folds whose training or held-out part has one
    class are skipped, as are inner fits with an empty training or validation part.
    """
    keys = _keys(unit)
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("time_group", T.StringType()),
                           T.StructField("feature_type", T.StringType()), T.StructField(unit, T.IntegerType()),
                           *WEIGHT_FIELDS])
    names = [f.name for f in schema.fields]
    steps_of = dict(importance_steps or {})
    cfg_local = cfg

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        model, ft = pdf["model"].iloc[0], pdf["feature_type"].iloc[0]
        grid = cfg_local.grid(model, ft)
        count, pos, vecs = {}, {}, {}
        for j, sub in pdf.groupby("inner_fold"):
            sub = sub.sort_values("idx")
            idx, v = sub["idx"].to_numpy(), sub["v"].to_numpy()
            count[int(j)], pos[int(j)] = float(v[idx == -2].sum()), float(v[idx == -1].sum())
            if j != 0:
                vecs[int(j)] = v[idx >= 0]
        if not vecs:
            return pd.DataFrame(columns=names)
        length = len(next(iter(vecs.values())))
        p = int(round((-5 + math.sqrt(25 + 8 * length)) / 2))
        total = sum(vecs.values())
        n_tr = sum(count[j] for j in vecs)
        pos_tr = sum(pos[j] for j in vecs)
        n_te, pos_te = count.get(0, 0.0), pos.get(0, 0.0)
        if not (0 < pos_tr < n_tr and 0 < pos_te < n_te):
            return pd.DataFrame(columns=names)
        want_imp = with_inner and ft in cfg_local.importance_feature_types
        steps = steps_of.get(ft, 0)
        out = []
        for fit in [*range(1, cfg_local.inner_folds + 1), 0]:
            held = vecs.get(fit) if fit else None
            n_fit = n_tr - (count.get(fit, 0.0) if fit else 0.0)
            if fit and (held is None or count.get(fit, 0.0) == 0 or n_fit == 0):
                continue
            vec = total - held if fit else total
            n, mean, cxx, cxy, ybar, syy = _moments(vec, n_fit, pos_tr - (pos.get(fit, 0.0) if fit else 0.0), p)
            if model == "ridge":
                # ±1 targets: centred cross-products double, the mean becomes 2ȳ - 1.
                fits = {a: ridge_solve(n, mean, cxx, 2.0 * cxy, 2.0 * ybar - 1.0, a) for a in grid}
                imps = {a: np.abs(fits[a][0]) for a in grid}
            else:
                models = pls_grid(n, mean, cxx, cxy, ybar, syy, grid)
                fits = {a: (m[0], m[1]) for a, m in models.items()}
                imps = {a: vip(m[2], m[3], m[4]) for a, m in models.items()}
            for a in grid:
                imp = None
                if fit == 0 and want_imp:
                    imp = [float(x) for x in imps[a][:steps or len(imps[a])]]
                out.append((int(fit), float(a), [float(x) for x in fits[a][0]], float(fits[a][1]), imp))
        frame = pd.DataFrame(out, columns=["fit", "param_value", "coef", "intercept", "importance"])
        for k in [*keys, "cv_repeat", "outer_fold"]:
            frame[k] = pdf[k].iloc[0]
        return frame[names]

    return cells.groupBy(*keys, "cv_repeat", "outer_fold").applyInPandas(solve, schema)


SCORE_FIELDS = [T.StructField("cv_repeat", T.IntegerType()), T.StructField("outer_fold", T.IntegerType()),
                T.StructField("fit", T.IntegerType()), T.StructField("param_value", T.DoubleType()),
                T.StructField("phase", T.StringType()), T.StructField("sample_id", T.LongType()),
                T.StructField("label", T.IntegerType()), T.StructField("score", T.DoubleType()),
                T.StructField("prediction", T.IntegerType())]


def score_rows(rows: DataFrame, models: DataFrame, unit: str = "repeat", part_rows: int = SCORE_ROWS) -> DataFrame:
    """Scores of every row under every model it is scored by, as long rows.

    ``phase`` is 'train' or 'val' for inner fits and 'test' for the outer refits;
    ``sample_id`` is kept on 'test' rows only.
    Rows of a resample are split into ceil(n / part_rows) hash parts; each part is
    co-grouped with a copy of its resample's models.
    """
    keys = _keys(unit)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_parts", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(part_rows))).cast("int"))
    # One row per resample: bounded by the configuration, not by the rows.
    sizes = F.broadcast(sizes.select(*keys, "_parts"))
    r = rows.join(sizes, on=keys).withColumn("_part", F.pmod(F.xxhash64("sample_id"), F.col("_parts")).cast("int"))
    w = models.join(sizes, on=keys).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    r = r.select(*keys, "_part", "sample_id", "label", "features", "roles")
    w = w.select(*keys, "_part", "cv_repeat", "outer_fold", "fit", "param_value", "coef", "intercept")
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("time_group", T.StringType()),
                           T.StructField("feature_type", T.StringType()), T.StructField(unit, T.IntegerType()),
                           *SCORE_FIELDS])
    names = [f.name for f in schema.fields]

    def score(rpdf: pd.DataFrame, wpdf: pd.DataFrame) -> pd.DataFrame:
        if rpdf.empty or wpdf.empty:
            return pd.DataFrame(columns=names)
        threshold = 0.0 if wpdf["model"].iloc[0] == "ridge" else 0.5
        X = np.vstack(rpdf["features"].to_numpy()).astype(float)
        y = rpdf["label"].to_numpy(np.int64)
        sid = rpdf["sample_id"].to_numpy(np.int64)
        row, cv, f, j = _explode_roles(rpdf)
        out = []
        for (c, o), ws in wpdf.groupby(["cv_repeat", "outer_fold"]):
            sel = (cv == c) & (f == o)
            rr, jr = row[sel], j[sel]
            fits = ws["fit"].to_numpy()
            vals = ws["param_value"].to_numpy(float)
            s = X[rr] @ np.vstack(ws["coef"].to_numpy()).T + ws["intercept"].to_numpy(float)
            fit_m, j_m = fits[None, :], jr[:, None]
            for phase, mask in (("test", (fit_m == 0) & (j_m == 0)), ("val", (fit_m > 0) & (fit_m == j_m)),
                                ("train", (fit_m > 0) & (j_m > 0) & (fit_m != j_m))):
                ri, ci = np.nonzero(mask)
                if len(ri) == 0:
                    continue
                sc = s[ri, ci]
                # Only held-out rows become records; inner metrics need label and score alone.
                ids = (sid[rr[ri]] if phase == "test" else
                       pd.arrays.IntegerArray(np.zeros(len(ri), np.int64), np.ones(len(ri), bool)))
                out.append(pd.DataFrame({"cv_repeat": c, "outer_fold": o, "fit": fits[ci], "param_value": vals[ci],
                                         "phase": phase, "sample_id": ids, "label": y[rr[ri]],
                                         "score": sc, "prediction": (sc > threshold).astype(np.int64)}))
        if not out:
            return pd.DataFrame(columns=names)
        frame = pd.concat(out, ignore_index=True)
        for k in keys:
            frame[k] = rpdf[k].iloc[0]
        return frame[names]

    return r.groupBy(*keys, "_part").cogroup(w.groupBy(*keys, "_part")).applyInPandas(score, schema)


def _records(df: DataFrame, unit: str, kind: str, **cols) -> DataFrame:
    """Rows of ``df`` in the record schema; columns not given are typed NULLs."""
    given = {"repeat": F.col(unit), "kind": F.lit(kind), **cols}
    out = []
    for f in OUT_SCHEMA.fields:
        expr = given.get(f.name, F.col(f.name) if f.name in ("model", "time_group", "feature_type") else None)
        out.append((expr if expr is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def inner_metrics(scores: DataFrame, cfg: CVConfig, unit: str = "repeat") -> DataFrame:
    """auc, acc, sen, spc per inner fit, candidate and phase; all NULL with one class."""
    keys = [*_keys(unit), "cv_repeat", "outer_fold", "fit", "param_value", "phase"]
    on_score = [m for m, learner in LEARNERS.items() if cfg.auc_on.get(m, learner.auc_on) == "score"]
    s = scores.filter(F.col("phase").isin("train", "val")).withColumn(
        "_auc_on", F.when(F.col("model").isin(*on_score), F.col("score")).otherwise(F.col("prediction").cast("double")))
    counts = M.confusion_counts(s, keys)
    auc = M.roc_auc(s, keys, "_auc_on").select(*keys, "auc")
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    both = (tp + fn > 0) & (tn + fp > 0)
    return counts.join(auc, on=keys, how="left").select(
        *keys, F.when(both, F.col("auc")).alias("auc"), F.when(both, (tp + tn) / F.col("rows")).alias("acc"),
        F.when(both, tp / (tp + fn)).alias("sen"), F.when(both, tn / (tn + fp)).alias("spc"))


def nested_cv_moments(data: DataFrame, cfg: CVConfig, unit: str = "repeat", with_inner: bool = True,
                      part_rows: int = SCORE_ROWS) -> DataFrame:
    """Nested-CV records (inner, best, holdout, importance) of ridge or PLS-DA resamples.

    ``data`` has the in-task route's input columns.  Intermediate tables that feed two
    branches (rows with their roles, models, scores) are written once under the
    session's checkpoint folder.
    """
    bad = [r[0] for r in data.select("model").distinct().collect() if r[0] not in LEARNERS]
    if bad:
        raise ValueError(f"the moment route fits only {list(LEARNERS)}, not {bad}")
    keys = _keys(unit)
    feats = assemble_features(data, unit)
    if feats is None:
        return data.sparkSession.createDataFrame([], OUT_SCHEMA)
    # Written once: the fold operators then read only the id columns of the usable rows,
    # and the roles (ids only) are written so the range sampling below does not redo them.
    feats = materialize(feats, "moment_features")
    roles = materialize(fold_roles(feats, cfg, unit), "moment_roles")
    joined = feats.join(roles, on=[*keys, "sample_id"])
    # Range partitions put contiguous slices of one resample in each task, so the moment
    # pass emits one set of sums per slice rather than one per resample per task.
    slices = suggest_ranges(joined, bytes_per_range=SLICE_BYTES, most=1 << 16)
    rows = materialize(joined.repartitionByRange(slices, *keys, "sample_id"), "moment_rows")
    steps = {r[0]: int(r[1] or 0) for r in rows.groupBy("feature_type").agg(F.max("steps")).collect()}
    models = materialize(fold_models(cell_sums(rows, unit), cfg, unit, steps, with_inner), "moment_models")
    scores = materialize(score_rows(rows, models, unit, part_rows), "moment_scores")

    fk = [*keys, "cv_repeat", "outer_fold"]
    met = inner_metrics(scores, cfg, unit)
    names = M.METRICS
    tr = met.filter(F.col("phase") == "train").select(*fk, "fit", "param_value",
                                                      *[F.col(m).alias(f"train_{m}") for m in names])
    va = met.filter(F.col("phase") == "val").select(*fk, "fit", "param_value",
                                                    *[F.col(m).alias(f"val_{m}") for m in names])
    param = F.when(F.col("model") == "ridge", F.lit(LEARNERS["ridge"].param)).otherwise(F.lit(LEARNERS["pls"].param))
    inner = tr.join(va, on=[*fk, "fit", "param_value"]).withColumn("param", param)
    inner_rec = _records(inner, unit, "inner", cv_repeat=F.col("cv_repeat"), outer_fold=F.col("outer_fold"),
                         inner_fold=F.col("fit"), param=F.col("param"), param_value=F.col("param_value"),
                         **{c: F.col(c) for c in M.INNER_METRICS})
    cand = M.candidate_metrics(inner, keys=[*fk, "param", "param_value"])
    best = M.best_parameter(cand, fit_keys=[*fk, "param"])
    test = scores.filter((F.col("phase") == "test") & (F.col("fit") == 0))
    hold = test.join(best, on=fk).filter(F.col("param_value") == F.col("best_value"))
    hold_rec = _records(hold, unit, "holdout", cv_repeat=F.col("cv_repeat"), outer_fold=F.col("outer_fold"),
                        sample_id=F.col("sample_id"), label=F.col("label"), score=F.col("score"),
                        prediction=F.col("prediction"))
    if not with_inner:
        return hold_rec
    best_rec = _records(best, unit, "best", cv_repeat=F.col("cv_repeat"), outer_fold=F.col("outer_fold"),
                        param=F.col("param"), param_value=F.col("best_value"), best_val_auc=F.col("best_val_auc"))
    imp = (models.filter((F.col("fit") == 0) & F.col("importance").isNotNull()).join(best, on=fk)
           .filter(F.col("param_value") == F.col("best_value")))
    imp_rec = _records(imp, unit, "importance", cv_repeat=F.col("cv_repeat"), outer_fold=F.col("outer_fold"),
                       param=F.col("param"), param_value=F.col("best_value"), importance=F.col("importance"))
    return inner_rec.unionByName(best_rec).unionByName(hold_rec).unionByName(imp_rec)
