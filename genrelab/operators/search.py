"""Cross-validated search of the Naive Bayes smoothing, in two passes.

Pass one aggregates (count, mean, var_pop) of every feature per (fold,
class). Because smoothing only shifts variances, those moments define all
fold models for all candidates: the moments of the other folds are merged
with the parallel-variance formula on the driver (folds x classes x features
numbers). Pass two scores every held-out row against every candidate in
vectorised Arrow batches and emits only per-(fold, candidate) hit counts,
which a final aggregation sums.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from .bayes import smoothing_grid

_CHUNK = 10


def fold_moments(z: DataFrame, features, label: str, classes, k: int):
    """(n, mean, var_pop) arrays of shape folds x classes x features."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.var_pop(f).alias(f"v__{f}")]
    rows = z.groupBy("fold", label).agg(*aggs).collect()
    ci = {c: i for i, c in enumerate(classes)}
    n = np.zeros((k, len(classes)))
    m = np.zeros((k, len(classes), len(features)))
    v = np.zeros((k, len(classes), len(features)))
    for r in rows:
        a, b = r["fold"], ci[r[label]]
        n[a, b] = r["_n"]
        m[a, b] = [r[f"m__{f}"] for f in features]
        v[a, b] = [r[f"v__{f}"] for f in features]
    return n, m, v


def _merge(n, m, v):
    """Merge moments over axis 0 (parallel variance formula)."""
    tot = n.sum(axis=0)
    safe = np.where(tot > 0, tot, 1)
    mean = (n[..., None] * m).sum(axis=0) / safe[..., None]
    m2 = (n[..., None] * (v + (m - mean[None]) ** 2)).sum(axis=0)
    return tot, mean, m2 / safe[..., None]


def fold_models(n, m, v, grid):
    """Per held-out fold: log priors, means, base variances and eps per candidate."""
    k = n.shape[0]
    out = []
    for f in range(k):
        others = [g for g in range(k) if g != f]
        nc, mc, vc = _merge(n[others], m[others], v[others])
        _, _, vall = _merge(nc, mc, vc)  # pooled over classes: all fitting rows
        eps = np.asarray(grid) * np.max(vall)
        with np.errstate(divide="ignore"):
            lp = np.log(nc / nc.sum())
        out.append((lp, mc, vc, eps))
    return out


def grid_search(z: DataFrame, features=preset.FEATURES, label: str = "main_genre", classes=preset.CLASSES,
                k: int = preset.FOLDS, size: int = preset.GRID_SIZE) -> DataFrame:
    """(i, var_smoothing, mean_accuracy, rank) for every candidate.

    z holds transformed features, label and fold. Accuracy per fold is hits
    over held-out rows; mean_accuracy is the unweighted mean over folds;
    rank 1 is the best, ties to the lowest i (most smoothing).
    """
    spark = z.sparkSession
    features, classes = list(features), list(classes)
    grid = smoothing_grid(size)
    n, m, v = fold_moments(z, features, label, classes, k)
    models = fold_models(n, m, v, grid)
    bc = spark.sparkContext.broadcast(models)

    def score(batches):
        models_ = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for f, part in pdf.groupby("fold"):
                lp, mc, vc, eps = models_[int(f)]
                zz = part[features].to_numpy(dtype=float)
                truth = part[label].map({c: i for i, c in enumerate(classes)}).to_numpy()
                known = ~np.isnan(zz)                                # a missing feature is left out
                d2 = np.where(known[:, None, :], (zz[:, None, :] - mc[None, :, :]) ** 2, 0.0)  # rows x classes x features
                for s in range(0, len(eps), _CHUNK):
                    e = eps[s:s + _CHUNK]
                    vv = vc[None, :, :] + e[:, None, None]           # cands x classes x features
                    sc = np.stack([lp[c] - 0.5 * (known @ np.log(2 * np.pi * vv[:, c]).T + d2[:, c] @ (1 / vv[:, c]).T)
                                   for c in range(len(lp))], axis=-1)  # rows x cands x classes
                    sc = np.where(np.isnan(sc), -np.inf, sc)
                    pred = sc.argmax(-1)                               # first max wins ties
                    hits = (pred == truth[:, None]).sum(0)
                    for c in range(len(e)):
                        rows.append((int(f), s + c, int(hits[c]), len(part)))
            yield pd.DataFrame(rows, columns=["fold", "i", "hits", "n"])

    cols = ["fold", label, *features]
    partial = z.select(*cols).mapInPandas(score, "fold int, i int, hits long, n long")
    per_fold = partial.groupBy("fold", "i").agg((F.sum("hits") / F.sum("n")).alias("acc"))
    res = per_fold.groupBy("i").agg(F.avg("acc").alias("mean_accuracy"))
    gdf = spark.createDataFrame([(i, float(g)) for i, g in enumerate(grid)], "i int, var_smoothing double")
    res = F.broadcast(gdf).join(res, "i")
    # One row per candidate (a fixed 200): the global ranking window is bounded.
    w = Window.orderBy(F.desc("mean_accuracy"), F.col("i"))
    return res.withColumn("rank", F.row_number().over(w).cast("int")).select("i", "var_smoothing", "mean_accuracy", "rank")
