"""Gaussian Naive Bayes with tunable variance smoothing.

Fitting is one aggregation of per-class moments (a rollup adds the pooled
variances that scale the smoothing). The fitted model is a classes x
features table; scoring turns it into literal column arithmetic, so
prediction is a narrow projection inside generated code.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from .common import small_table, unpivot

LOG_2PI = math.log(2 * math.pi)


def smoothing_grid(size: int = preset.GRID_SIZE):
    """var_smoothing candidates 10^(2 - 14 i / (size - 1)), i = 0..size-1."""
    return [10 ** (2 - 14 * i / (size - 1)) for i in range(size)]


def gnb_fit(z: DataFrame, features=preset.FEATURES, var_smoothing: float = preset.VAR_SMOOTHING,
            label: str = "main_genre") -> DataFrame:
    """(class, feature, prior, mean, var) from transformed features.

    eps = var_smoothing * the largest pooled var_pop of a feature; var is the
    class's var_pop plus eps; prior is the class's share of rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.var_pop(f).alias(f"v__{f}")]
    mom = z.where(F.col(label).isNotNull()).rollup(F.col(label).alias("class")).agg(*aggs, F.grouping_id().alias("_g"))
    mom = small_table(mom)  # one scan for the class rows and the pooled row
    pooled = mom.where(F.col("_g") == 1).first()
    eps = var_smoothing * max([pooled[f"v__{f}"] or 0.0 for f in features] + [0.0]) if pooled else 0.0
    per = mom.where(F.col("_g") == 0).select("*", F.lit(float(pooled["_n"] if pooled else 0)).alias("_ntot"),
                                             F.lit(float(eps)).alias("_eps"))
    long = per.select("class", (F.col("_n") / F.col("_ntot")).alias("prior"), "_eps",
                      F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m__{f}").alias("mean"),
                                                  F.col(f"v__{f}").alias("v")) for f in features])))
    return long.select("class", "feature", "prior", "mean", (F.col("v") + F.col("_eps")).alias("var"))


class GaussianModel:
    """A fitted model held as plain numbers: classes x features means and variances."""

    def __init__(self, classes, features, prior, mean, var):
        self.classes = list(classes)
        self.features = list(features)
        self.prior = np.asarray(prior, dtype=float)
        self.mean = np.asarray(mean, dtype=float)
        self.var = np.asarray(var, dtype=float)

    @classmethod
    def from_table(cls, params: DataFrame, features=preset.FEATURES) -> "GaussianModel":
        rows = params.collect()  # classes x features rows
        classes = sorted({r["class"] for r in rows})
        fi = {f: j for j, f in enumerate(features)}
        ci = {c: i for i, c in enumerate(classes)}
        prior = np.zeros(len(classes))
        mean = np.zeros((len(classes), len(features)))
        var = np.ones((len(classes), len(features)))
        for r in rows:
            i, j = ci[r["class"]], fi[r["feature"]]
            prior[i], mean[i, j], var[i, j] = r["prior"], r["mean"], r["var"]
        return cls(classes, features, prior, mean, var)

    # --- column expressions -------------------------------------------------
    def log_scores(self) -> Column:
        """Array of per-class joint log-likelihoods, in class order. A NULL feature is left out."""
        out = []
        for i in range(len(self.classes)):
            s = F.lit(float(math.log(self.prior[i])))
            for j, f in enumerate(self.features):
                d = F.col(f) - F.lit(float(self.mean[i, j]))
                density = d * d * F.lit(float(0.5 / self.var[i, j])) + F.lit(0.5 * math.log(2 * math.pi * self.var[i, j]))
                s = s - F.coalesce(density, F.lit(0.0))
            out.append(s)
        return F.array(*out)

    def probabilities(self) -> Column:
        """Array of per-class probabilities, in class order. Each score is worked out once per row."""
        e = _once(self.log_scores(), lambda s: F.transform(s, lambda v: F.exp(v - F.array_max(s))))
        return _once(e, lambda e: F.transform(e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, v: a + v)))

    def class_array(self) -> Column:
        return F.array(*[F.lit(c) for c in self.classes])

    def delta_columns(self, pred_idx: Column) -> dict:
        """feature -> delta: log-density under the predicted class minus under the
        unweighted average of the other classes' means and variances."""
        k = len(self.classes)
        out = {}
        for j, f in enumerate(self.features):
            mp = F.get(F.array(*[F.lit(float(self.mean[i, j])) for i in range(k)]), pred_idx)
            vp = F.get(F.array(*[F.lit(float(self.var[i, j])) for i in range(k)]), pred_idx)
            others_m = [float((self.mean[:, j].sum() - self.mean[i, j]) / max(k - 1, 1)) for i in range(k)]
            others_v = [float((self.var[:, j].sum() - self.var[i, j]) / max(k - 1, 1)) for i in range(k)]
            mo = F.get(F.array(*[F.lit(v) for v in others_m]), pred_idx)
            vo = F.get(F.array(*[F.lit(v) for v in others_v]), pred_idx)
            out[f] = _g(F.col(f), mp, vp) - _g(F.col(f), mo, vo)
        return out


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value as a lambda's variable: worked out once, however often use names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _g(z: Column, m: Column, v: Column) -> Column:
    vv = v + F.lit(1e-9)
    return F.lit(-0.5) * ((z - m) * (z - m) / vv + F.log(F.lit(2 * math.pi) * vv))


def predict_proba(z: DataFrame, model: GaussianModel, keys=("row_id", "copy_no")) -> DataFrame:
    """(keys..., class, prob) for each class of the model."""
    probs = z.select(*keys, model.probabilities().alias("_p"))
    return probs.select(*keys, F.posexplode("_p").alias("_i", "prob")).select(
        *keys, F.get(model.class_array(), F.col("_i")).alias("class"), "prob")


def predict(z: DataFrame, model: GaussianModel, keep=("row_id", "copy_no", "main_genre")) -> DataFrame:
    """Adds prediction (earlier class wins exact ties), its index and confidence."""
    p = model.probabilities()
    df = z.withColumn("_p", p)
    idx = (F.array_position(F.col("_p"), F.array_max("_p")) - 1).cast("int")
    return df.withColumn("pred_idx", idx).withColumn("prediction", F.get(model.class_array(), F.col("pred_idx"))) \
             .withColumn("confidence", F.array_max("_p")).drop("_p")


def attribution(pred: DataFrame, model: GaussianModel, keys=("row_id", "copy_no")) -> DataFrame:
    """Wide: keys (any columns to carry) and one delta column per feature (named d__feature)."""
    d = model.delta_columns(F.col("pred_idx"))
    return pred.select(*keys, "pred_idx", "prediction", *[c.alias(f"d__{f}") for f, c in d.items()])


def strongest(k: int, features=preset.FEATURES, details=lambda feature: {}) -> Column:
    """Array of a row's k largest |delta|: feature, delta and the columns that details names for the feature."""
    recs = F.array(*[F.struct((-F.abs(F.col(f"d__{f}"))).alias("neg"), F.lit(j).alias("pos"),
                              F.lit(f).alias("feature"), F.col(f"d__{f}").alias("delta"),
                              *[c.alias(name) for name, c in details(f).items()])
                     for j, f in enumerate(features)])
    return F.slice(F.array_sort(recs), 1, k)


def top_attributions(attr: DataFrame, features=preset.FEATURES, k: int = preset.TOP_ATTRIBUTIONS,
                     keys=("row_id", "copy_no"), details=lambda feature: {}) -> DataFrame:
    """(keys..., rank, feature, delta, favours, details...): k largest |delta| per row.

    A per-row sort of twenty (|delta|, position) pairs: no shuffle.
    """
    top = attr.select(*keys, F.posexplode(strongest(k, features, details)).alias("_r", "_s"))
    return top.select(*keys, (F.col("_r") + 1).cast("int").alias("rank"), F.col("_s.feature").alias("feature"),
                      F.col("_s.delta").alias("delta"), (F.col("_s.delta") > 0).alias("favours"),
                      *[F.col(f"_s.{name}").alias(name) for name in details(features[0])])


def model_table(model: GaussianModel) -> pd.DataFrame:
    rows = []
    for i, c in enumerate(model.classes):
        for j, f in enumerate(model.features):
            rows.append((c, f, float(model.prior[i]), float(model.mean[i, j]), float(model.var[i, j])))
    return pd.DataFrame(rows, columns=["class", "feature", "prior", "mean", "var"])


def unpivot_z(z: DataFrame, features=preset.FEATURES, keys=("row_id", "copy_no")) -> DataFrame:
    return unpivot(z.select(*keys, *features), keys, features, "feature", "z")
