"""Yeo-Johnson power transform fitted by maximum likelihood, then standardised.

The exponents of all features are found in the same few passes: each pass
computes the moments of every feature under its candidate exponents in Arrow
batches, and the best candidate's neighbourhood is searched again at a tenth
of the step. The log-likelihood is concave in the exponent, so the refinement
converges to the maximum. Only moments (features x 21 rows) reach the driver.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from .moments import combine, merge_partials

LO, HI = -5.0, 5.0
POINTS = 21
PASSES = 4


def psi(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of x with exponent lam (both Columns)."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise(F.expm1(lam * F.log1p(x)) / lam)
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) < 1e-12, -F.log1p(-x)).otherwise(-F.expm1(two * F.log1p(-x)) / two)
    return F.when(x >= 0, pos).otherwise(neg)


def _grid(center: float, step: float):
    half = (POINTS - 1) // 2
    pts = {min(HI, max(LO, round(center + (k - half) * step, 10))) for k in range(POINTS)}
    return sorted(pts)


def _transformed(x: np.ndarray, lams: np.ndarray) -> np.ndarray:
    """Yeo-Johnson transform of each x (rows) with each exponent (columns)."""
    power = np.where(x[:, None] >= 0, lams, 2.0 - lams)
    size = np.log1p(np.abs(x))[:, None]
    flat = np.abs(power) < 1e-12
    with np.errstate(over="ignore"):
        grown = np.where(flat, size, np.expm1(power * size) / np.where(flat, 1.0, power))
    return np.sign(x)[:, None] * grown


def _candidate_moments(df: DataFrame, candidates: dict) -> DataFrame:
    """(feature, lam, n, mean, spread, log_sum, low, high) for each feature's candidate exponents."""
    def moments(batches):
        found = {}
        for batch in batches:
            for f, lams in candidates.items():
                x = batch[f].to_numpy(dtype=float)
                x = x[~np.isnan(x)]
                if not len(x):
                    continue
                y = _transformed(x, np.array(lams))
                with np.errstate(over="ignore", invalid="ignore"):
                    mean = y.mean(axis=0)
                    part = (np.full(len(lams), float(len(x))), [mean], [((y - mean) ** 2).sum(axis=0)])
                    facts = (float((np.sign(x) * np.log1p(np.abs(x))).sum()), x.min(), x.max())
                    if f in found:
                        before, (log_sum, low, high) = found[f]
                        part = combine(before, part, [(0, 0)])
                        facts = (log_sum + facts[0], min(low, facts[1]), max(high, facts[2]))
                found[f] = part, facts
        for f, ((n, (mean,), (spread,)), (log_sum, low, high)) in found.items():
            yield pd.DataFrame({"feature": f, "lam": candidates[f], "n": n, "mean": mean, "spread": spread,
                                "log_sum": log_sum, "low": low, "high": high})

    partials = df.select(*candidates).mapInPandas(
        moments, "feature string, lam double, n double, mean double, spread double, log_sum double, low double, high double")
    return merge_partials(partials, ["feature", "lam"], {"spread": ("mean", "mean")},
                          [F.sum("log_sum").alias("log_sum"), F.min("low").alias("low"), F.max("high").alias("high")])


def power_fit(df: DataFrame, features=preset.FEATURES) -> DataFrame:
    """(feature, lambda, mean, std) for each feature.

    lambda maximises -(n/2) ln var_pop(psi) + (lambda - 1) * sum(sign(x) ln(1 + |x|))
    over [-5, 5]; mean and std are the moments of psi at that lambda. A
    constant (or empty) feature gets lambda 1 and std 1.
    """
    values = df.select(*[F.col(f).cast("double").alias(f) for f in features]).persist()
    step = (HI - LO) / (POINTS - 1)
    fitted = {f: (1.0, 0.0, 1.0) for f in features}
    best = {}
    candidates = {f: _grid(0.0, step) for f in features}
    for _ in range(PASSES):
        for r in _candidate_moments(values, candidates).collect():
            f, lam, var = r["feature"], r["lam"], r["spread"] / r["n"]
            if r["low"] == r["high"]:
                fitted[f] = (1.0, r["low"], 1.0)
            elif 0 < var < math.inf:
                likelihood = -r["n"] / 2 * math.log(var) + (lam - 1) * r["log_sum"]
                if f not in best or (likelihood, -lam) > best[f]:
                    best[f] = (likelihood, -lam)
                    fitted[f] = (lam, r["mean"], math.sqrt(var))
        step /= 10.0
        candidates = {f: _grid(fitted[f][0], step) for f in best}
        if not candidates:
            break
    values.unpersist()
    return df.sparkSession.createDataFrame([(f, *map(float, fitted[f])) for f in features],
                                           "feature string, lambda double, mean double, std double")


def params_dict(params: DataFrame) -> dict:
    """feature -> (lambda, mean, std); a small table collected once."""
    return {r["feature"]: (r["lambda"], r["mean"], r["std"]) for r in params.collect()}


def power_apply(df: DataFrame, params, features=preset.FEATURES, suffix: str = "") -> DataFrame:
    """Replace (or add with suffix) each feature by its standardised transform."""
    p = params if isinstance(params, dict) else params_dict(params)
    cols = {}
    for f in features:
        lam, m, s = p[f]
        cols[f + suffix] = (psi(F.col(f).cast("double"), F.lit(float(lam))) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(cols)
