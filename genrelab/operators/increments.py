"""A Naive Bayes model kept current batch by batch: each batch's own moments are stored, and any set of them adds up to a model.

Withdrawing a batch leaves its moments out of the sum, so nothing is lost to
rounding and the model equals a refit without the batch.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset

MOMENTS = ("n", "total", "squares")


def class_moments(z: DataFrame, keys=(), label: str = "main_genre", features=preset.FEATURES, weight: Column | None = None) -> DataFrame:
    """(keys, class, rows, feature, n, total, squares) of transformed features.

    Each row counts weight times (default once); n counts those where the feature is not NULL.
    """
    weight = F.lit(1) if weight is None else weight
    sums = [F.sum(weight).cast("long").alias("rows")]
    for f in features:
        sums += [F.sum(F.when(F.col(f).isNotNull(), weight).otherwise(0)).cast("double").alias(f"n__{f}"),
                 F.coalesce(F.sum(F.col(f) * weight), F.lit(0.0)).alias(f"total__{f}"),
                 F.coalesce(F.sum(F.col(f) * F.col(f) * weight), F.lit(0.0)).alias(f"squares__{f}")]
    sides = [F.struct(F.lit(f).alias("feature"), *[F.col(f"{m}__{f}").alias(m) for m in MOMENTS]) for f in features]
    per_class = z.where(F.col(label).isNotNull()).groupBy(*keys, F.col(label).alias("class")).agg(*sums)
    return per_class.select(*keys, "class", "rows", F.inline(F.array(*sides)))


def running_models(moments: pd.DataFrame, var_smoothing: float = preset.VAR_SMOOTHING) -> pd.DataFrame:
    """(batch, class, feature, n, prior, mean, var): the model after each batch, over all batches up to it.

    moments holds class_moments with their batch, a number. It has one row for
    each batch, class and feature, however many films there are. The model is
    that of gnb_fit over the same rows.
    """
    grid = moments.pivot_table(index="batch", columns=["class", "feature"], values=["rows", *MOMENTS], aggfunc="sum", fill_value=0)
    so_far = grid.sort_index().cumsum().stack(["class", "feature"], future_stack=True).reset_index()
    by_feature = so_far.groupby(["batch", "feature"])[[*MOMENTS]].transform("sum")

    def spread(m: pd.DataFrame) -> pd.Series:
        n = m["n"].where(m["n"] > 0)
        return (m["squares"] / n - (m["total"] / n) ** 2).clip(lower=0)

    smoothing = var_smoothing * spread(by_feature).fillna(0).groupby(so_far["batch"]).transform("max")
    every = so_far["rows"].groupby([so_far["batch"], so_far["feature"]]).transform("sum")
    model = so_far.assign(prior=so_far["rows"] / every, mean=so_far["total"] / so_far["n"].replace(0, np.nan), var=spread(so_far) + smoothing)
    present = model[model["rows"] > 0]
    return present.assign(n=present["rows"].astype("int64"))[["batch", "class", "feature", "n", "prior", "mean", "var"]]
