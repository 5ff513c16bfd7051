"""Counts, means and centred products of many columns, computed in Arrow batches.

A task folds its batches into one set of partial moments, and the partials
are merged with the parallel-variance formula, so large values keep their
precision and no row is copied once per statistic.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def combine(left, right, pairs):
    """Two sets of moments as one.

    A set is (counts, means, products); pairs names, for each product, the two
    means it is centred on. Means of nothing must be 0.
    """
    n = left[0] + right[0]
    share = np.divide(right[0], n, out=np.zeros_like(n), where=n > 0)
    shift = [b - a for a, b in zip(left[1], right[1])]
    means = [a + share * d for a, d in zip(left[1], shift)]
    products = [a + b + share * left[0] * shift[i] * shift[j] for a, b, (i, j) in zip(left[2], right[2], pairs)]
    return n, means, products


def merge_partials(partials: DataFrame, keys, products: dict, extra=()) -> DataFrame:
    """One row per key from rows of partial moments.

    partials holds keys, the count n, means and centred products; products
    maps each product column to its two mean columns. extra are further
    aggregates. There is one partial row per key and task.
    """
    means = sorted({m for pair in products.values() for m in pair})
    group = Window.partitionBy(*keys)
    n = F.col("n")
    placed = partials.withColumns({f"all_{m}": F.sum(n * F.col(m)).over(group) / F.sum(n).over(group) for m in means})
    moved = [F.sum(F.col(p) + n * (F.col(a) - F.col(f"all_{a}")) * (F.col(b) - F.col(f"all_{b}"))).alias(p)
             for p, (a, b) in products.items()]
    return placed.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.first(f"all_{m}").alias(m) for m in means], *moved, *extra)
