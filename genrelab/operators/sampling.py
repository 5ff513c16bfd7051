"""Exact, repeatable stratified sampling, splitting and fold assignment.

Rows are ordered inside their class by a seeded hash of their key. Exact
per-class ranks are computed without a window over a whole class (one class
may hold a third of all rows): the hash range is cut into buckets, bucket
counts give each bucket's rank offset, and rows are ranked only within their
(class, bucket). Results do not depend on partitioning.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.hashing import row_hash
from .common import small_table

KEY = ("row_id", "copy_no")
BUCKET_BITS = 14


def _with_hash(df: DataFrame, seed: int, purpose: str, keys=KEY) -> DataFrame:
    h = row_hash(seed, purpose, *keys)
    return df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))


def _offsets(hashed: DataFrame, group: str) -> DataFrame:
    """(group, bucket) -> rows of the group in earlier buckets, and group size."""
    counts = hashed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w = Window.partitionBy(group).orderBy("_b")
    return counts.select(
        group, "_b", "_nb",
        (F.sum("_nb").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_nb").over(Window.partitionBy(group)).alias("_n"),
    ).fillna(0, subset=["_off"])


def _ranked(df: DataFrame, group: str, seed: int, purpose: str, keys=KEY, limit=None):
    """(rows with _rank and _n, {group value: group size}).

    The offsets table has one row per group and bucket (groups are classes),
    and is both the broadcast side of the join and the source of group sizes.
    """
    hashed = _with_hash(df, seed, purpose, keys)
    offsets = small_table(_offsets(hashed, group))
    sizes = {r[group]: r["_n"] for r in offsets.select(group, "_n").distinct().collect()}
    joined = hashed.join(F.broadcast(offsets), [group, "_b"])
    if limit is not None:
        joined = joined.where(F.col("_off") < limit)
    w = Window.partitionBy(group, "_b").orderBy("_h", *keys)
    ranked = joined.withColumn("_rank", (F.col("_off") + F.row_number().over(w)).cast("long")).drop("_nb", "_off")
    return ranked, sizes


def exact_rank(df: DataFrame, group: str, seed: int, purpose: str, keys=KEY, limit=None) -> DataFrame:
    """Adds _rank (1-based) of each row within its group by the seeded hash.

    With limit, rows whose bucket starts at or after that rank are dropped
    before any ranking, so only the buckets that matter are sorted.
    Adds _n, the group's row count.
    """
    return _ranked(df, group, seed, purpose, keys, limit)[0]


def balanced_sample(df: DataFrame, label: str = "main_genre", cap=preset.CLASS_CAP, seed: int = preset.SEED) -> DataFrame:
    """Exactly min(cap, n_c) rows of each class, without replacement.

    cap=None keeps every row. Smaller classes are not topped up.
    """
    if cap is None:
        return df
    ranked = exact_rank(df, label, seed, "balance", limit=cap)
    return ranked.where(F.col("_rank") <= cap).drop("_h", "_b", "_rank", "_n")


def split_quotas(sizes: dict, test_share: float) -> dict:
    """Per class train quota: floor(n_c * n_train / n) plus largest-remainder leftovers.

    n_test = ceil(test_share * n); leftover places go one each to the classes
    with the largest remainders, ties to the earlier class name. Works on the
    class sizes (one number per class).
    """
    n = sum(sizes.values())
    if n == 0:
        return {}
    n_train = n - math.ceil(round(test_share * n, 9))
    base = {c: (k * n_train) // n for c, k in sizes.items()}
    rem = {c: k * n_train - base[c] * n for c, k in sizes.items()}
    left = n_train - sum(base.values())
    for c in sorted(sizes, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "main_genre", test_share: float = preset.TEST_SHARE,
                     seed: int = preset.SEED) -> DataFrame:
    """Adds split 'train' / 'test' with exact per-class quotas."""
    ranked, sizes = _ranked(df, label, seed, "split")
    quotas = split_quotas(sizes, test_share)
    lookup = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(int(q)))]) if quotas else None
    quota = F.try_element_at(lookup, F.col(label)) if lookup is not None else F.lit(0)
    out = ranked.withColumn("split", F.when(F.col("_rank") <= quota, F.lit("train")).otherwise(F.lit("test")))
    return out.drop("_h", "_b", "_rank", "_n")


def stratified_folds(df: DataFrame, label: str = "main_genre", k: int = preset.FOLDS,
                     seed: int = preset.SEED) -> DataFrame:
    """Adds fold 0..k-1; within a class fold sizes differ by at most one."""
    ranked = exact_rank(df, label, seed, "folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_h", "_b", "_rank", "_n")


def fixed_sample(df: DataFrame, n: int = preset.FIXED_SAMPLE_ROWS, seed: int = preset.SEED, keys=KEY) -> DataFrame:
    """Exactly min(n, rows) rows, not stratified; a top-n by seeded hash."""
    return (df.withColumn("_h", row_hash(seed, "fixed", *keys))
              .orderBy("_h", *keys).limit(n).drop("_h"))
