"""Randomised properties of the sampling arithmetic and operators."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genrelab.operators import sampling

SIZES = st.dictionaries(st.sampled_from(["A", "B", "C", "D", "E"]), st.integers(min_value=0, max_value=5000),
                        min_size=1, max_size=5)


@given(SIZES, st.sampled_from([0.1, 0.2, 0.25, 0.3, 0.5]))
def test_quotas_are_exact_and_proportional(sizes, share):
    q = sampling.split_quotas(sizes, share)
    n = sum(sizes.values())
    if n == 0:
        assert q == {}
        return
    n_train = n - math.ceil(round(share * n, 9))
    assert sum(q.values()) == n_train
    for c, k in sizes.items():
        assert 0 <= q[c] <= k
        assert abs(q[c] - k * n_train / n) < 1 + 1e-9


@settings(max_examples=4, deadline=None)
@given(st.dictionaries(st.sampled_from(["A", "B", "C"]), st.integers(min_value=1, max_value=400), min_size=1, max_size=3),
       st.integers(min_value=1, max_value=300))
def test_sample_split_folds_laws(spark, sizes, cap):
    rows, rid = [], 0
    for g, n in sizes.items():
        for _ in range(n):
            rid += 1
            rows.append((rid, 0, g))
    df = spark.createDataFrame(rows, "row_id long, copy_no int, main_genre string").repartition(3)
    s = sampling.stratified_split(sampling.balanced_sample(df, cap=cap))
    got = {r["main_genre"]: r["c"] for r in s.groupBy("main_genre").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {g: min(cap, n) for g, n in sizes.items()}
    assert s.select("row_id").distinct().count() == s.count()
    train = {r["main_genre"]: r["c"] for r in s.where("split = 'train'").groupBy("main_genre")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    assert train == {g: v for g, v in sampling.split_quotas(got, 0.3).items() if v > 0}
    folds = sampling.stratified_folds(s.where("split = 'train'"))
    for r in folds.groupBy("main_genre").agg(F.collect_list("fold").alias("f")).collect():
        counts = [r["f"].count(k) for k in range(5)]
        assert max(counts) - min(counts) <= 1
