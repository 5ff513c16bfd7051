import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from genrelab.llm import mixing


@settings(max_examples=80, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=8), st.integers(0, 300))
def test_budget_is_met_as_closely_as_subset_sums_allow(counts, budget):
    lengths = np.array(list(counts))
    n = np.array(list(counts.values()))
    taken = mixing.fit_budget(lengths, n, budget)
    assert (taken >= 0).all() and (taken <= n).all() and (taken * lengths).sum() <= budget
    sums = {0}
    for length, count in counts.items():
        sums = {s + k * length for s in sums for k in range(count + 1)}
    if budget <= 4 * lengths.max():  # the knapsack then decides alone
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_targets_share_the_excess_again(spark):
    rows = [(i, "w " * 10, "a") for i in range(2)] + [(10 + i, "w " * 10, "b") for i in range(50)] + [(100 + i, "w " * 10, None) for i in range(28)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).toPandas()
    targets = found.groupby("source_size")["target"].first()
    # 1200 words by 5, 2, 1: source a holds 20, so it takes 40, and b and NULL share 1160 by 2 and 1.
    assert np.allclose([targets[20], targets[500], targets[280]], [40, 1160 * 2 / 3, 1160 / 3])
    taken = (found["size"] * found["copies"]).groupby(found["source_size"]).sum()
    assert abs(taken - targets).max() <= 10
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert set(found.itertuples(index=False)) == set(again.itertuples(index=False))


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == 9 and all(0 <= r.copies <= 2 for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_a_very_long_document_takes_little_memory():
    lengths, counts = np.append(np.arange(1, 5001), 10_000_000), np.append(np.full(5000, 60), 1)
    tracemalloc.start()
    taken = mixing.fit_budget(lengths, counts, 400_000_000)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert (taken * lengths).sum() == 400_000_000
