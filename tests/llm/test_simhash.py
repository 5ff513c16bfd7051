import random

import numpy as np
import pytest
import xxhash

from genrelab.llm import simhash


def brute_groups(prints, ids):
    """Least id reachable over fingerprints at most 3 bits apart."""
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
        if new == group:
            break
        group = new
    return [min(i for i, g in zip(ids, group) if g == mine) for mine in group]


def test_fingerprint_by_definition():
    words = "The quick Brown fox jumps over the lazy dog the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).lower(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of("\t".join(words).encode(), 3) == expected
    assert simhash.fingerprint_of(b" \n", 3) == 0


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains of near copies
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.similar_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        assert (prints[at[a]] ^ prints[at[b]]).bit_count() <= 3
        old, new = sorted((group[at[a]], group[at[b]]), reverse=True)
        group = [new if g == old else g for g in group]
    mine = [min(j for j, other in enumerate(group) if other == g) for g in group]
    assert mine == brute_groups(prints, range(len(prints)))


def test_blocks_of_a_large_bucket_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 3)
    prints = spark.createDataFrame([(i,) for i in range(64)], "fingerprint long")
    links = simhash.similar_links(prints, 1).collect()
    assert {x for link in links for x in link} == set(range(64))
    assert all((a ^ b).bit_count() == 1 for a, b in links)


def test_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 9
    assert {r.component_id for r in rows if r.fingerprint == 0} == {1}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_distance_out_of_range(no_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicates(no_docs, max_distance=4)
