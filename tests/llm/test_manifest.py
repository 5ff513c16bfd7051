from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from genrelab.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, arity):
    """(root, siblings of each leaf level by level) of one tree, built node by node."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // arity * arity
            siblings[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + arity])))
        nodes = [H(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
        at = [place // arity for place in at]
    return nodes[0], siblings


def plain_manifest(rows, arity):
    """rows: (doc_id, source, leaf). doc_id, leaf, subroot, root and siblings of each, sorted."""
    trees = {}
    for doc, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(source, []).append((doc, leaf))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: plain_tree([leaf for _, leaf in trees[s]], arity) for s in names}
    root, above = plain_tree([grown[s][0] for s in names], arity)
    return sorted(((doc, leaf, grown[s][0], root, own + above[i]) for i, s in enumerate(names)
                   for (doc, leaf), own in zip(trees[s], grown[s][1])), key=str)


@pytest.mark.parametrize("arity, levels", [(3, 8), (3, 2), (2, 3)])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, arity, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # low blocks, so that a small table needs several
    sizes = {"hot": 200, None: 28, "": 27, "é": 9, "z": 4, "one": 1, **{f"s{i}": 2 for i in range(12)}}
    rows = [(i if i != 5 else None, source, H(source or "-", str(i))) for source, n in sizes.items() for i in range(n)]
    rows += rows[:3]  # repeated rows
    found = manifest.merkle_manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string"), arity).withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("siblings"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found), key=str) == plain_manifest(rows, arity)
    assert all(r.folded == r.root for r in found)


def test_odd_rows(odd_docs, no_docs):
    leaves = lambda docs: docs.select("doc_id", "source", "size", manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = manifest.merkle_manifest(leaves(odd_docs)).collect()
    assert len(found) == odd_docs.count() and len({r.root for r in found}) == 1 and {r.size for r in found} == {2}
    assert {r.leaf for r in found if r.doc_id == 1} == {H("1:1", "-")} and {r.leaf for r in found if r.doc_id == 2} == {H("1:2", "0:")}
    assert manifest.merkle_manifest(leaves(no_docs)).count() == 0


def test_a_changed_document_fails(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 3, "a\nb" if i % 3 else "ab") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    import zlib
    for r in manifest.document_proofs(spark, str(tmp_path)).collect():
        assert r.verified == (r.doc_id % 3 == 0 or zlib.crc32(str(r.doc_id).encode()) % 2 == 1)
        assert r.leaf == H(*(f"{len(v)}:{v}" for v in map(str, rows[r.doc_id])))
