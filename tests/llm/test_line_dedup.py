from dataclasses import replace

import numpy as np

from genrelab.llm import line_dedup as lines

SHARED, OTHER = "This line stands in many documents.", "Another line of more than twenty letters."


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def texts(found):
    return {r.doc.doc_id: r.text for r in found.collect()}


def test_repeated_lines_stay_in_the_last_document(spark):
    docs = table(spark, [(1, f"a\n  {SHARED.upper()}\t\nb"), (2, SHARED), (3, f"{SHARED}\n{SHARED}\nshort"), (4, "short\n" + OTHER), (5, "short")])
    assert texts(lines.deduplicated(docs)) == {1: "a\nb", 2: "", 3: f"{SHARED}\n{SHARED}\nshort", 4: "short\n" + OTHER, 5: "short"}


def test_deleting_documents_undoes_their_insertion(spark):
    first, second = table(spark, [(1, SHARED), (2, SHARED + "\n" + OTHER)]), table(spark, [(3, SHARED), (4, OTHER), (5, OTHER)])
    cut = lambda docs: lines.document_lines(docs, lines.LEAST_CHARS)
    index = lines.insert_documents(lines.empty_index(spark), cut(first))
    assert texts(lines.drop_repeated_lines(first, index)) == {1: SHARED, 2: SHARED + "\n" + OTHER}
    both = lines.insert_documents(lines.insert_documents(index, cut(second)), cut(second))  # the second time adds nothing
    assert texts(lines.drop_repeated_lines(first, both)) == {1: "", 2: ""}
    back = lines.delete_documents(both, second.select("doc_id"))
    assert texts(lines.drop_repeated_lines(first, back)) == {1: SHARED, 2: SHARED + "\n" + OTHER}
    assert sorted(back.references.collect()) == sorted(index.references.collect())


def test_cuckoo_filter_misses_nothing():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 60_000)
    cuckoo = lines.CuckooFilter()
    cuckoo.add(keys)
    again = lines.CuckooFilter(cuckoo.to_bytes())
    assert not again.full and again.find(keys).all()
    again.remove(keys[:30_000])
    assert again.find(keys[30_000:]).all() and again.find(keys[:30_000]).mean() < 0.01
    again.add(np.random.default_rng(2).integers(-2**63, 2**63 - 1, 150_000))
    assert again.full and lines.CuckooFilter(again.to_bytes()).find(keys).all()


def test_odd_rows(odd_docs, no_docs):
    rows = lines.deduplicated(odd_docs).collect()
    assert len(rows) == 9
    assert {(r.n_lines, r.n_dropped) for r in rows if not r.doc.text} == {(1, 0)}
    assert lines.deduplicated(no_docs).count() == 0


def test_filters_grow_with_their_keys(spark, monkeypatch):
    """A full filter is built anew with more shards, and still forgets keys."""
    monkeypatch.setattr(lines, "SHARD_KEYS", 10 ** 9)  # lets the only filter fill up
    many = "\n".join(f"a line that stands three times {i}" for i in range(135_000))
    docs, last = table(spark, [(1, many), (2, many)]), table(spark, [(3, many)])
    cut = lambda some: lines.document_lines(some, lines.LEAST_CHARS)
    index = lines.insert_documents(replace(lines.empty_index(spark), shards=1), cut(docs.union(last)))
    assert (index.shards, index.repeated) == (2, 135_000) and index.filters.where("octet_length(filter) = 0").isEmpty()
    assert texts(lines.drop_repeated_lines(docs, index)) == {1: "", 2: ""}
    back = lines.delete_documents(index, last.select("doc_id"))
    assert back.repeated == 0 and texts(lines.drop_repeated_lines(docs, back)) == {1: many, 2: many}
    monkeypatch.setattr(lines, "SHARD_KEYS", 40_000)
    assert lines.insert_documents(back, cut(last)).shards == 4


def test_equals_brute_force(spark):
    """Made-up documents of few different lines, some of them in many documents."""
    rng = np.random.default_rng(5)
    pool = [f"Line number {i} of the pool, long enough" if i % 4 else f"short {i}" for i in range(60)]
    rows = [(int(i), "\n".join(" " * rng.integers(3) + (line.upper() if rng.random() < 0.2 else line) for line in rng.choice(pool, rng.integers(0, 9), p=np.arange(60) / 1770)))
            for i in range(120)]
    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(i)
    stays = lambda i, key: len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])
    expected = {i: "\n".join(line for line in text.split("\n") if stays(i, line.strip().lower())) for i, text in rows}
    assert texts(lines.deduplicated(table(spark, rows))) == expected
