from genrelab.llm import quality_rules as quality

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def judged(spark, rows, **limits):
    return {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), **limits).collect()}


def test_counts_by_hand(spark):
    text = " ".join(WORDS[:6]) + "\n#1 & 2\n#1 & 2\n \n" + " ".join(WORDS[:6])
    row = judged(spark, [(1, text, "a")])[1]
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (18, 4, 2, 12)
    assert row.word_chars == len("".join(text.split())) and row.base_failed and not row.kept


def test_lines_of_many_documents_deplete_all_but_the_first(spark):
    boiler = " ".join(WORDS)
    rows = [(i, boiler if i < 6 else f"{boiler}\nown {i} " + " ".join(f"{w}{i}{k}" for k in range(3) for w in WORDS), "a") for i in range(10)]
    rows += [(20, boiler, "b"), (21, boiler, None)]
    found = judged(spark, rows, most_docs=3)
    assert {i for i, r in found.items() if not r.kept} == {1, 2, 3, 4, 5}
    assert all(r.kept for r in judged(spark, rows, most_docs=10).values())


def test_copies_are_removed_however_large_their_host(spark):
    copies = [(i, " ".join(WORDS), "a") for i in range(21)]
    for others in (0, 6000):
        found = judged(spark, copies + [(100 + i, f"own text {i}", "a") for i in range(others)])
        assert [i for i in range(21) if found[i].kept] == [0]


def test_odd_rows(odd_docs, no_docs):
    rows = quality.judge_quality(odd_docs).collect()
    assert len(rows) == 9 and sum(r.kept for r in rows) == 2
    assert quality.judge_quality(no_docs).count() == 0
