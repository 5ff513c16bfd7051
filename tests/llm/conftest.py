import pytest

#: Made-up texts with what real tables also hold: NULL, empty, repeated rows, a NULL key, and columns named like results.
ODD = [
    (1, None, "a"), (2, "", None), (3, "one two three four five six seven eight nine ten eleven", "a"),
    (3, "one two three four five six seven eight nine ten eleven", "a"), (None, "one two", "b"), (None, None, None),
    (4, "\n\n \t\n", "b"), (5, "ünï çödé 漢字 " * 40, "b"), (6, "word " * 30_000, "a")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(*r, 1.0, 2, "x") for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, size int, doc string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
