import random

from pyspark.sql import functions as F

from genrelab.llm import toxicity


def labelled(spark, n=900):
    """Made-up texts; those with insults, some of them in an invented language, are labelled toxic."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        toxic = i % 4 == 0
        for at in rng.sample(range(60), 4) if toxic else ():
            words[at] = rng.choice(["idiot", "stupid"]) if i % 8 else "zorgl" + rng.choice("abcdef")
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    docs = labelled(spark)
    scored = toxicity.score_documents(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    labels = {r.doc_id: r.toxic for r in docs.collect()}
    held = scored.where(toxicity.held_out(F.col("doc.doc_id"))).select("doc.doc_id", "score").collect()
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in held)
    assert sum((r.score >= 0.7) == bool(labels[r.doc_id]) for r in held) / len(held) > 0.95


def test_odd_rows(spark, odd_docs, no_docs):
    docs = labelled(spark)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.score(odd_docs).where("score between 0 and 1").count() == 9
    assert model.score(no_docs).count() == 0
    none = docs.where("false").select("doc_id", "toxic")
    assert {r.score for r in toxicity.fit_toxicity(odd_docs, none).score(odd_docs).collect()} == {0.0}
