"""Training jobs against brute force and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from genrelab import preset
from genrelab.operators.bayes import smoothing_grid
from genrelab.operators.search import grid_search
from genrelab.plans import numeric, text


def test_grid_search_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    n = 240
    cls = np.array(["A", "B", "C"])[rng.integers(0, 3, n)]
    x = rng.normal(0, 1, (n, 2)) + np.where(cls[:, None] == "A", 1.0, 0.0) * np.array([1.0, 0.0])
    fold = rng.integers(0, 5, n)
    rows = [(i, 0, str(cls[i]), int(fold[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)]
    z = spark.createDataFrame(rows, "row_id long, copy_no int, main_genre string, fold int, f double, g double")
    got = {r["i"]: r["mean_accuracy"] for r in grid_search(z, ["f", "g"], classes=["A", "B", "C"], size=20).collect()}

    classes = ["A", "B", "C"]
    grid = smoothing_grid(20)
    for i, vs in enumerate(grid):
        accs = []
        for f in range(5):
            tr, te = fold != f, fold == f
            eps = vs * x[tr].var(axis=0).max()
            scores = []
            for c in classes:
                m = tr & (cls == c)
                mu, var = x[m].mean(axis=0), x[m].var(axis=0) + eps
                lp = np.log(m.sum() / tr.sum())
                scores.append(lp - 0.5 * (np.log(2 * np.pi * var).sum() + ((x[te] - mu) ** 2 / var).sum(axis=1)))
            pred = np.array(classes)[np.argmax(np.vstack(scores), axis=0)]
            accs.append(float((pred == cls[te]).mean()))
        assert abs(got[i] - np.mean(accs)) < 1e-12, i


def test_numeric_model_beats_chance(spark, data_dir):
    out = numeric.train_numeric_model(spark, f"{data_dir}/sf0.01").collect()
    assert len(out) == 80
    assert out[0]["test_accuracy"] >= 0.45
    priors = {r["class"]: r["prior"] for r in out}
    assert abs(sum(priors.values()) - 1) < 1e-9 and all(r["var"] > 0 for r in out)
    i = round((2 - np.log10(out[0]["var_smoothing"])) * 199 / 14)
    assert abs(out[0]["var_smoothing"] - 10 ** (2 - 14 * i / 199)) < 1e-12 * out[0]["var_smoothing"]


def test_text_model_held_out_accuracy(spark, data_dir):
    pred = text.train_text_model(spark, f"{data_dir}/sf0.01")
    r = pred.agg(F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("acc"),
                 F.min("confidence").alias("lo"), F.count(F.lit(1)).alias("n")).first()
    assert r["acc"] >= 0.6 and r["lo"] >= 0.25 and r["n"] > 0


def test_batch_inference_agrees_with_the_model(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    batch = text.batch_inference(spark, base)
    probs = text.text_predict_proba(spark, base)
    best = probs.groupBy("row_id", "copy_no").agg(F.max_by("class", "prob").alias("cls"))
    joined = (batch.join(best, ["row_id", "copy_no"])
              .withColumn("cls_idx", F.array_position(F.array(*[F.lit(c) for c in preset.CLASSES]), F.col("cls")) - 1))
    rows = joined.collect()
    assert len(rows) == batch.count()
    agree = sum(r["prediction"] == r["cls_idx"] for r in rows) / len(rows)
    assert agree >= 0.99
