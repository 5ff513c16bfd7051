"""Both trained models: their report, new films, corrections; and the values behind explanations."""

import math

import numpy as np
from pyspark.sql import functions as F

from genrelab import preset
from genrelab.operators import bayes, evaluate
from genrelab.operators import text as tx
from genrelab.plans import inputs, numeric, text, trained
from genrelab.session import scoped_dir
from genrelab.sources import store


def test_both_models_report_on_the_same_films(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    report = trained.evaluate_trained_models(spark, base).collect()
    assert {(r["model"], r["class"]) for r in report} == {(m, c) for m in trained.MODELS for c in preset.CLASSES}
    held_out = store.read_predictions(spark, scoped_dir(spark, "held_out", base))
    keys = {m: {tuple(r) for r in held_out.where(F.col("model") == m).select("row_id", "copy_no", "truth").collect()}
            for m in trained.MODELS}
    assert keys["numeric"] == keys["text"] and len(keys["text"]) == sum(r["support"] for r in report) / 2
    for model in trained.MODELS:
        rows = [r for r in report if r["model"] == model]
        assert math.isclose(rows[0]["accuracy"], sum(r["recall"] * r["support"] for r in rows) / len(keys[model]))


def test_best_model_and_ties(spark):
    report = spark.createDataFrame([("numeric", "A", 0.5), ("text", "A", 0.5), ("numeric", "B", 0.1), ("text", "B", 0.2)],
                                   "model string, class string, f1 double")
    best = evaluate.with_best(report, "numeric").select("class", "best").distinct().collect()
    assert {tuple(r) for r in best} == {("A", "numeric"), ("B", "text")}


def test_new_films_are_scored_by_what_they_have(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    films = spark.read.parquet(f"{base}/new_films.parquet")
    found = {r["row_id"]: r for r in trained.score_new_films(spark, base).collect()}
    assert len(found) == films.count()
    for film in films.collect():
        row = found[film["row_id"]]
        assert (row["text_genre"] is None) == (film["movie_title"] is None or film["plot_keywords"] is None)
        paid = all(film[c] is not None and film[c] > 0 for c in ("budget", "gross"))
        assert paid or row["numeric_genre"] is None
        both = row["text_genre"] is not None and row["numeric_genre"] is not None
        assert row["agree"] == (row["text_genre"] == row["numeric_genre"] if both else None)


def test_new_films_meet_models_of_all_films(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    films = inputs.prepared(spark, base)
    shares = {r["main_genre"]: r["count"] / films.count() for r in films.groupBy("main_genre").count().collect()}
    saved = spark.read.parquet(f"{numeric.refitted(spark, base)}/gnb").select("class", "prior").distinct().collect()
    assert len(saved) == len(shares) and all(math.isclose(r["prior"], shares[r["class"]]) for r in saved)
    assert text.refitted(spark, base) != text.trained(spark, base, cap=None)


def test_corrections_change_the_text_model(spark, data_dir):
    rows = text.retrain_text_with_feedback(spark, f"{data_dir}/sf0.001").collect()
    assert any(r["copy_no"] > 0 for r in rows)
    by_film = {}
    for r in rows:
        assert by_film.setdefault(r["row_id"], (r["prediction"], r["confidence"])) == (r["prediction"], r["confidence"])


def test_encoding_by_hand(spark):
    films = spark.createDataFrame([(1, "Red fox"), (2, "red UNSEEN"), (3, None), (4, "fox " * 70)], "id int, text string")
    vocab = {**dict(tx.SPECIALS), "red": 4, "fox": 5}
    found = {r["id"]: r for r in tx.encode(tx.with_words(films), vocab).collect()}
    assert found[1]["input_ids"] == [2, 4, 5, 3] + [0] * 60 and found[1]["attention_mask"] == [1] * 4 + [0] * 60
    assert found[2]["input_ids"][:4] == [2, 4, 1, 3]
    assert found[3]["input_ids"][:3] == [2, 3, 0]
    assert found[4]["input_ids"] == [2] + [5] * 62 + [3]


def test_word_scores_by_hand(spark):
    films = tx.with_words(spark.createDataFrame(
        [("ghost night", 0), ("ghost house", 0), ("love night", 1), ("love song", 1)], "text string, label int"))
    model = tx.fit(films)
    weights, intercepts = tx.linear_weights(model)
    asked = tx.with_words(spark.createDataFrame([("Ghost unheard ghost",)], "text string"))
    row = asked.select("*", tx.model_columns().alias("columns"), tx.word_scores(model).alias("scores")).first()
    ghost = weights[row["columns"][0]]
    assert np.allclose(row["scores"], [ghost[0] - ghost[1], 0.0, ghost[0] - ghost[1]]) and ghost[0] > ghost[1]
    probs = tx.with_probabilities(model, asked).first()["probs"]
    logits = 2 * ghost + intercepts
    assert np.allclose(probs, np.exp(logits) / np.exp(logits).sum())


def test_a_weighted_row_trains_like_its_copies(spark):
    rows = [("ghost night", 0, 3), ("ghost house", 0, 1), ("love night", 1, 2), ("love song", 1, 1), ("ghost night", 1, 1)]
    films = tx.with_words(spark.createDataFrame(rows, "text string, label int, n int"))
    copies = films.withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    for found, expected in zip(tx.linear_weights(tx.fit(films, weight="n")), tx.linear_weights(tx.fit(copies))):
        assert np.allclose(found, expected, atol=1e-4)


def test_key_features_hold_raw_and_model_values(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    z, model = numeric.fitted_films(spark, base)
    films = {r["row_id"]: r for r in bayes.predict(z, model).collect()}
    rows = numeric.key_feature_detail(spark, base).collect()
    assert len(rows) == 3 * len(films)
    for r in rows:
        film, feature = films[r["row_id"]], preset.FEATURES.index(r["feature"])
        assert r["raw"] == film["raw"][r["feature"]] and math.isclose(r["z"], film[r["feature"]], abs_tol=1e-9)
        assert math.isclose(r["class_mean"], model.mean[film["pred_idx"], feature], abs_tol=1e-9)
        assert r["above"] == (r["z"] > r["class_mean"])


def test_missing_feature_is_left_out(spark):
    model = bayes.GaussianModel(["A", "B"], ["f", "g"], [0.5, 0.5], [[0.0, 0.0], [2.0, 9.0]], [[1.0, 1.0], [1.0, 1.0]])
    row = spark.createDataFrame([(0.0, None)], "f double, g double").select(model.probabilities().alias("p")).first()
    assert math.isclose(row["p"][0], 1 / (1 + math.exp(-2)))


def test_each_score_is_worked_out_once_per_row(spark):
    model = bayes.GaussianModel(["A", "B"], ["f"], [0.5, 0.5], [[0.0], [2.0]], [[1.0], [1.0]])
    assert str(model.probabilities()).count("(f, ") == str(model.log_scores()).count("(f, ") > 0


def test_correlations_ignore_rows_with_a_gap(spark):
    from genrelab.operators import profile
    rows = [(1e9 + 1, 2.0), (1e9 + 2, None), (1e9 + 3, 5.0), (1e9 + 7, 6.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    found = {(r["a"], r["b"]): r["r"] for r in profile.corr_matrix(df, ["a", "b"]).collect()}
    assert math.isclose(found["a", "b"], np.corrcoef([1, 3, 7], [2, 5, 6])[0, 1], rel_tol=1e-9)
