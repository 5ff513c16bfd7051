import math

from pyspark.sql import functions as F

from genrelab.functions import labels, text
from genrelab.operators import prepare

NBSP = " "


def test_labels_follow_the_film_own_order(spark):
    rows = [("Crime|Drama|Comedy",), ("Comedy|Action",), ("Adventure|Comedy",), ("Action/Adventure",),
            ("Documentary",), ("action",), ("Crime| Drama",), (None,), ("Drama|",)]
    df = spark.createDataFrame(rows, "genres string")
    got = [r[0] for r in df.select(labels.main_genre(F.col("genres"))).collect()]
    assert got == ["Drama", "Comedy", "Action/Adventure", "Action/Adventure", None, None, None, None, "Drama"]


def test_encode_label_is_sorted_and_strict(spark):
    df = spark.createDataFrame([("Action/Adventure",), ("Comedy",), ("Drama",), ("Horror",)], "g string")
    assert [r[0] for r in df.select(labels.encode_label(F.col("g"))).collect()] == [0, 1, 2, 3]
    bad = spark.createDataFrame([("Romance",)], "g string")
    try:
        bad.select(labels.encode_label(F.col("g"))).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_features_hand_worked(spark):
    row = dict(row_id=1, movie_title="x", genres="Drama", plot_keywords="k", content_rating="R",
               budget=999000.0, gross=1998001.0, title_year=2006.0, duration=99.0, num_voted_users=4999.0,
               num_critic_for_reviews=49.0, num_user_for_reviews=250.0, imdb_score=7.0,
               cast_total_facebook_likes=999.0, director_facebook_likes=0.0, movie_facebook_likes=99.0)
    df = spark.createDataFrame([row])
    out = prepare.engineer_only(df).first().asDict()
    expect = dict(severity_index=8, roi=1, log_budget=13.814511, log_gross=14.507658, cost_per_minute=9990,
                  movie_age=20, votes_per_dollar=4.999, public_vs_critic=99.98, user_review_ratio=0.05,
                  critic_density=0.49, score_x_votes=59.620352, star_power=6.907755, director_notoriety=0,
                  duration_sq=9801, marketing_intensity=4.605170)
    for k, v in expect.items():
        assert math.isclose(out[k], v, rel_tol=1e-6, abs_tol=1e-6), k


def test_roi_clip_rating_default_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 9.0, 1009.0, "Unrated", 10.0), (2, None, 5.0, None, -1.0), (3, -2.0, 1.0, "PG", 0.0)],
        "row_id long, budget double, gross double, content_rating string, duration double")
    for c in ["title_year", "num_voted_users", "num_critic_for_reviews", "num_user_for_reviews", "imdb_score",
              "cast_total_facebook_likes", "director_facebook_likes", "movie_facebook_likes"]:
        df = df.withColumn(c, F.lit(1.0))
    out = {r["row_id"]: r for r in prepare.engineer_only(df).collect()}
    assert out[1]["roi"] == 50.0 and out[1]["severity_index"] == 2.0
    assert out[2]["roi"] is None and out[2]["log_budget"] is None and out[2]["severity_index"] == 2.0
    assert out[2]["cost_per_minute"] is None  # zero denominator gives NULL, not an error
    assert out[3]["log_budget"] is None  # ln of a non-positive number


def test_text_and_title(spark):
    df = spark.createDataFrame([(f"Big{NBSP}Day{NBSP}", "car chase|heist"), (f"  {NBSP}A b ", "x")], "t string, k string")
    rows = df.select(text.build_text(F.col("t"), F.col("k")).alias("text"),
                     text.normalize_title(F.col("t")).alias("title")).collect()
    assert rows[0]["text"] == f"Big{NBSP}Day car chase heist"
    assert rows[0]["title"] == "Big Day"
    assert rows[1]["title"] == "A b"
    twice = df.select(text.normalize_title(text.normalize_title(F.col("t")))).collect()
    assert [r[0] for r in twice] == [r["title"] for r in rows]


def test_words_are_lower_case_letter_digit_runs(spark):
    df = spark.createDataFrame([("Café-Noir 2 l'été!",)], "t string")
    assert df.select(text.words(F.col("t"))).first()[0] == ["café", "noir", "2", "l", "été"]
