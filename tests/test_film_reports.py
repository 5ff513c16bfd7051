"""Reports over the films, by hand on small made-up catalogues."""

import math

import pytest

from genrelab import preset
from genrelab.operators import evaluate, profile
from genrelab.plans import films, inputs
from genrelab.sources.tables import FILM_SCHEMA


def film(row_id, **values):
    whole = {"row_id": row_id, "movie_title": "T", "genres": "Drama", "plot_keywords": "a|b", "content_rating": "R"}
    whole |= {f.name: 10.0 for f in FILM_SCHEMA.fields if f.name not in whole}
    return tuple((whole | values)[f.name] for f in FILM_SCHEMA.fields)


@pytest.fixture()
def catalogue(spark, scratch):
    rows = [film(1), film(2, budget=None), film(3, gross=-1.0, duration=None), film(4, genres="Western"),
            film(5, genres=None), film(6, movie_title="", budget=float("nan")), film(7, budget=0.0)]
    spark.createDataFrame(rows, FILM_SCHEMA).write.parquet(f"{scratch}/films.parquet")
    return scratch


def test_each_loss_is_counted(spark, catalogue):
    found = {r["reason"]: (r["n_films"], r["n_only"], r["share"]) for r in films.preparation_losses(spark, catalogue).collect()}
    assert len(found) == 18
    assert {reason: row[:2] for reason, row in found.items() if row[0]} == {
        "missing budget": (2, 2), "missing duration": (1, 0), "gross not positive": (1, 0), "no target genre": (1, 1),
        "missing genres": (1, 1), "budget not positive": (1, 1)}
    assert found["missing budget"][2] == 2 / 7


def test_jobs_read_films_delivered_as_csv(spark, catalogue, scratch):
    table = films.films_scan(spark, catalogue)
    table.write.option("header", True).option("escape", '"').csv(f"{scratch}/delivered/films.csv")
    assert inputs.prepared(spark, f"{scratch}/delivered").collect() == inputs.prepared(spark, catalogue).collect()


def test_drift_by_hand(spark):
    before = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("A", None), ("A", 4.0)], "main_genre string, f double")
    later = spark.createDataFrame([("A", 3.0), ("B", 5.0)], "main_genre string, f double")
    rows = profile.drift(*(profile.class_statistics(side, ["f"]) for side in (before, later)), ["f"], ["A", "B"]).collect()
    found = {(r["class"], r["statistic"]): tuple(r)[3:] for r in rows}
    assert len(found) == 12
    assert found["A", "q50"] == (3, 1, 2.0, 3.0, 1.0) and found["B", "q50"] == (0, 1, None, 5.0, None)
    assert math.isclose(found["A", "mean"][2], 7 / 3) and math.isclose(found["A", "q75"][2], 3.0)


def test_class_statistics_by_hand(spark):
    df = spark.createDataFrame([("Drama", 1.0), ("Drama", 3.0), ("Comedy", 5.0)], "main_genre string, f double")
    counts = [tuple(r) for r in profile.class_counts(df).orderBy("rank").collect()]
    assert counts == [("Drama", 2, 1), ("Comedy", 1, 2)]
    means = profile.class_means(df, ["f"])
    assert {tuple(r) for r in means.collect()} == {("f", "Drama", 2.0), ("f", "Comedy", 5.0)}
    assert tuple(profile.class_profile_wide(means, ["f"]).first()) == ("f", 1, None, 5.0, 2.0, None)
    assert {tuple(r) for r in profile.class_stddevs(df, ["f"]).collect()} == {("f", "Drama", math.sqrt(2)), ("f", "Comedy", None)}
    assert {tuple(r) for r in profile.class_mean_std(df, "f").collect()} == {("Drama", 2.0, math.sqrt(2)), ("Comedy", 5.0, None)}


def test_a_class_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([("Drama", 1.0), ("Comedy", None)], "main_genre string, f double")
    found = {r["class"]: (r["n"], r["q50"]) for r in profile.class_quantiles_approx(df, ["f"]).collect()}
    assert found == {"Drama": (1, 1.0), "Comedy": (0, None)}


def test_better_model_per_class(spark):
    report = spark.createDataFrame([("gnb", "Drama", 0.5), ("bert", "Drama", 0.6), ("gnb", "Comedy", 0.3), ("bert", "Comedy", 0.3)],
                                   "model string, class string, f1 double")
    best = {r["class"]: r["best"] for r in evaluate.compare_models(report).collect()}
    assert best == {"Drama": "bert", "Comedy": "gnb", "Horror": "gnb", "Action/Adventure": "gnb"} and len(best) == len(preset.CLASSES)
