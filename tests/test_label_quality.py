import numpy as np

from genrelab.operators import bayes, feedback as fb
from genrelab.operators.ablation import correct_without_each
from genrelab.sources.tables import FEEDBACK_SCHEMA


def test_leaving_a_feature_out_equals_a_model_fitted_without_it(spark):
    rng, features = np.random.default_rng(5), ["a", "b", "c"]
    # Made-up features: a tells the classes apart, b repeats it with noise, c says nothing and is sometimes missing.
    rows = []
    for i in range(300):
        a = float(rng.normal(i % 3, 0.8))
        rows.append((f"class {i % 3}", a, a + float(rng.normal(0, 0.3)), None if i % 50 == 0 else float(rng.normal())))
    z = spark.createDataFrame(rows, "main_genre string, a double, b double, c double")
    fit = lambda names: bayes.GaussianModel.from_table(bayes.gnb_fit(z, names), names)
    found = {r.feature: (r.n, r.correct) for r in correct_without_each(z, fit(features)).collect()}
    for left_out in [*features, None]:
        model = fit([f for f in features if f != left_out])
        expected = bayes.predict(z, model).where("prediction = main_genre").count()
        assert found[left_out] == (300, expected)
    assert correct_without_each(z.where("false"), fit(features)).count() == 0


def test_corrections_of_another_film_with_the_same_title(spark):
    films = spark.createDataFrame([(1, "X", "Horror"), (2, "X", "Comedy"), (3, "X", "Comedy"), (4, "Y", "Drama")],
                                  "row_id long, movie_title string, main_genre string")
    # Made-up verdicts; only the first two reject a film that is not the first of its title.
    said = [("X ", "Comedy", "False", "Drama"), ("X", "Comedy", "false", "Horror"), ("X", "Horror", "False", "Drama"), ("X", "Drama", "False", "Comedy"),
            ("X", None, "False", "Drama"), ("X", "Comedy", "True", "Drama"), ("X", "Comedy", "False", "Western"), ("Y", "Comedy", "False", "Drama")]
    verdicts = spark.createDataFrame([(None, t, None, None, real, ok, named) for t, real, ok, named in said], FEEDBACK_SCHEMA)
    assert [tuple(r) for r in fb.misdirected_corrections(films, verdicts).collect()] == [("X", "Comedy", 1, "Horror", 2, 2, 2)]
