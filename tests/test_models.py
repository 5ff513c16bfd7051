import math

import numpy as np
from pyspark.sql import functions as F

from genrelab.operators import bayes, power
from genrelab.operators.search import grid_search


def test_psi_hand_worked(spark):
    df = spark.createDataFrame([(3.0, 0.5), (3.0, 0.0), (-1.0, 2.0), (-1.0, 0.0)], "x double, l double")
    got = [r[0] for r in df.select(power.psi(F.col("x"), F.col("l"))).collect()]
    for g, e in zip(got, [2.0, 1.386294, -0.693147, -1.5]):
        assert math.isclose(g, e, abs_tol=1e-6)


def test_power_fit_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.lognormal(2, 1, 300), -rng.exponential(1, 40)])
    df = spark.createDataFrame([(float(v), 5.0) for v in x], "a double, b double")
    fit = {r["feature"]: r for r in power.power_fit(df, ["a", "b"]).collect()}
    assert fit["b"]["lambda"] == 1.0 and fit["b"]["std"] == 1.0

    def psi(v, lam):
        out = np.empty_like(v)
        pos = v >= 0
        out[pos] = np.log1p(v[pos]) if abs(lam) < 1e-12 else np.expm1(lam * np.log1p(v[pos])) / lam
        two = 2 - lam
        out[~pos] = -np.log1p(-v[~pos]) if abs(two) < 1e-12 else -np.expm1(two * np.log1p(-v[~pos])) / two
        return out

    def ll(lam):
        var = psi(x, lam).var()
        if not np.isfinite(var) or var <= 0:
            return -np.inf
        return -len(x) / 2 * np.log(var) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))
    grid = np.linspace(-5, 5, 10001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert abs(fit["a"]["lambda"] - best) <= 0.001 or abs(ll(fit["a"]["lambda"]) - ll(best)) <= 1e-6 * abs(ll(best))


def test_gnb_hand_worked(spark):
    z = spark.createDataFrame([(1, 0, "A", 0.0), (2, 0, "A", 2.0), (3, 0, "B", 4.0), (4, 0, "B", 6.0)],
                              "row_id long, copy_no int, main_genre string, f double")
    params = bayes.gnb_fit(z, ["f"], var_smoothing=0.2)
    got = {r["class"]: r for r in params.collect()}
    assert math.isclose(got["A"]["mean"], 1) and math.isclose(got["B"]["mean"], 5)
    assert math.isclose(got["A"]["var"], 2) and math.isclose(got["A"]["prior"], 0.5)
    model = bayes.GaussianModel.from_table(params, ["f"])
    q = spark.createDataFrame([(9, 0, "A", 2.0), (10, 0, "A", 3.0)], "row_id long, copy_no int, main_genre string, f double")
    pred = {r["row_id"]: r for r in bayes.predict(q, model).collect()}
    assert pred[9]["prediction"] == "A" and math.isclose(pred[9]["confidence"], 0.880797, abs_tol=1e-6)
    assert pred[10]["prediction"] == "A"  # exact tie: the earlier class wins
    attr = bayes.attribution(bayes.predict(q, model), model).where("row_id = 9").first()
    assert math.isclose(attr["d__f"], 2.0, abs_tol=1e-6)


def test_gnb_matches_mllib_at_default_smoothing(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import VectorAssembler
    rng = np.random.default_rng(3)
    rows = [(i, 0, "A" if i % 3 else "B", float(rng.normal(i % 3, 1)), float(rng.normal(0, 1 + i % 2))) for i in range(300)]
    z = spark.createDataFrame(rows, "row_id long, copy_no int, main_genre string, f double, g double")
    model = bayes.GaussianModel.from_table(bayes.gnb_fit(z, ["f", "g"]), ["f", "g"])
    ours = {r["row_id"]: r["prediction"] for r in bayes.predict(z, model).collect()}
    data = VectorAssembler(inputCols=["f", "g"], outputCol="features").transform(
        z.withColumn("label", (F.col("main_genre") == "B").cast("double")))
    nb = NaiveBayes(modelType="gaussian").fit(data)
    theirs = {r["row_id"]: ("B" if r["prediction"] == 1.0 else "A") for r in nb.transform(data).collect()}
    assert ours == theirs


def test_grid_search_shapes(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, "A" if i % 2 else "B", i % 5, float(rng.normal(i % 2, 1))) for i in range(200)]
    z = spark.createDataFrame(rows, "row_id long, copy_no int, main_genre string, fold int, f double")
    res = grid_search(z, ["f"], classes=["A", "B"]).collect()
    assert len(res) == 200
    assert all(0 <= r["mean_accuracy"] <= 1 for r in res)
    best = min(res, key=lambda r: r["rank"])
    assert best["mean_accuracy"] == max(r["mean_accuracy"] for r in res)
    assert sorted(r["rank"] for r in res) == list(range(1, 201))
