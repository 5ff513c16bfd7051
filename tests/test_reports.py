import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from genrelab.operators import attention, evaluate, feedback, profile, quantiles
from genrelab.operators.quantiles import exact_quantiles
from genrelab.sources import feedback_log


def test_metrics_hand_worked(spark):
    truth = list("AAABBC")
    pred = list("AABBAA")
    probs = {"A": [0.9, 0.05, 0.05], "B": [0.1, 0.8, 0.1]}
    rows = [("m", i, 0, t, probs[p]) for i, (t, p) in enumerate(zip(truth, pred))]
    rows.append(("m", 0, 0, "A", probs["A"]))  # an exact copy counts once
    df = spark.createDataFrame(rows, "model string, row_id long, copy_no int, truth string, probs array<double>")
    sc = evaluate.scored(df, classes=("A", "B", "C"))
    assert evaluate.accuracy(sc).first()["accuracy"] == 0.5
    rep = {r["class"]: r for r in evaluate.class_report(sc, ("A", "B", "C")).collect()}
    assert math.isclose(rep["A"]["precision"], 0.5) and math.isclose(rep["A"]["recall"], 2 / 3)
    assert math.isclose(rep["A"]["f1"], 0.571429, abs_tol=1e-6) and rep["A"]["support"] == 3
    assert rep["C"]["precision"] == 0 and rep["C"]["f1"] == 0
    macro = evaluate.macro_summary(evaluate.class_report(sc, ("A", "B", "C")), evaluate.accuracy(sc)).first()
    assert math.isclose(macro["f1"], 0.357143, abs_tol=1e-6)
    cm = evaluate.confusion_matrix(sc, ("A", "B", "C"))
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 6


def test_subwords_and_tokens(spark):
    sc = spark.createDataFrame([(1, 0, 0.4), (1, 1, 0.1), (1, 2, 0.3), (1, 3, 0.15), (1, 4, 0.05), (1, 5, 0.0),
                                (2, 0, 0.5), (2, 1, 0.5)], "row_id long, pos int, score double")
    tk = spark.createDataFrame([(1, 0, "[CLS]"), (1, 1, "haunt"), (1, 2, "##ed"), (1, 3, "house"), (1, 4, "[SEP]"),
                                (1, 5, "[PAD]"), (2, 0, "[CLS]"), (2, 1, "[SEP]")], "row_id long, pos int, token string")
    scored = sc.join(tk, ["row_id", "pos"])
    words = attention.normalize_word_scores(attention.merge_subwords(scored)).orderBy("word_pos").collect()
    assert [(w["word"], round(w["score"], 6), round(w["weight"], 6)) for w in words] == [("haunted", 0.2, 1.0), ("house", 0.15, 0.75)]
    top = attention.top_tokens(scored).orderBy("rank").collect()
    assert [t["token"] for t in top] == ["house", "haunt"]


def test_corrections_example(spark):
    prepared = spark.createDataFrame([(1, 0, "X", "Drama", 2), (2, 0, "X", "Drama", 2)],
                                     "row_id long, copy_no int, movie_title string, main_genre string, label int")
    # Made-up verdicts for the test.
    log = spark.createDataFrame(
        [("X", "False", "Comedy"), ("X", "False", "Comedy"), ("X", "True", "Drama"), ("X", "False", None),
         ("Y", "False", "Horror")], "movie_title string, correct string, correct_genre string")
    wrong = feedback.wrong_feedback(log)
    counted, _ = feedback.counted_corrections(wrong)
    out = feedback.upweight_union(prepared, counted).collect()
    assert len(out) == 12
    copies = [r for r in out if r["copy_no"] > 0]
    assert {r["row_id"] for r in copies} == {1} and {r["main_genre"] for r in copies} == {"Comedy"}
    assert sorted(r["copy_no"] for r in copies) == list(range(1, 11))
    assert feedback.match_corrections(prepared, feedback.counted_corrections(wrong)[0]).count() == 2


def test_log_append_is_idempotent(spark, scratch):
    from genrelab.sources.tables import FEEDBACK_SCHEMA
    log = f"{scratch}/log"
    assert feedback_log.read_feedback(spark, log).count() == 0
    # Made-up verdicts for the test.
    batch = spark.createDataFrame([(None, "X", "Drama", "Drama", "Drama", "False", " "),
                                   (None, "X", "Drama", "Drama", "Comedy", "False", "Horror")], FEEDBACK_SCHEMA)
    a = feedback_log.append_batch(spark, batch, log, "monday").collect()
    feedback_log.append_batch(spark, batch, log, "monday")
    stored = feedback_log.read_feedback(spark, log).collect()
    assert len(stored) == 2 and len(a) == 2
    assert sorted(r["correct_genre"] for r in stored) == ["Drama", "Horror"]
    assert all(r["logged_at"] is not None for r in stored)


PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]


def skewed_groups():
    rng = np.random.default_rng(11)
    return {"A": rng.lognormal(0, 2, 60_000), "B": np.repeat([1.0, 2.0], 7000), "C": np.array([5.0]), "D": np.full(9000, -3.0),
            "E": np.append(np.full(20_000, 7.0), rng.normal(size=20_000)), "F": np.arange(5.0), "G": np.array([-1e300, 0.0, 1.0])}


def assert_quantiles(spark, groups):
    df = spark.createDataFrame(pd.DataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], columns=["g", "x"]))
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", PROBS).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for i, p in enumerate(PROBS):
            assert math.isclose(got[g][f"q{i}"], float(np.quantile(vs, p)), rel_tol=1e-12), (g, p)


def test_exact_quantiles_match_numpy(spark):
    assert_quantiles(spark, skewed_groups())


def test_misleading_sketches_change_nothing(spark, monkeypatch):
    """A sketch of 8 values is often further off than the bracket, so wider brackets are needed."""
    tried = []
    monkeypatch.setattr(quantiles, "SKETCH_SIZE", 8)
    monkeypatch.setattr(quantiles, "_condensed", lambda *args, plain=quantiles._condensed: tried.append(args[3]) or plain(*args))
    assert_quantiles(spark, {"A": skewed_groups()["A"]})
    assert len(tried) > 1


def test_quantiles_shuffle_a_small_share(spark):
    values = spark.range(200_000).select(F.lit("a").alias("g"), F.rand(3).alias("_x"))
    cells = quantiles._condensed(values, quantiles._brackets(values, ["g"], [0.25, 0.5, 0.75]), ["g"], 0, 3)
    assert cells.count() < 0.04 * 200_000 and cells.agg(F.sum("_rows")).first()[0] == 200_000


def test_corr_matrix_symmetric_and_constant_null(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(a * 2 + rng.normal()), 3.0) for a in rng.normal(size=200)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cm = {(r["a"], r["b"]): r["r"] for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cm) == 9 and cm[("a", "b")] == cm[("b", "a")] and cm[("a", "c")] is None and cm[("a", "a")] == 1.0
    x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert math.isclose(cm[("a", "b")], float(np.corrcoef(*x)[0, 1]), rel_tol=1e-9)


def test_hot_title_expands_in_chunks(spark, monkeypatch):
    import genrelab.operators.expand as ex
    monkeypatch.setattr(ex, "CHUNK", 7)  # small chunks so one hot title spans many of them
    prepared = spark.createDataFrame([(1, 0, "Hot", "Drama", 2), (2, 0, "Cold", "Comedy", 1)],
                                     "row_id long, copy_no int, movie_title string, main_genre string, label int")
    # Made-up verdicts for the test: one title draws almost all of them.
    rows = [("Hot", "False", "Horror")] * 40 + [("Hot", "false", "Comedy")] * 3 + [("Cold", "FALSE", "Drama")]
    log = spark.createDataFrame(rows, "movie_title string, correct string, correct_genre string")
    counted, _ = feedback.counted_corrections(feedback.wrong_feedback(log))
    out = feedback.upweight_union(prepared, counted).collect()
    hot = sorted(r["copy_no"] for r in out if r["row_id"] == 1 and r["copy_no"] > 0)
    assert hot == list(range(1, 5 * 43 + 1))
    genres = {}
    for r in out:
        if r["copy_no"] > 0:
            genres[(r["row_id"], r["main_genre"])] = genres.get((r["row_id"], r["main_genre"]), 0) + 1
    assert genres == {(1, "Horror"): 200, (1, "Comedy"): 15, (2, "Drama"): 5}
    assert feedback.match_corrections(prepared, feedback.counted_corrections(feedback.wrong_feedback(log))[0]).count() == 44
