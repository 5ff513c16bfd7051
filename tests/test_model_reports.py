"""Reports on stored predictions and the verdict log, by hand on small made-up rows."""

from genrelab.operators import evaluate, feedback
from genrelab.plans import feedback as feedback_jobs

OUTPUTS = [
    ("gnb", 1, 0, "Comedy", [0.1, 0.6, 0.2, 0.1]), ("bert", 1, 0, "Comedy", [0.5, 0.3, 0.1, 0.05, 0.05]),
    ("gnb", 2, 0, "Drama", [0.4, 0.3, 0.2, 0.1]), ("bert", 2, 0, "Drama", [0.0, 0.1, 0.9, 0.0, 0.0]),
    ("gnb", 3, 0, "Drama", [0.25, 0.25, 0.25, 0.25]), ("bert", 3, 0, "Drama", [0.25, 0.25, 0.25, 0.25, 0.0]),
    ("gnb", 4, 0, "Drama", [0.0, 0.0, 1.0, 0.0]), ("gnb", 4, 0, "Drama", [0.0, 0.0, 1.0, 0.0]), ("bert", 5, 0, None, [1.0, 0.0, 0.0, 0.0, 0.0])]


def scored(spark):
    return evaluate.scored(spark.createDataFrame(OUTPUTS, "model string, row_id long, copy_no int, truth string, probs array<double>"))


def test_ensemble_counts_each_case(spark):
    found = {r[0]: tuple(r)[1:] for r in evaluate.ensemble_evaluation(scored(spark)).collect()}
    # n, both right, only gnb, only bert, neither, the mean
    assert found == {"Comedy": (1, 0, 1, 0, 0, 1), "Drama": (2, 0, 0, 1, 1, 1), "Horror": (0,) * 6, "Action/Adventure": (0,) * 6}


def test_confidence_bands(spark):
    found = {(r["model"], r["band"]): (r["n"], r["accuracy"]) for r in evaluate.confidence_calibration(scored(spark)).collect()}
    assert found == {("gnb", 6): (1, 1.0), ("gnb", 4): (1, 0.0), ("gnb", 2): (1, 0.0), ("gnb", 9): (1, 1.0),
                     ("bert", 5): (1, 0.0), ("bert", 9): (1, 1.0), ("bert", 2): (1, 0.0)}


def test_class_report_of_one_model(spark):
    gnb = scored(spark).where("model = 'gnb'")
    found = {r["class"]: (r["precision"], r["recall"], r["support"]) for r in evaluate.class_report(gnb).collect()}
    assert found == {"Comedy": (1.0, 1.0, 1), "Drama": (1.0, 1 / 3, 3), "Horror": (0.0, 0.0, 0), "Action/Adventure": (0.0, 0.0, 0)}
    rates = {(r["truth"], r["prediction"]): r["rate"] for r in evaluate.confusion_rates(evaluate.confusion_matrix(gnb)).collect()}
    assert rates["Drama", "Action/Adventure"] == 2 / 3 and rates["Horror", "Drama"] is None


def test_verdicts_on_other_genres_are_counted(spark):
    log = spark.createDataFrame([("Comedy", "Drama", "Comedy", None), ("Comedy", None, "Comedy", "Romance"), ("x", "Drama", None, None)],
                                "nb_pred string, bert_pred string, real_genre string, correct_genre string")
    found = {tuple(r)[:3]: r["n"] for r in feedback.verdict_confusion(log).collect()}
    assert len(found) == 50 and sum(found.values()) == 6
    assert {k for k, n in found.items() if n} == {
        ("nb", "Comedy", "Comedy"), ("bert", "Drama", "Comedy"), ("nb", "Comedy", "other"), ("bert", "other", "other"),
        ("nb", "other", "other"), ("bert", "Drama", "other")}


def test_corrections_to_unknown_genres_are_set_aside(spark, data_dir, scratch):
    feedback_jobs.match_corrections(spark, f"{data_dir}/sf0.001", scratch).count()
    aside = spark.read.parquet(f"{scratch}/quarantine").select("correct_genre", "reason").distinct().collect()
    assert aside and all(r["reason"] == f"unknown genre: {r['correct_genre']}" for r in aside)
