"""Reports on wrong labels: corrections that reach the wrong film, films whose genre is probably
wrong, and features that the numeric model would do better without."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import text as txt
from ..operators import bayes, power
from ..operators import evaluate as ev
from ..operators import feedback as fb
from ..operators import prepare as prep
from ..operators.ablation import correct_without_each
from ..sources import feedback_log
from ..sources.tables import table_path
from . import evaluation, feedback, inputs
from .sql_common import FILMS_CLEAN, LABELLED, PREPARED_CTES, norm_title


def misdirected_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections applied to the first film of a title though the user judged another film with that title."""
    verdicts = feedback_log.read_feedback(spark, table_path(tables_dir, "feedback"))
    return fb.misdirected_corrections(inputs.prepared(spark, tables_dir), verdicts)


MISDIRECTED_CORRECTIONS_SQL = (PREPARED_CTES + f""", genres AS (
  SELECT movie_title AS title, main_genre, min(row_id) AS row_id, count(*) AS n FROM prepared GROUP BY ALL),
firsts AS (SELECT title, min(row_id) AS row_id, arg_min(main_genre, row_id) AS main_genre FROM genres GROUP BY title),
w AS ({feedback.WRONG_FEEDBACK_SQL})
SELECT f.title, w.real_genre, f.row_id, f.main_genre, g.row_id AS meant_row_id, g.n AS n_meant, count(*) AS n_corrections
FROM w JOIN firsts f ON f.title = {norm_title('w.movie_title')} JOIN genres g ON g.title = f.title AND g.main_genre = w.real_genre
WHERE w.correct_genre IN ('Action/Adventure', 'Comedy', 'Drama', 'Horror') AND w.real_genre <> f.main_genre GROUP BY ALL""")


def relabel_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films for which both stored models agree on another genre, with the number of users who named it too."""
    films = prep.assign_label(inputs.films(spark, tables_dir)).select("row_id", "movie_title", "main_genre")
    verdicts = feedback_log.read_feedback(spark, table_path(tables_dir, "feedback"))
    answers = ev.prediction_verdict(inputs.model_outputs(spark, tables_dir)).where("copy_no = 0 and gnb_prediction = bert_prediction")
    doubted = films.join(answers, "row_id").where("gnb_prediction != main_genre").select(
        "row_id", txt.normalize_title(F.col("movie_title")).alias("title"), "main_genre", F.col("gnb_prediction").alias("suggested"),
        "gnb_confidence", "bert_confidence")
    named = fb.wrong_feedback(verdicts).groupBy(
        txt.normalize_title(F.col("movie_title")).alias("title"), F.col("real_genre").alias("main_genre"),
        F.col("correct_genre").alias("suggested")).agg(F.count(F.lit(1)).alias("n_verdicts"))
    keys = ["title", "main_genre", "suggested"]
    return doubted.join(named, keys, "left").select("row_id", *keys, "gnb_confidence", "bert_confidence", F.coalesce("n_verdicts", F.lit(0)).alias("n_verdicts"))


RELABEL_CANDIDATES_SQL = f"""WITH {FILMS_CLEAN},{LABELLED},
v AS ({evaluation.PREDICTION_VERDICT_SQL}),
w AS (SELECT {norm_title('movie_title')} AS title, real_genre, correct_genre FROM ({feedback.WRONG_FEEDBACK_SQL})),
d AS (SELECT l.row_id, {norm_title('l.movie_title')} AS title, l.main_genre, v.gnb_prediction AS suggested, v.gnb_confidence, v.bert_confidence
  FROM v JOIN labelled l ON l.row_id = v.row_id
  WHERE v.copy_no = 0 AND v.gnb_prediction = v.bert_prediction AND v.gnb_prediction <> l.main_genre)
SELECT d.*, (SELECT count(*) FROM w WHERE w.title = d.title AND w.real_genre = d.main_genre AND w.correct_genre = d.suggested) AS n_verdicts
FROM d"""


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the numeric model with all features and without each.

    Films that model_outputs holds are the test films; the model is fitted
    to the others. Accuracies are NULL where either kind is missing.
    """
    films = inputs.prepared(spark, tables_dir).select("row_id", "main_genre", *preset.FEATURES)
    held_out = inputs.model_outputs(spark, tables_dir).select("row_id").distinct()
    train, test = (films.join(held_out, "row_id", how) for how in ("left_anti", "left_semi"))
    if train.isEmpty():
        found = {None: (test.count(), None)}
    else:
        powers = power.params_dict(power.power_fit(train))
        model = bayes.GaussianModel.from_table(bayes.gnb_fit(power.power_apply(train, powers)))
        found = {r["feature"]: (r["n"], r["correct"] / r["n"]) for r in correct_without_each(power.power_apply(test, powers), model).collect()}
    n, whole = found.get(None, (0, None))
    rows = []
    for feature in preset.FEATURES:
        without = found.get(feature, (n, None))[1]
        rows.append((feature, n, whole, without, None if whole is None else without - whole))
    return spark.createDataFrame(rows, "feature string, n_test long, accuracy_all double, accuracy_without double, change double")
