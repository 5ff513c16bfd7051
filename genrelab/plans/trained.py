"""Jobs that use both trained genre models: their evaluation, and the scoring of new films."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import features, labels
from ..functions import text as txt
from ..operators import bayes, power
from ..operators import evaluate as ev
from ..operators import text as tx
from ..session import scoped_dir
from ..sources import store
from . import inputs, numeric, text

MODELS = ("numeric", "text")


def evaluate_trained_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class report of the numeric and the text model on the same held-out films, and the better one per class.

    Both train on one stratified split of all prepared films; their held-out
    predictions are put into one store.
    """
    path = scoped_dir(spark, "held_out", tables_dir)
    for folder in (numeric.trained(spark, tables_dir, cap=None)[0], text.trained(spark, tables_dir, cap=None)):
        store.write_predictions(store.read_predictions(spark, f"{folder}/predictions"), path)
    held_out = store.read_predictions(spark, path)
    report = ev.class_report(held_out, models=spark.createDataFrame([(m,) for m in MODELS], "model string"))
    report = report.join(ev.accuracy(held_out).select("model", "accuracy"), "model", "left")
    return ev.with_best(report, "numeric").select("model", "class", "precision", "recall", "f1", "support", "accuracy", "best")


def score_new_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new film's genre under both models trained on all films, and whether they agree.

    A model scores a film only if the film has all values that the model reads;
    otherwise its genre and confidence are NULL. The film's own genres are
    shown as true_genre and never read by a model.
    """
    folder = numeric.refitted(spark, tables_dir)
    powers = spark.read.parquet(f"{folder}/power")
    numeric_model = bayes.GaussianModel.from_table(spark.read.parquet(f"{folder}/gnb"))
    text_model = PipelineModel.load(f"{text.refitted(spark, tables_dir)}/pipeline")

    usable = (F.col("budget") > 0) & (F.col("gross") > 0)
    for column in preset.SOURCE_COLUMNS:
        if column not in ("genres", "movie_title", "plot_keywords"):
            usable = usable & F.col(column).isNotNull()
    written = txt.build_text(F.col("movie_title"), F.col("plot_keywords"))
    films = inputs.films(spark, tables_dir, "new_films").select(
        "row_id", labels.main_genre(F.col("genres")).alias("true_genre"), F.coalesce(usable, F.lit(False)).alias("usable"),
        written.alias("text"), *[c.alias(name) for name, c in features.feature_columns().items()])
    scored = bayes.predict(power.power_apply(films, powers), numeric_model).select(
        "row_id", "true_genre", "text", F.when(F.col("usable"), F.col("prediction")).alias("numeric_genre"),
        F.when(F.col("usable"), F.col("confidence")).alias("numeric_confidence"))
    scored = text.with_prediction(text_model, tx.with_words(scored))
    has_text = F.col("text").isNotNull()
    return scored.select(
        "row_id", "true_genre", "numeric_genre", "numeric_confidence",
        F.when(has_text, F.col("prediction")).alias("text_genre"), F.when(has_text, F.col("confidence")).alias("text_confidence"),
        F.when(has_text, F.col("numeric_genre") == F.col("prediction")).alias("agree"))
