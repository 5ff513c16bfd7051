"""Text-model jobs: vocabulary, encoding, training, scoring and explanations."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.probs import argmax_index, class_at, first_n
from ..operators import bayes
from ..operators import feedback as fb
from ..operators import profile as prof
from ..operators import sampling as samp
from ..operators import text as tx
from ..session import scoped_dir, work_dir
from ..sources import feedback_log, models, store
from ..sources.tables import table_path
from . import inputs
from .feedback import lookup_by_title
from .numeric import fitted_films
from .sql_common import PREPARED_CTES

KEYS = ("row_id", "copy_no")
LABEL_COLUMNS = [*KEYS, "main_genre", "label"]
CLASSES = list(preset.CLASSES)
SETTINGS = {"seed": preset.SEED, "test": preset.TEST_SHARE, "columns": tx.COLUMNS, "max_iter": 100, "reg": 0.001, "weighted": True}


def _prepared_words(spark, tables_dir):
    return tx.with_words(inputs.prepared(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.build_vocabulary(_prepared_words(spark, tables_dir))


def encode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared_words(spark, tables_dir)
    vocab = tx.vocab_dict(tx.build_vocabulary(p))
    return tx.encode(p, vocab).select(*KEYS, "input_ids", "attention_mask", "label")


def with_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds probs of the classes, prediction and confidence to rows with words."""
    out = tx.with_probabilities(model, df).withColumn("probs", first_n(F.col("probs"), len(CLASSES)))
    return out.withColumns({"prediction": class_at(CLASSES, argmax_index(F.col("probs"))), "confidence": F.array_max("probs")})


def _save(spark: SparkSession, model: PipelineModel, test: DataFrame, path: str) -> None:
    """Save the model, its losses, its predictions of the test rows and their accuracy."""
    model.write().overwrite().save(f"{path}/pipeline")
    store.write_predictions(test.withColumns({"model": F.lit("text"), "truth": F.col("main_genre")}), f"{path}/predictions")
    right = (F.col("prediction") == F.col("truth")).cast("double")
    models.save_tables(spark, path, {
        "loss": spark.createDataFrame([(i, float(v)) for i, v in enumerate(tx.loss_history(model))], "iteration int, loss double"),
        "accuracy": store.read_predictions(spark, f"{path}/predictions").agg(F.avg(right).alias("test_accuracy")),
    })


def trained(spark: SparkSession, tables_dir: str, cap=preset.CLASS_CAP) -> str:
    """The folder of the saved text model for these films and settings; trains it if there is none."""
    work_dir(spark)
    films = inputs.prepared(spark, tables_dir).select(*LABEL_COLUMNS, "text")
    fp = models.fingerprint(models.content_hash(films), {**SETTINGS, "cap": cap})
    path = models.model_path(scoped_dir(spark, "text_model", tables_dir), "text", fp)
    if models.load_tables(spark, path, ["loss"]) is None:
        chosen = films if cap is None else samp.balanced_sample(films, cap=cap).checkpoint()
        sample = tx.with_words(samp.stratified_split(chosen).checkpoint())
        model = tx.fit(sample.where(F.col("split") == "train"), SETTINGS["max_iter"], SETTINGS["reg"])
        _save(spark, model, with_prediction(model, sample.where(F.col("split") == "test").select(*KEYS, "main_genre", "words")), path)
    return path


def refitted(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the text model fitted to all prepared films."""
    films = inputs.prepared(spark, tables_dir).select(*LABEL_COLUMNS, "text")
    fp = models.fingerprint(models.content_hash(films), {**SETTINGS, "test": 0})
    path = models.model_path(scoped_dir(spark, "text_model", tables_dir), "text_all", fp)
    if models.load_tables(spark, path, ["loss"]) is None:
        model = tx.fit(tx.with_words(films), SETTINGS["max_iter"], SETTINGS["reg"])
        model.write().overwrite().save(f"{path}/pipeline")
        losses = [(i, float(v)) for i, v in enumerate(tx.loss_history(model))]
        models.save_tables(spark, path, {"loss": spark.createDataFrame(losses, "iteration int, loss double")})
    return path


def _model(spark, tables_dir) -> PipelineModel:
    return PipelineModel.load(f"{trained(spark, tables_dir)}/pipeline")


def text_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss after each training iteration of the text model."""
    return spark.read.parquet(f"{trained(spark, tables_dir)}/loss")


def train_text_model(spark: SparkSession, tables_dir: str, cap=preset.CLASS_CAP) -> DataFrame:
    """Train on the training split's text; held-out predictions, also saved beside the model.

    cap=None trains on every prepared film (stratified split, no balancing).
    """
    path = trained(spark, tables_dir, cap)
    return store.read_predictions(spark, f"{path}/predictions").select(*KEYS, "truth", "prediction", "confidence")


def retrain_text_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the text model on all films and the users' corrections; predictions of its new test split.

    Rows are split on their labels alone. A film's training rows of one genre
    have the same text, so they train as one row that weighs as much, and each
    film is scored once for all its test rows. The model, its test predictions
    and accuracy are saved.
    """
    path = scoped_dir(spark, "text_feedback", tables_dir)
    log = feedback_log.read_feedback(spark, table_path(tables_dir, "feedback"))
    counted, _ = fb.counted_corrections(fb.wrong_feedback(log))
    films = inputs.prepared(spark, tables_dir)
    labels = fb.upweight_union(films, counted, cols=LABEL_COLUMNS).checkpoint()
    sample = samp.stratified_split(labels).checkpoint()
    texts = tx.with_words(films.select("row_id", "text")).select("row_id", "words")
    train = sample.where(F.col("split") == "train").groupBy("row_id", "label").agg(F.count(F.lit(1)).alias("n"))
    model = tx.fit(train.join(texts, "row_id").checkpoint(), SETTINGS["max_iter"], SETTINGS["reg"], weight="n")
    verdicts = with_prediction(model, texts).select("row_id", "prediction", "confidence")
    _save(spark, model, sample.where(F.col("split") == "test").join(verdicts, "row_id"), path)
    return store.read_predictions(spark, f"{path}/predictions").select(*KEYS, "truth", "prediction", "confidence")


def text_predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each genre for every prepared film under the trained text model."""
    films = _prepared_words(spark, tables_dir).select(*KEYS, "words")
    return with_prediction(_model(spark, tables_dir), films).select(*KEYS, F.posexplode("probs").alias("_i", "prob")).select(
        *KEYS, class_at(CLASSES, F.col("_i")).alias("class"), "prob")


def token_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and word position, how strongly the word pushes the text model to its prediction."""
    films = _prepared_words(spark, tables_dir).select(*KEYS, "words", tx.word_scores(_model(spark, tables_dir)).alias("scores"))
    words = films.select(*KEYS, F.posexplode(F.arrays_zip("words", "scores")).alias("pos", "word"))
    return words.select(*KEYS, "pos", F.col("word.words").alias("token"), F.col("word.scores").alias("score"))


def batch_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a supplied model over encoded films in batches; label and arg-max prediction.

    The supplied model here is the trained text model over encoded words; any
    make-model function with the same signature can be passed to run_batches.
    Texts are encoded whole, however long.
    """
    words = F.transform(tx.model_columns(), lambda c: c + 1)
    encoded = _prepared_words(spark, tables_dir).select(*KEYS, "label", words.alias("input_ids"))
    return run_batches(encoded, tx.encoded_text_predictor(_model(spark, tables_dir)))


def run_batches(encoded: DataFrame, make_model, batch_size: int = 16) -> DataFrame:
    """Each task builds the model once and scores input_ids batch by batch, padded with 0 to the batch's longest text."""
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = make_model()
        for column in columns:
            probs = []
            for i in range(0, len(column), batch_size):
                some = column.iloc[i:i + batch_size].tolist()
                ids = np.zeros((len(some), max(map(len, some))), np.int64)
                for row, text in zip(ids, some):
                    row[:len(text)] = text
                probs.extend(predict(ids).tolist())
            yield pd.Series(probs, dtype=object)

    scored = encoded.withColumn("_p", F.pandas_udf(score, "array<double>")("input_ids"))
    return scored.select(*KEYS, "label", (F.array_position("_p", F.array_max("_p")) - 1).cast("int").alias("prediction"))


def explain_film_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each title in the verdict log: both models' genre probabilities, the
    strongest numeric features, the most influential words and a verdict."""
    films, numeric_model = fitted_films(spark, tables_dir)
    requests = lookup_by_title(spark, tables_dir).select("title", "row_id")
    asked = films.where(F.col("copy_no") == 0).join(requests, "row_id").withColumn("gnb_probs", numeric_model.probabilities())
    asked = bayes.attribution(bayes.predict(asked, numeric_model), numeric_model,
                              ["title", "row_id", "main_genre", "text", "gnb_probs", "confidence"])
    # One name per feature.
    names = {r["feature"]: r["name"] for r in prof.display_names(inputs.feature_labels(spark, tables_dir)).collect()}
    features = bayes.strongest(3, details=lambda f: {"name": F.lit(names[f])})
    asked = tx.with_words(asked.select(
        "title", "row_id", F.col("main_genre").alias("truth"), F.col("prediction").alias("gnb_prediction"),
        F.col("confidence").alias("gnb_confidence"), "gnb_probs", F.transform(features, lambda s: s["name"]).alias("top_features"),
        "text"))
    text_model = _model(spark, tables_dir)
    asked = with_prediction(text_model, asked).withColumn("scores", tx.word_scores(text_model))
    pushing = F.filter(F.zip_with("scores", "words", lambda s, w: F.struct((-s).alias("score"), w.alias("word"))),
                       lambda pair: pair["score"] < 0)
    top_words = F.slice(F.array_sort(F.array_distinct(pushing)), 1, preset.TOP_WORDS)
    return asked.select(
        "title", "row_id", "truth", "gnb_prediction", "gnb_confidence", "gnb_probs",
        F.col("prediction").alias("text_prediction"), F.col("confidence").alias("text_confidence"), F.col("probs").alias("text_probs"),
        "top_features", F.transform(top_words, lambda pair: pair["word"]).alias("top_words"),
        (F.col("gnb_prediction") == F.col("truth")).alias("gnb_correct"), (F.col("prediction") == F.col("truth")).alias("text_correct"))


_TOKENS = (PREPARED_CTES + r""", tok AS (
  SELECT row_id, copy_no, label, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM prepared
), counts AS (
  SELECT w AS token, count(*) AS n FROM (SELECT unnest(words) AS w FROM tok) GROUP BY w
), vocab AS (
  SELECT * FROM (VALUES ('[PAD]', 0, 0), ('[UNK]', 1, 0), ('[CLS]', 2, 0), ('[SEP]', 3, 0)) v(token, id, n)
  UNION ALL
  SELECT token, CAST(3 + row_number() OVER (ORDER BY n DESC, token COLLATE "binary") AS INTEGER) AS id, n
  FROM counts QUALIFY row_number() OVER (ORDER BY n DESC, token COLLATE "binary") <= 4996
)""")

BUILD_VOCABULARY_SQL = _TOKENS + " SELECT token, CAST(id AS INTEGER) AS id, CAST(n AS BIGINT) AS n FROM vocab"

ENCODE_TEXT_SQL = _TOKENS + """, pos AS (
  SELECT t.row_id, t.copy_no, u.i, coalesce(v.id, 1) AS id
  FROM tok t, unnest(t.words[1:62]) WITH ORDINALITY AS u(w, i)
  LEFT JOIN vocab v ON v.token = u.w AND v.id >= 4
), seqs AS (
  SELECT t.row_id, t.copy_no, t.label,
    [2] || coalesce((SELECT list(p.id ORDER BY p.i) FROM pos p WHERE p.row_id = t.row_id AND p.copy_no = t.copy_no), []) || [3] AS s
  FROM tok t
)
SELECT row_id, copy_no, CAST(s || list_transform(range(64 - len(s)), lambda x: 0) AS INTEGER[]) AS input_ids,
  CAST(list_transform(s, lambda x: 1) || list_transform(range(64 - len(s)), lambda x: 0) AS INTEGER[]) AS attention_mask,
  label
FROM seqs"""
