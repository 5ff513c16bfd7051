"""The attentive text model: trained on all films, and new films scored and explained by it."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import text as txt
from ..functions.probs import argmax_index, class_at
from ..operators import attention as att
from ..operators import attentive as net
from ..operators import wordpieces as wp
from ..session import scoped_dir
from ..sources import models
from ..sources.store import path_exists
from . import inputs

CLASSES = list(preset.CLASSES)
SETTINGS = {"seed": preset.SEED, "width": net.WIDTH, "epochs": net.EPOCHS, "steps": net.STEPS, "rate": net.RATE, "vocabulary": wp.VOCABULARY}


def _matrix(table: DataFrame, name: str) -> np.ndarray:
    return np.array([r[name] for r in table.select("row", name).orderBy("row").collect()])


def _save_epoch(spark: SparkSession, path: str, epoch: int, state: dict, loss: float) -> None:
    rows = zip(range(len(state["parameters"])), *[state[k].tolist() for k in ("parameters", "mean", "square")])
    models.save_tables(spark, f"{path}/epochs/{epoch}", {
        "state": spark.createDataFrame(list(rows), "row int, parameters array<double>, mean array<double>, square array<double>"),
        "loss": spark.createDataFrame([(epoch, float(loss))], "epoch int, loss double")})


def fit(films: DataFrame, path: str, epochs: int = net.EPOCHS) -> None:
    """Trains on films (row_id, text, label) and saves vocabulary, state and mean loss of each epoch under path.

    A run that was stopped goes on behind the last epoch that it saved.
    """
    spark = films.sparkSession
    if not path_exists(spark, f"{path}/vocabulary/_SUCCESS"):
        pieces = wp.learn_pieces(wp.word_counts(films, F.col("text")))
        spark.createDataFrame(list(enumerate(pieces)), "token_id int, token string").write.mode("overwrite").parquet(f"{path}/vocabulary")
    ids = wp.vocabulary_ids(spark.read.parquet(f"{path}/vocabulary"))
    if not path_exists(spark, f"{path}/encoded/_SUCCESS"):
        share = F.pmod(F.xxhash64(F.lit(preset.SEED), "row_id"), F.lit(net.STEPS)).cast("int")
        wp.encode_pieces(films.withColumn("share", share), ids, whole_words=True).select("share", "input_ids", "attention_mask", "label").write.mode(
            "overwrite").partitionBy("share").parquet(f"{path}/encoded")
    encoded, saved = spark.read.parquet(f"{path}/encoded"), None
    for epoch in range(epochs):
        found = models.load_tables(spark, f"{path}/epochs/{epoch}", ["state"])
        saved = (epoch, found["state"]) if found else saved
    if saved:
        saved = saved[0], {k: _matrix(saved[1], k) for k in ("parameters", "mean", "square")}
    net.train(lambda i: encoded.where(F.col("share") == i), net.new_parameters(len(ids), len(CLASSES), preset.SEED), len(CLASSES), epochs,
              saved=saved, save=lambda *state: _save_epoch(spark, path, *state))


def trained(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the saved model for all prepared films and these settings; trains it, or goes on training it, if it isn't complete."""
    films = inputs.prepared(spark, tables_dir).select("row_id", "copy_no", "text", "label")
    fp = models.fingerprint(models.content_hash(films), SETTINGS)
    path = models.model_path(scoped_dir(spark, "attentive_model", tables_dir), "text", fp)
    if models.load_tables(spark, f"{path}/epochs/{net.EPOCHS - 1}", ["state"]) is None:
        fit(films, path)
    return path


def losses(spark: SparkSession, path: str, epochs: int = net.EPOCHS) -> DataFrame:
    """(epoch, loss): the mean training loss of each epoch."""
    return spark.read.parquet(*[f"{path}/epochs/{i}/loss" for i in range(epochs)])


def score(films: DataFrame, path: str, epochs: int = net.EPOCHS) -> DataFrame:
    """films (row_id, text) with the probs of the saved model and its attention to each piece."""
    spark = films.sparkSession
    encoded = wp.encode_pieces(films, wp.vocabulary_ids(spark.read.parquet(f"{path}/vocabulary")), whole_words=True)
    return net.with_attention(encoded, _matrix(spark.read.parquet(f"{path}/epochs/{epochs - 1}/state"), "parameters"), len(CLASSES))


def explain_new_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new film's genre by the attentive model, and the five words that it paid most attention to.

    The attention of all scored films is saved in the layout of the exported
    attention table, and read by the same steps.
    """
    path = trained(spark, tables_dir)
    written = txt.build_text(F.col("movie_title"), F.col("plot_keywords"))
    films = inputs.films(spark, tables_dir, "new_films").select("row_id", written.alias("text")).where(F.col("text").isNotNull())
    out = scoped_dir(spark, "explained_films", tables_dir)
    score(films, path).write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    net.attention_map(scored).write.mode("overwrite").parquet(f"{out}/attention_maps")
    tokens = att.scored_tokens(spark.read.parquet(f"{out}/attention_maps"), spark.read.parquet(f"{path}/vocabulary"), [0])
    words = att.top_words(att.normalize_word_scores(att.merge_subwords(tokens)))
    genres = scored.select("row_id", class_at(CLASSES, argmax_index(F.col("probs"))).alias("genre"), F.array_max("probs").alias("confidence"))
    return words.join(genres, "row_id").select("row_id", "rank", "word", "weight", "genre", "confidence")
