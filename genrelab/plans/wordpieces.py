"""Jobs that cut film texts into word pieces, and that learn the pieces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import wordpieces as wp
from . import inputs


def encode_wordpieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared film's text as 64 piece ids of the stored vocabulary."""
    films = inputs.prepared(spark, tables_dir).select("row_id", "copy_no", "text", "label")
    encoded = wp.encode_pieces(films, wp.vocabulary_ids(inputs.wordpieces(spark, tables_dir)))
    return encoded.select("row_id", "copy_no", "input_ids", "attention_mask", "label")


def learn_wordpieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vocabulary of word pieces learned from the texts of all prepared films."""
    pieces = wp.learn_pieces(wp.word_counts(inputs.prepared(spark, tables_dir).select("text"), F.col("text")))
    return spark.createDataFrame([(piece, i) for i, piece in enumerate(pieces)], "token string, id int")
