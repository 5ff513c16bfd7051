"""Loading the input tables of one folder, and the prepared film table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import prepare as prep
from ..sources import tables


def films(spark: SparkSession, tables_dir: str, name: str = "films") -> DataFrame:
    return tables.select_schema(tables.open_films(spark, tables_dir, name), tables.FILM_SCHEMA, name)


def feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feedback_table(spark, tables.table_path(tables_dir, "feedback"))


def model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_model_outputs(spark, tables.table_path(tables_dir, "model_outputs"))


def attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_attention(spark, tables.table_path(tables_dir, "attention_maps"))


def wordpieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_wordpieces(spark, tables.table_path(tables_dir, "wordpieces"))


def feature_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feature_labels(spark, tables.table_path(tables_dir, "feature_labels"))


def prepared(spark: SparkSession, tables_dir: str, keep_raw: bool = False, name: str = "films") -> DataFrame:
    """Prepared films computed in-plan (one narrow stage over the scan).

    Filters that hold on the raw columns too (present, positive money; NaN
    passes them and is dropped later) are applied before NaN becomes NULL,
    so they reach the Parquet reader and skip row groups.
    """
    raw = tables.open_films(spark, tables_dir, name)
    pre = raw.where(F.col("budget") > 0).where(F.col("gross") > 0)
    for c in preset.SOURCE_COLUMNS:
        if c in raw.columns:
            pre = pre.where(F.col(c).isNotNull())
    f = tables.select_schema(pre, tables.FILM_SCHEMA, "films")
    return prep.prepare(f, keep_raw=keep_raw)
