"""Jobs over the film catalogue: scan, clean, label, derive and prepare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions import labels
from ..functions import text as txt
from ..operators import prepare as prep
from ..session import scoped_dir
from ..sources import tables
from . import inputs
from .sql_common import (COMPLETE, FEATURE_SELECT, FILMS_CLEAN, LABELLED, PREPARED_CTES, norm_title, strip)


def films_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw films by column name in the fixed schema, NaN as NULL."""
    return inputs.films(spark, tables_dir)


FILMS_SCAN_SQL = f"WITH {FILMS_CLEAN} SELECT * FROM films_clean"


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of films with all fifteen source columns present."""
    return prep.drop_incomplete(inputs.films(spark, tables_dir)).select("row_id")


DROP_INCOMPLETE_SQL = f"WITH {FILMS_CLEAN},{COMPLETE} SELECT row_id FROM complete"


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete films with positive budget and gross."""
    df = prep.filter_positive(prep.drop_incomplete(inputs.films(spark, tables_dir)))
    return df.select("row_id", "budget", "gross")


FILTER_POSITIVE_SQL = (f"WITH {FILMS_CLEAN},{COMPLETE} "
                       "SELECT row_id, budget, gross FROM complete WHERE budget > 0 AND gross > 0")


def assign_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre label of every film that has a target genre."""
    return prep.assign_label(inputs.films(spark, tables_dir)).select("row_id", "main_genre")


ASSIGN_LABEL_SQL = f"WITH {FILMS_CLEAN},{LABELLED} SELECT row_id, main_genre FROM labelled WHERE main_genre IS NOT NULL"


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer class code of every labelled film."""
    return prep.encode_label(prep.assign_label(inputs.films(spark, tables_dir))).select("row_id", "main_genre", "label")


ENCODE_LABEL_SQL = (f"WITH {FILMS_CLEAN},{LABELLED} SELECT row_id, main_genre, "
                    "CASE main_genre WHEN 'Action/Adventure' THEN 0 WHEN 'Comedy' THEN 1 WHEN 'Drama' THEN 2 "
                    "WHEN 'Horror' THEN 3 END AS label FROM labelled WHERE main_genre IS NOT NULL")


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty numeric features of every film."""
    return prep.engineer_only(inputs.films(spark, tables_dir))


ENGINEER_FEATURES_SQL = f"WITH {FILMS_CLEAN} SELECT row_id, {FEATURE_SELECT} FROM films_clean"


def build_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-model input of every film."""
    f = inputs.films(spark, tables_dir)
    return f.select("row_id", txt.build_text(F.col("movie_title"), F.col("plot_keywords")).alias("text"))


BUILD_TEXT_SQL = (f"WITH {FILMS_CLEAN} SELECT row_id, "
                  f"{strip('movie_title')} || ' ' || replace(plot_keywords, '|', ' ') AS text FROM films_clean")


def normalize_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display / matching form of every film title."""
    return inputs.films(spark, tables_dir).select("row_id", txt.normalize_title(F.col("movie_title")).alias("title"))


NORMALIZE_TITLE_SQL = f"WITH {FILMS_CLEAN} SELECT row_id, {norm_title('movie_title')} AS title FROM films_clean"


def prepare_films(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Prepare the film table and write it; returns the written table.

    The table is written under the shared working folder (or out_dir), so
    later jobs and restarted jobs read it instead of recomputing it.
    """
    out = out_dir or scoped_dir(spark, "prepared", tables_dir)
    inputs.prepared(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PREPARE_FILMS_SQL = (PREPARED_CTES + " SELECT row_id, copy_no, movie_title, main_genre, label, text, "
                     + ", ".join(preset.FEATURES) + " FROM prepared")


def record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display card per prepared film."""
    p = inputs.prepared(spark, tables_dir, keep_raw=True)
    return p.select(
        "row_id", F.col("movie_title").alias("title"),
        F.col("title_year").cast("int").alias("year"), F.col("duration").cast("int").alias("minutes"),
        F.col("content_rating").alias("rating"), F.col("imdb_score").alias("score"),
        F.bround(F.col("budget") / 1e6, 0).cast("long").alias("budget_m"),
        F.bround(F.col("gross") / 1e6, 0).cast("long").alias("gross_m"),
        "main_genre", "plot_keywords")


RECORD_SUMMARY_SQL = (PREPARED_CTES + " SELECT row_id, movie_title AS title, CAST(trunc(title_year) AS INTEGER) AS year, "
                      "CAST(trunc(duration) AS INTEGER) AS minutes, content_rating AS rating, imdb_score AS score, "
                      "CAST(round_even(budget / 1e6, 0) AS BIGINT) AS budget_m, "
                      "CAST(round_even(gross / 1e6, 0) AS BIGINT) AS gross_m, main_genre, plot_keywords FROM prepared")


def import_films_csv(spark: SparkSession, path: str) -> DataFrame:
    """The film catalogue from the headed CSV files it is delivered in, as films_scan gives it."""
    return tables.read_films_csv(spark, path)


def preparation_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per missing or unusable value: films it costs the prepared table, and films that only it costs.

    One row per reason, also when it hits no film; share is over all films.
    """
    reasons = {f"missing {c}": F.col(c).isNull() for c in preset.SOURCE_COLUMNS}
    reasons |= {f"{c} not positive": F.coalesce(F.col(c) <= 0, F.lit(False)) for c in ("budget", "gross")}
    reasons["no target genre"] = F.col("genres").isNotNull() & labels.main_genre(F.col("genres")).isNull()
    hits = inputs.films(spark, tables_dir).select(F.array(*reasons.values()).alias("hit"))
    hits = hits.withColumn("n", F.size(F.filter("hit", lambda h: h)))
    counts = hits.agg(F.count(F.lit(1)).alias("films"), *[
        F.count_if(F.get("hit", i) & only).alias(f"{name}{i}")
        for i in range(len(reasons)) for name, only in (("all", F.lit(True)), ("only", F.col("n") == 1))])
    rows = [F.struct(F.lit(reason).alias("reason"), F.col(f"all{i}").alias("n_films"), F.col(f"only{i}").alias("n_only"))
            for i, reason in enumerate(reasons)]
    return counts.select("films", F.inline(F.array(*rows))).select(
        "reason", "n_films", "n_only", F.try_divide("n_films", "films").alias("share"))
