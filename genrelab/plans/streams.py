"""Streaming reports over the verdict log."""

from pyspark.sql import DataFrame, SparkSession

from ..session import scoped_dir
from ..sources.store import path_exists
from ..sources.tables import FEEDBACK_SCHEMA, table_path
from ..streaming import feedback as sf
from .sql_common import norm_title, strip


def _run(spark: SparkSession, tables_dir: str, kind: str, partial, merge) -> DataFrame:
    """Fold new log files into per-batch partials, then merge all partials."""
    base = scoped_dir(spark, kind, tables_dir)
    out = f"{base}/partials"
    sf.run_log_partials(spark, table_path(tables_dir, "feedback"), partial, out, f"{base}/partials_checkpoint")
    if not path_exists(spark, out):
        return merge(partial(spark.createDataFrame([], FEEDBACK_SCHEMA)))
    return merge(spark.read.parquet(out).drop("batch_id"))


def feedback_stream_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrong-genre verdicts per title and named genre, kept current from the log stream.

    Each micro-batch writes its own partial tally; the result merges them, so
    the stream holds no state however many titles there are.
    """
    return _run(spark, tables_dir, "stream_tally", sf.wrong_tally, sf.merge_tally).select(
        "movie_title", "correct_genre", "n_wrong", "first_logged", "last_logged")


def feedback_stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily agreement of each model with the user's final genre, from the log stream."""
    return _run(spark, tables_dir, "stream_accuracy", sf.daily_agreement, sf.merge_agreement).select(
        "model", "day", "n", "agree", "rate")


FEEDBACK_STREAM_TALLY_SQL = f"""
SELECT {norm_title('movie_title')} AS movie_title, {strip('correct_genre')} AS correct_genre, count(*) AS n_wrong,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM feedback
WHERE lower({strip('correct')}) = 'false' AND length({strip('correct_genre')}) > 0 AND movie_title IS NOT NULL
GROUP BY ALL"""

FEEDBACK_STREAM_ACCURACY_SQL = f"""
WITH t AS (
  SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, nb_pred, bert_pred,
    CASE WHEN length({strip('correct_genre')}) > 0 THEN {strip('correct_genre')} ELSE {strip('real_genre')} END AS target
  FROM feedback WHERE logged_at IS NOT NULL
), l AS (
  SELECT 'nb' AS model, day, nb_pred AS pred, target FROM t
  UNION ALL SELECT 'bert' AS model, day, bert_pred AS pred, target FROM t
)
SELECT model, day, count(*) AS n, count(*) FILTER (WHERE {strip('pred')} = target) AS agree,
  count(*) FILTER (WHERE {strip('pred')} = target) / count(*) AS rate
FROM l GROUP BY model, day"""

