"""Jobs over the user-verdict log: scan, filter, match and fold back corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as txt
from ..operators import feedback as fb
from ..session import scoped_dir
from ..sources import catalogue, feedback_log
from ..sources.tables import table_path
from . import inputs
from .sql_common import PREPARED_CTES, norm_title, strip


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_log.read_feedback(spark, table_path(tables_dir, "feedback"))


def feedback_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict log as stored; a missing log is an empty table."""
    return _log(spark, tables_dir)


FEEDBACK_SCAN_SQL = "SELECT * FROM feedback"


def wrong_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fb.wrong_feedback(_log(spark, tables_dir))


_WRONG = (f"SELECT * FROM feedback WHERE lower({strip('correct')}) = 'false' "
          f"AND length({strip('correct_genre')}) > 0")
WRONG_FEEDBACK_SQL = _WRONG


def match_corrections(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """One row for each correction and the film it matches.

    Corrections that name an unknown genre go to a quarantine table under
    out_dir, with a reason.
    """
    counted, quarantined = _counted(spark, tables_dir)
    quarantined.write.mode("overwrite").parquet(f"{out_dir or scoped_dir(spark, 'matched', tables_dir)}/quarantine")
    return fb.match_corrections(inputs.prepared(spark, tables_dir), counted)


_FIRSTS = """firsts AS (SELECT movie_title, arg_min(row_id, row_id) AS row_id, arg_min(main_genre, row_id) AS old_genre
  FROM prepared GROUP BY movie_title)"""
MATCH_CORRECTIONS_SQL = (PREPARED_CTES + f""", {_FIRSTS},
w AS ({_WRONG})
SELECT f.row_id, f.movie_title, f.old_genre, w.correct_genre AS main_genre
FROM w JOIN firsts f ON f.movie_title = {norm_title('w.movie_title')}
WHERE w.correct_genre IN ('Action/Adventure', 'Comedy', 'Drama', 'Horror')""")


def _counted(spark: SparkSession, tables_dir: str):
    return fb.counted_corrections(fb.wrong_feedback(_log(spark, tables_dir)))


def upweight_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted, _ = _counted(spark, tables_dir)
    return fb.upweight_union(inputs.prepared(spark, tables_dir), counted,
                             cols=["row_id", "copy_no", "main_genre"])


def apply_feedback_corrections(spark: SparkSession, tables_dir: str, out_dir: str = None) -> DataFrame:
    """Fold wrong-genre verdicts into the prepared films and write the corrected label table.

    The table holds (row_id, copy_no, main_genre, label): copies refer to
    their film by row_id instead of repeating its features, so a film with
    many corrections costs a few bytes per copy; training joins features
    only to the rows it samples. Entries naming an unknown genre are written
    to a quarantine table with a reason; a missing log means no corrections.
    """
    out = out_dir or scoped_dir(spark, "corrected", tables_dir)
    counted, quarantined = _counted(spark, tables_dir)
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    table = fb.upweight_union(inputs.prepared(spark, tables_dir), counted,
                              cols=["row_id", "copy_no", "main_genre", "label"])
    table.write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def feedback_log_append(spark: SparkSession, tables_dir: str, log_dir: str = None) -> DataFrame:
    """Append the verdicts of the feedback table to a log as one batch, once."""
    log = log_dir or scoped_dir(spark, "verdict_log", tables_dir)
    delivery = feedback_log.source_id(spark, table_path(tables_dir, "feedback"))
    return feedback_log.append_batch(spark, _log(spark, tables_dir), log, delivery)


def compact_feedback_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Merge the small deliveries of a log into few files; returns the log as read afterwards."""
    feedback_log.compact_log(spark, log_dir)
    return feedback_log.read_feedback(spark, log_dir)


def lookup_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct title in the verdict log, the first prepared film with that title."""
    requests = (_log(spark, tables_dir).select(txt.normalize_title(F.col("movie_title")).alias("movie_title"))
                .where(F.col("movie_title").isNotNull()).distinct())
    firsts = fb.first_film_by_title(inputs.prepared(spark, tables_dir), ["movie_title", "row_id", "main_genre"])
    return firsts.join(requests, "movie_title", "left_semi").select(
        F.col("movie_title").alias("title"), "row_id", "main_genre")


LOOKUP_BY_TITLE_SQL = (PREPARED_CTES + f""", {_FIRSTS}
SELECT f.movie_title AS title, f.row_id, f.old_genre AS main_genre FROM firsts f
WHERE f.movie_title IN (SELECT {norm_title('movie_title')} FROM feedback WHERE movie_title IS NOT NULL)""")


def title_catalogue(spark: SparkSession, tables_dir: str, path: str = None) -> DataFrame:
    """The first prepared film of every title, written for requests by title: see catalogue.find_titles."""
    path = path or scoped_dir(spark, "title_catalogue", tables_dir)
    catalogue.write_catalogue(fb.first_film_by_title(inputs.prepared(spark, tables_dir), ["row_id", "movie_title", "main_genre"]), path)
    return spark.read.parquet(path)


TITLE_CATALOGUE_SQL = PREPARED_CTES + f", {_FIRSTS} SELECT movie_title, row_id, old_genre AS main_genre FROM firsts"


def title_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title in the verdict log: how often users rejected the shown genre and
    how often each model missed the user's final genre."""
    return fb.title_rejections(_log(spark, tables_dir)).select(
        "title", "n", "n_rejected", "rejection_rate", "nb_missed", "bert_missed")


_FINAL = (f"CASE WHEN length({strip('correct_genre')}) > 0 THEN {strip('correct_genre')} "
          f"ELSE {strip('real_genre')} END")

TITLE_REJECTIONS_SQL = f"""
SELECT {norm_title('movie_title')} AS title, count(*) AS n,
  count(*) FILTER (WHERE lower({strip('correct')}) = 'false') AS n_rejected,
  count(*) FILTER (WHERE lower({strip('correct')}) = 'false') / count(*) AS rejection_rate,
  count(*) FILTER (WHERE NOT coalesce({strip('nb_pred')} = {_FINAL}, false)) AS nb_missed,
  count(*) FILTER (WHERE NOT coalesce({strip('bert_pred')} = {_FINAL}, false)) AS bert_missed
FROM feedback WHERE movie_title IS NOT NULL GROUP BY 1"""


def verdict_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's shown genre against the user's final genre, dense over the four genres and 'other'."""
    return fb.verdict_confusion(_log(spark, tables_dir))


VERDICT_CONFUSION_SQL = f"""
WITH cls AS (SELECT unnest(['Action/Adventure', 'Comedy', 'Drama', 'Horror', 'other']) AS c),
r AS (SELECT {_FINAL} AS final, {strip('nb_pred')} AS nb, {strip('bert_pred')} AS bert FROM feedback),
t AS (SELECT CASE WHEN final IN (SELECT c FROM cls) THEN final ELSE 'other' END AS final,
  CASE WHEN nb IN (SELECT c FROM cls) THEN nb ELSE 'other' END AS nb,
  CASE WHEN bert IN (SELECT c FROM cls) THEN bert ELSE 'other' END AS bert FROM r),
l AS (SELECT 'nb' AS model, nb AS shown, final FROM t UNION ALL SELECT 'bert', bert, final FROM t),
g AS (SELECT m.model, a.c AS shown, b.c AS final FROM (SELECT unnest(['nb', 'bert']) AS model) m, cls a, cls b)
SELECT g.model, g.shown, g.final, count(l.model) AS n FROM g
LEFT JOIN l ON l.model = g.model AND l.shown = g.shown AND l.final = g.final GROUP BY ALL"""
