"""Running tallies of the verdict log, read as a file stream.

The log folder is read with readStream and the checkpoint location records
which files each micro-batch took, so a restarted query resumes where it
stopped without losing or double-counting rows. The reports run as
stateless streams: every micro-batch writes its own pre-aggregated partial
(a replayed batch rewrites the same folder), and the report merges the
partials, which are sums, minima and maxima. Late rows count like any other,
and no state grows with the number of titles.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as txt
from ..operators.feedback import wrong_feedback
from ..sources import feedback_log
from ..sources.store import is_file, path_exists
from ..sources.tables import FEEDBACK_SCHEMA


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """The log as a stream. A log that is a single file is read from its
    folder with a file-name filter, since a file stream watches a folder."""
    reader = spark.readStream.schema(FEEDBACK_SCHEMA)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def wrong_tally(stream: DataFrame) -> DataFrame:
    """Per normalised title and trimmed named genre: wrong verdicts and first/last time."""
    w = wrong_feedback(stream).where(F.col("movie_title").isNotNull())
    return w.groupBy(txt.normalize_title(F.col("movie_title")).alias("movie_title"),
                     txt.trimmed(F.col("correct_genre")).alias("correct_genre")).agg(
        F.count(F.lit(1)).alias("n_wrong"), F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"))


def daily_agreement(stream: DataFrame) -> DataFrame:
    """Per model and UTC day: rows, rows agreeing with the user's final genre, rate. Every row counts, however late."""
    cg = txt.trimmed(F.col("correct_genre"))
    target = F.when(F.coalesce(F.length(cg) > 0, F.lit(False)), cg).otherwise(txt.trimmed(F.col("real_genre")))
    recs = F.array(F.struct(F.lit("nb").alias("model"), F.col("nb_pred").alias("pred")),
                   F.struct(F.lit("bert").alias("model"), F.col("bert_pred").alias("pred")))
    long = (stream.where(F.col("logged_at").isNotNull())
                  .select(utc_day(F.col("logged_at")).alias("day"), target.alias("target"), F.inline(recs)))
    agree = F.coalesce(txt.trimmed(F.col("pred")) == F.col("target"), F.lit(False))
    agg = long.groupBy("model", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(agree).alias("agree"))
    return agg.withColumn("rate", F.col("agree") / F.col("n"))


def run_partials(stream: DataFrame, partial, out_path: str, checkpoint: str) -> None:
    """Stateless streaming: each micro-batch's partial aggregate lands in its own folder.

    partial(batch) aggregates one micro-batch (mergeable sums, minima and
    maxima). A replayed batch rewrites its own folder, so nothing is lost or
    counted twice; the stream keeps no state and each trigger writes only
    the partials of its new rows. merge_* functions combine the partials.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


def run_log_partials(spark: SparkSession, path: str, partial, out_path: str, checkpoint: str) -> None:
    """run_partials over a log, or over a plain file or folder of verdicts.

    A log is followed by its commits, so half-written deliveries are never
    seen and compaction, which adds no rows, changes nothing.
    """
    if not path_exists(spark, feedback_log.commits_path(path)):
        return run_partials(read_stream(spark, path), partial, out_path, checkpoint)
    commits = (spark.readStream.schema(feedback_log.COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                    .json(feedback_log.commits_path(path)))

    def of_deliveries(entries: DataFrame) -> DataFrame:
        new = entries.where(F.col("replaces").isNull()).select("folder").collect()  # one row for each delivery
        return partial(feedback_log.read_folders(spark, path, [r["folder"] for r in new]))

    run_partials(commits, of_deliveries, out_path, checkpoint)


def merge_tally(partials: DataFrame) -> DataFrame:
    """Combine per-batch wrong-verdict tallies into the whole-log tally."""
    return partials.groupBy("movie_title", "correct_genre").agg(
        F.sum("n_wrong").alias("n_wrong"), F.min("first_logged").alias("first_logged"),
        F.max("last_logged").alias("last_logged"))


def merge_agreement(partials: DataFrame) -> DataFrame:
    """Combine per-batch daily agreement counts into the whole-log counts."""
    agg = partials.groupBy("model", "day").agg(F.sum("n").alias("n"), F.sum("agree").alias("agree"))
    return agg.withColumn("rate", F.col("agree") / F.col("n"))
