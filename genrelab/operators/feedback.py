"""User verdicts: filter, match to films, and fold back as relabelled copies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions import labels as lab
from ..functions import text as txt
from .expand import expand_range


def wrong_feedback(feedback: DataFrame) -> DataFrame:
    """Entries where the user rejected the shown genre and named another.

    correct reads false in any case after trimming; correct_genre is neither
    NULL nor empty after trimming. Rows are returned unchanged.
    """
    rejected = F.lower(txt.trimmed(F.col("correct"))) == "false"
    named = F.coalesce(F.length(txt.trimmed(F.col("correct_genre"))) > 0, F.lit(False))
    return feedback.where(F.coalesce(rejected, F.lit(False)) & named)


def first_film_by_title(prepared: DataFrame, cols) -> DataFrame:
    """Per normalised title, the prepared row with the lowest row_id.

    An aggregation with map-side partial min_by, so repeated titles never
    gather in one task.
    """
    cols = list(cols)
    return (prepared.groupBy("movie_title")
                    .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_id")).alias("_f"))
                    .select("movie_title", *[F.col(f"_f.{c}").alias(c) for c in cols if c != "movie_title"]))


def counted_corrections(wrong: DataFrame, classes=preset.CLASSES, by=()):
    """(counted, quarantined).

    counted: (by, movie_title normalised, main_genre, n) for entries naming one
    of the classes exactly; quarantined: the other entries with a reason.
    """
    valid = F.col("correct_genre").isin(*classes)
    counted = (wrong.where(valid & F.col("movie_title").isNotNull())
                    .groupBy(*by, txt.normalize_title(F.col("movie_title")).alias("movie_title"),
                             F.col("correct_genre").alias("main_genre"))
                    .agg(F.count(F.lit(1)).alias("n")))
    quarantined = wrong.where(~F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.concat(F.lit("unknown genre: "), F.coalesce(F.col("correct_genre"), F.lit("NULL"))))
    return counted, quarantined


def matched_counts(prepared: DataFrame, counted: DataFrame, film_cols=("row_id", "main_genre")) -> DataFrame:
    """Counted corrections joined to the first film of their title.

    Both sides are one row per title (or title and genre), so the join is
    free of the verdict log's skew. The film's own genre comes back as
    old_genre, its other columns under their names.
    """
    cols = ["movie_title", *film_cols]
    firsts = first_film_by_title(prepared, cols).withColumnRenamed("main_genre", "old_genre")
    return counted.join(firsts, "movie_title")


def match_corrections(prepared: DataFrame, counted: DataFrame) -> DataFrame:
    """(row_id, movie_title, old_genre, main_genre): one row per matched entry of counted_corrections."""
    m = matched_counts(prepared, counted)
    rows = expand_range(m.withColumn("_s", F.lit(1)), "_s", "n", "_i")
    return rows.select("row_id", "movie_title", "old_genre", "main_genre")


def correction_copies(prepared: DataFrame, counted: DataFrame, copies: int = preset.CORRECTION_COPIES,
                      film_cols=("row_id", "main_genre")) -> DataFrame:
    """copies rows per matched entry, numbered copy_no 1, 2, ... per row_id.

    Copy numbers are assigned per (row_id, genre) block: a window over a
    film's few genre blocks gives each block its first number.
    """
    m = matched_counts(prepared, counted, film_cols).withColumn("_k", F.col("n") * copies)
    w = Window.partitionBy("row_id").orderBy("main_genre")
    m = m.withColumn("_start", F.coalesce(F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
    rows = expand_range(m, "_start", "_k", "copy_no")
    return rows.withColumn("copy_no", F.col("copy_no").cast("int")).drop("_k", "_start", "n", "old_genre")


def upweight_union(prepared: DataFrame, counted: DataFrame, copies: int = preset.CORRECTION_COPIES,
                   cols=None) -> DataFrame:
    """Every prepared row (copy_no 0, own genre) plus the relabelled copies.

    Copies carry the original row's columns (cols, default all prepared
    columns) with main_genre and label from the correction.
    """
    cols = list(cols or prepared.columns)
    film_cols = [c for c in cols if c not in ("movie_title", "copy_no", "label")]
    cp = correction_copies(prepared, counted, copies, film_cols)
    cp = cp.withColumn("label", lab.encode_label(F.col("main_genre")))
    return prepared.select(*cols).unionByName(cp.select(*cols))


def misdirected_corrections(prepared: DataFrame, verdicts: DataFrame, classes=preset.CLASSES) -> DataFrame:
    """Corrections that reach the first film of their title, though real_genre tells that the user judged another one.

    (title, real_genre, row_id, main_genre, meant_row_id, n_meant, n_corrections):
    the film corrected, the first film that has the title and real_genre, how
    many have both, and the number of such corrections. Films and verdicts
    are counted per title and genre before they are joined, so neither a
    common title nor a much judged film gathers rows.
    """
    genres = prepared.groupBy(F.col("movie_title").alias("title"), F.col("main_genre").alias("real_genre")).agg(
        F.min("row_id").alias("meant_row_id"), F.count(F.lit(1)).alias("n_meant"))
    firsts = genres.groupBy("title").agg(F.min("meant_row_id").alias("row_id"), F.min_by("real_genre", "meant_row_id").alias("main_genre"))
    counted = (wrong_feedback(verdicts).where(F.col("correct_genre").isin(*classes) & F.col("real_genre").isNotNull())
               .groupBy(txt.normalize_title(F.col("movie_title")).alias("title"), "real_genre").agg(F.count(F.lit(1)).alias("n_corrections")))
    return counted.join(firsts, "title").where("real_genre != main_genre").join(genres, ["title", "real_genre"]).select(
        "title", "real_genre", "row_id", "main_genre", "meant_row_id", "n_meant", "n_corrections")


def final_genre(feedback: DataFrame) -> Column:
    """The genre the user settled on: the trimmed correct_genre, or the trimmed
    real_genre when none was named."""
    cg = txt.trimmed(F.col("correct_genre"))
    return F.when(F.coalesce(F.length(cg) > 0, F.lit(False)), cg).otherwise(txt.trimmed(F.col("real_genre")))


def title_rejections(feedback: DataFrame) -> DataFrame:
    """Per normalised title: verdicts, rejections, rejection rate, and how often
    each model's shown genre differed from the user's final genre.

    One aggregation; the hot title's rows are combined map-side.
    """
    rejected = F.coalesce(F.lower(txt.trimmed(F.col("correct"))) == "false", F.lit(False))
    target = final_genre(feedback)
    nb_miss = ~F.coalesce(txt.trimmed(F.col("nb_pred")) == target, F.lit(False))
    bert_miss = ~F.coalesce(txt.trimmed(F.col("bert_pred")) == target, F.lit(False))
    agg = (feedback.where(F.col("movie_title").isNotNull())
                   .groupBy(txt.normalize_title(F.col("movie_title")).alias("title"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(rejected).alias("n_rejected"),
                        F.count_if(nb_miss).alias("nb_missed"), F.count_if(bert_miss).alias("bert_missed")))
    return agg.withColumn("rejection_rate", F.col("n_rejected") / F.col("n"))


def verdict_confusion(feedback: DataFrame, classes=preset.CLASSES) -> DataFrame:
    """(model, shown, final, n): how each model's shown genre relates to the
    user's final genre over the whole verdict log, dense over the classes and
    'other', which holds every other value and none."""
    def named(genre: Column) -> Column:
        return F.when(genre.isin(*classes), genre).otherwise("other")

    classes_and_other = (*classes, "other")
    recs = F.array(F.struct(F.lit("nb").alias("model"), named(txt.trimmed(F.col("nb_pred"))).alias("shown")),
                   F.struct(F.lit("bert").alias("model"), named(txt.trimmed(F.col("bert_pred"))).alias("shown")))
    long = feedback.select(named(final_genre(feedback)).alias("final"), F.inline(recs))
    counts = long.groupBy("model", "shown", "final").agg(F.count(F.lit(1)).alias("n"))
    spark = feedback.sparkSession
    grid = spark.createDataFrame([(m, a, b) for m in ("nb", "bert") for a in classes_and_other for b in classes_and_other],
                                 "model string, shown string, final string")
    return (grid.join(counts, ["model", "shown", "final"], "left")
             .select("model", "shown", "final", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
