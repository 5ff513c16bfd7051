"""Clean, label and derive: raw films to the prepared training table.

All steps are narrow (no shuffle): one scan, filters that reach the Parquet
reader, and one projection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions import features as feat
from ..functions import labels as lab
from ..functions import text as txt


def drop_incomplete(films: DataFrame, required=preset.SOURCE_COLUMNS) -> DataFrame:
    """Rows with every required column present (empty text counts as present)."""
    return films.dropna(how="any", subset=list(required))


def filter_positive(films: DataFrame, cols=("budget", "gross")) -> DataFrame:
    """Rows whose money columns are all positive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return films.where(cond)


def assign_label(films: DataFrame, col: str = "genres", targets=None) -> DataFrame:
    """Adds main_genre and drops rows whose genre list has no target genre."""
    return films.withColumn("main_genre", lab.main_genre(F.col(col), targets)).where(F.col("main_genre").isNotNull())


def encode_label(df: DataFrame, classes=preset.CLASSES, col: str = "main_genre") -> DataFrame:
    return df.withColumn("label", lab.encode_label(F.col(col), classes))


def engineer_only(films: DataFrame, as_of_year: int = preset.AS_OF_YEAR) -> DataFrame:
    """row_id and the twenty features."""
    cols = feat.feature_columns(as_of_year)
    return films.select("row_id", *[c.alias(n) for n, c in cols.items()])


PREPARED_COLUMNS = ("row_id", "copy_no", "movie_title", "main_genre", "label", "text") + preset.FEATURES


def prepare(films: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Raw films -> one prepared row per usable film (copy_no 0).

    Drops incomplete and non-positive rows, labels the genre, builds the text
    from the raw title, normalises the title, encodes the label and derives
    the twenty features. Repeated titles stay separate rows. With keep_raw the
    raw source columns are carried along (for display cards).
    """
    df = assign_label(filter_positive(drop_incomplete(films)))
    df = df.withColumns({
        "copy_no": F.lit(0).cast("int"),
        "text": txt.build_text(F.col("movie_title"), F.col("plot_keywords")),
        "label": lab.encode_label(F.col("main_genre")),
        **feat.feature_columns(),
    })
    df = df.withColumn("raw_title", F.col("movie_title")).withColumn(
        "movie_title", txt.normalize_title(F.col("movie_title")))
    cols = list(PREPARED_COLUMNS)
    if keep_raw:
        cols += ["raw_title", "genres", "plot_keywords", "content_rating", "budget", "gross", "title_year"]
    return df.select(*cols)
