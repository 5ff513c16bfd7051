"""Films by title, stored so that a request for a few titles reads little of the table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as txt

PAGE_ROWS = 1000
#: Spark passes a longer list of values to the Parquet reader only as a range.
PUSHED_VALUES = 10


def write_catalogue(films: DataFrame, path: str, title: str = "movie_title") -> None:
    """Writes films sorted by title, in small pages with their least and greatest title, and with Bloom filters of the titles.

    Pages tell a reader where a title may be, the filters which titles are
    not there at all. An earlier catalogue at path is replaced.
    """
    (films.repartitionByRange(title).sortWithinPartitions(title).write.mode("overwrite")
          .option(f"parquet.bloom.filter.enabled#{title}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
          .option("parquet.page.row.count.limit", str(PAGE_ROWS)).parquet(path))


def find_titles(spark: SparkSession, path: str, titles: list[str], title: str = "movie_title") -> DataFrame:
    """The films of the catalogue with one of the titles, which are normalised first.

    For requests of up to some hundred titles; join a table of titles beyond
    that. No titles, or only unknown ones, give no rows.
    """
    films = spark.read.parquet(path)
    wanted = [txt.normalize_title(F.lit(t)) for t in sorted({t for t in titles if t is not None})]
    parts = [F.col(title).isin(*wanted[i:i + PUSHED_VALUES]) for i in range(0, len(wanted), PUSHED_VALUES)]
    return films.where(reduce(lambda a, b: a | b, parts, F.lit(False)))
