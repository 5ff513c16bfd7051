"""Small helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round half up on the decimal shift; the same formula the reports rank by."""
    scale = float(10 ** digits)
    return F.floor(c * scale + 0.5) / scale


def unpivot(df: DataFrame, ids, cols, var: str = "feature", val: str = "value") -> DataFrame:
    """Wide feature columns -> long (ids..., feature, value) rows."""
    return df.unpivot(list(ids), list(cols), var, val)


def feature_position(features) -> Column:
    """1-based place of F.col('feature') in the fixed feature order."""
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int")


def small_table(df: DataFrame) -> DataFrame:
    """Run df once and continue from its rows.

    Only for tables whose size follows from classes, features and hash
    buckets, never from the number of films: later steps may read and
    broadcast them freely, and their source is scanned a single time.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
