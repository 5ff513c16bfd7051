"""Stored moments of a running model: one part for each batch of rows that it has learned from.

A part is written whole and can be written again with the same result. A
withdrawn batch keeps its part, marked as such, so it can be restored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = ("month date, original boolean, active boolean, class string, rows long, feature string, n double, total double, "
           "squares double, batch_key string")
FILMS, UNDATED = "films", "undated"


def batch_key(month) -> str:
    return UNDATED if month is None else month.isoformat()


def save_moments(moments: DataFrame, path: str, active: bool = True) -> None:
    """Writes moments (month, original, class_moments) under path; batches that are there already are replaced."""
    key = F.when(F.col("original"), FILMS).otherwise(F.coalesce(F.date_format("month", "yyyy-MM-dd"), F.lit(UNDATED)))
    (moments.select("month", "original", F.lit(active).alias("active"), "class", "rows", "feature", "n", "total", "squares", key.alias("batch_key"))
     .coalesce(1)  # classes x features rows for each batch
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_key").parquet(path))


def read_moments(spark: SparkSession, path: str, withdrawn: bool = False) -> DataFrame:
    """The moments of all batches in use, or of the withdrawn ones."""
    return spark.read.schema(_SCHEMA).parquet(path).where(F.col("active") != withdrawn)


def set_active(spark: SparkSession, path: str, month, active: bool) -> None:
    """Withdraws the batch of a month (None: undated corrections), or restores it. Only this batch's moments are read and written."""
    batch = read_moments(spark, path, withdrawn=active).where(F.col("batch_key") == batch_key(month))
    rows = spark.createDataFrame(batch.collect(), batch.schema)  # classes x features rows, read before they are replaced
    if not rows.isEmpty():
        save_moments(rows, path, active)
