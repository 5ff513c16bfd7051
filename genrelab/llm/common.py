"""Steps that the corpus operators share: reading tables, storing intermediate results, ranking large groups."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir

SPACE = " \t\n\x0b\x0c\r"  # the characters that separate words
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RANK_BUCKETS = 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """df written once to the shared working folder and read back.

    Later steps read the result instead of computing it again, also after an
    executor is lost. Compressed Parquet takes far less room than an RDD
    checkpoint, and readers load only the columns they need.
    """
    path = f"{work_dir(df.sparkSession)}/genrelab/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are. lower() is far faster, and the same for ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]"), "")


def let(value: Column, body) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def rank_in_group(df: DataFrame, keys: list[str], order: list[str], rank: str) -> DataFrame:
    """Adds the exact place (from 0) of each row within its group.

    A group may hold most of the table, so no task ever sorts a whole group.
    Rows are dealt to buckets by a hash of the order columns; a bucket's
    place in the group follows from the bucket counts, and only the rows of
    one bucket are ranked together. Ranks run by bucket, then by the order
    columns, and don't depend on partitioning.
    """
    dealt = df.withColumn("rank_bucket", F.pmod(F.xxhash64(*order), F.lit(RANK_BUCKETS)).cast("int"))
    cells = dealt.groupBy(*keys, "rank_bucket").agg(F.count(F.lit(1)).alias("rank_n"))
    before = Window.partitionBy(*keys).orderBy("rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        *[F.col(k).alias(f"rank_{k}") for k in keys], F.col("rank_bucket").alias("rank_cell"),
        F.coalesce(F.sum("rank_n").over(before), F.lit(0)).alias("rank_start"))
    same = F.col("rank_bucket") == F.col("rank_cell")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"rank_{k}"))
    own = Window.partitionBy(*keys, "rank_bucket").orderBy(*order)
    return (dealt.join(starts, same)
            .withColumn(rank, F.col("rank_start") + F.row_number().over(own) - 1)
            .drop("rank_bucket", "rank_cell", "rank_start", *[f"rank_{k}" for k in keys]))


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left", total: int | None = None) -> DataFrame:
    """rows joined with groups, which has one row for each key and in n how many of all rows have it.

    Of the keys that more than a thousandth of all rows have there are fewer
    than a thousand. These are broadcast, so that their rows stay where they
    are, and all other rows are shuffled in small groups. n is dropped. total
    is how many rows n counts, where that isn't rows.
    """
    hot = F.broadcast(groups.where(F.col("n") * 1000 > (rows.count() if total is None else total)).drop("n"))
    cold = rows.join(hot.select(*keys), keys, "left_anti").join(groups.drop("n"), keys, how)
    return rows.join(hot, keys).unionByName(cold)
