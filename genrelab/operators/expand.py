"""Turn counted rows back into repeated rows without a hot task.

Corrections are counted per (title, genre) before any join, so a title that
draws a tenth of all verdicts costs one row in the shuffle. Expanding such a
count back into rows is split into chunks, and the chunks are spread over
tasks before each one is expanded, so no single task generates them all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000


def expand_range(df: DataFrame, start: str, count: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """One output row per value out = start, start+1, ..., start+count-1 of each input row."""
    n = F.col(count).cast("long")
    chunks = df.where(n > 0).withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    # A hash of (row content, chunk) spreads a large count's chunks over tasks.
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_c")))
    lo = F.col(start).cast("long") + F.col("_c") * chunk
    hi = F.least(lo + chunk, F.col(start).cast("long") + n) - 1
    return chunks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_c")
