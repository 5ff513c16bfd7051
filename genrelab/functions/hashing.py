"""Seeded row hashes that order rows for repeatable sampling.

The hash depends only on the seed, a purpose string and the row key, so the
same input and seed pick the same rows under any partitioning. Each sampling
step uses its own purpose, so it does not favour the rows an earlier step
favoured.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(seed: int, purpose: str, *keys: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) for k in keys])
