"""Exact per-group quantiles from sketches, without gathering a group into one task.

One pass builds a mergeable sketch of each group, which brackets the wanted
order statistics between two values. A second pass counts equal values inside
the brackets; all values between two brackets are one row, so only a small
share of the table is shuffled. The rows left are range-partitioned over the
cluster, and the counts of the parts tell which part holds each wanted rank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .common import small_table

SKETCH_SIZE = 4096  # ranks are off by about 0.001 of a group
MARGINS = (0.004, 0.05, 1.0)  # how far a bracket reaches to either side, as a share of the group; the last one holds all


def _brackets(values: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Per group: n, and for each margin m and probability i the values low_m_i and high_m_i around the quantile.

    A bracket holds at least a few values, so those of small groups hold all.
    """
    sketches = values.groupBy(*keys).agg(F.kll_sketch_agg_double("_x", F.lit(SKETCH_SIZE)).alias("_sketch"), F.count("_x").alias("_n"))

    def at(rank: float) -> Column:
        return F.kll_sketch_get_quantile_double("_sketch", F.lit(min(1.0, max(0.0, rank))))

    edges = []
    for m, margin in enumerate(MARGINS):
        few = F.col("_n") * margin < 10
        for i, p in enumerate(probs):
            edges += [F.when(~few, at(p - margin)).otherwise(at(0.0)).alias(f"_low_{m}_{i}"),
                      F.when(~few, at(p + margin)).otherwise(at(1.0)).alias(f"_high_{m}_{i}")]
    return small_table(sketches.select(*keys, *edges))


def _condensed(values: DataFrame, brackets: DataFrame, keys: list[str], m: int, n_probs: int) -> DataFrame:
    """(keys, _x, _top, _rows): one row for each value inside a bracket, and one from _x to _top for all values between two brackets."""
    placed = values.join(F.broadcast(brackets), keys)
    inside, gap = F.lit(False), F.lit(0)
    for i in range(n_probs):
        inside = inside | F.col("_x").between(F.col(f"_low_{m}_{i}"), F.col(f"_high_{m}_{i}"))
        gap = gap + (F.col("_x") > F.col(f"_high_{m}_{i}")).cast("int")
    cells = placed.select(*keys, "_x", F.when(inside, F.col("_x")).alias("_value"), F.when(~inside, gap).alias("_gap"))
    return cells.groupBy(*keys, "_value", "_gap").agg(
        F.min("_x").alias("_x"), F.max("_x").alias("_top"), F.count(F.lit(1)).alias("_rows")).drop("_value", "_gap")


def _located(cells: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Per group: n, the quantiles q_i, and whether each wanted rank fell on a single value (_exact)."""
    parted = cells.repartitionByRange(*keys, "_x").withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)

    def rows_before(w):
        return F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def holds(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))

    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = [(F.floor(at), F.least(F.floor(at) + 1, F.col("n") - 1)) for at in places]
    wanted = F.lit(False)
    for low, high in ranks:
        wanted = wanted | holds(low) | holds(high)
    parts = parted.groupBy(*keys, "_part").agg(F.sum("_rows").alias("_rows")).select(
        *keys, "_part", "_rows", rows_before(group.orderBy("_part")).alias("_before"), F.sum("_rows").over(group).alias("n"))
    # At most two parts per group and probability.
    hit = parts.where(wanted).select(*keys, "_part", "n", F.col("_before").alias("_start"))
    numbered = parted.join(F.broadcast(hit), [*keys, "_part"]).withColumn(
        "_before", F.col("_start") + rows_before(Window.partitionBy(*keys, "_part").orderBy("_x")))
    found = numbered.where(wanted).groupBy(*keys, "n").agg(F.bool_and(F.col("_x") == F.col("_top")).alias("_exact"), *[
        F.max(F.when(holds(rank), F.col("_x"))).alias(f"_{side}{i}")
        for i, pair in enumerate(ranks) for side, rank in zip(("low", "high"), pair)])
    return found.select(*keys, "n", "_exact", *[
        (F.col(f"_low{i}") + (at - F.floor(at)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i, at in enumerate(places)])


def exact_quantiles(df: DataFrame, keys, value: str, probs) -> DataFrame:
    """Per group of keys: n and q_i (i indexing probs), linear interpolation.

    The quantile at p is x[k] + (pos - k) * (x[k+1] - x[k]) with pos = (n-1)p,
    k = floor(pos), ranks 0-based over the group's non-NULL values sorted.
    Groups are few (genres, features); a group may hold any number of rows.
    Should a sketch be off by more than its bracket, wider ones are tried.
    """
    keys, probs = list(keys), [float(p) for p in probs]
    work_dir(df.sparkSession)  # makes sure checkpoints have a home
    values = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    brackets = _brackets(values, keys, probs)
    for m in range(len(MARGINS)):
        found = small_table(_located(_condensed(values, brackets, keys, m, len(probs)), keys, probs))
        if found.where(~F.col("_exact")).isEmpty():
            break
    return found.drop("_exact")
