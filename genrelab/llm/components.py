"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _state(links: DataFrame) -> tuple:
    """A table of distinct links as two numbers that don't depend on row order."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _joined_to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the least node among the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    joined = pairs.join(least, F.col("node") == F.col("centre"))
    if larger_only:
        linked = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("root"))
    else:
        linked = joined.select(F.col("other").alias("node"), F.col("least").alias("root")).union(
            least.select(F.col("centre").alias("node"), F.col("least").alias("root")))
    return linked.where("node != root").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the component's least node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the least node it knows. Links turn
    into one star per component in a number of rounds that grows with the
    logarithm of the size, and their count never grows much. Minima are
    aggregated before rows move, and the join behind them has one row per
    node on one side, so a hub with very many links can be split over tasks.
    """
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = _state(links)
    while state[0]:
        both = links.select("node", F.col("root").alias("other")).union(
            links.select(F.col("root").alias("node"), F.col("node").alias("other")))
        large = _joined_to_least(both, larger_only=True)
        small = _joined_to_least(large.select("node", F.col("root").alias("other")), larger_only=False)
        links, before = stored(small), state
        state = _state(links)
        if state == before:
            break
    return links
