"""Mixing sources to target weights by whole documents, with budgets met by subset sums."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import rank_in_group, read_table, stored, words_of

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SUMMED_WORDS = 50_000  # longer documents are placed before the sums of the others are tried, which bounds the memory


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to the budget, or next below it.

    From the longest length down, each takes its even share of most of the
    budget; a few times the longest length up to SUMMED_WORDS is left. A
    bounded knapsack over documents up to that length not taken yet fills the
    rest: bit s of a number says whether
    the sum s can be reached, and each step adds 1, 2, 4, ... documents of a
    length, as far as there are any.
    """
    order = np.argsort(-lengths)
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return taken
    summed = lengths <= SUMMED_WORDS
    even = max(0, budget - 4 * int(lengths[summed].max(initial=0)))
    seen = spent = 0
    for i in order:
        length, count = int(lengths[i]), int(counts[i])
        if length:
            seen += length * count
            taken[i] = min(count, (even * seen // total - spent) // length)
            spent += int(taken[i]) * length
    rest, steps, reached = budget - spent, [], 1
    within = (1 << (rest + 1)) - 1
    for i in order[summed[order]]:
        length, spare, n = int(lengths[i]), int(counts[i] - taken[i]), 1
        while 0 < length and spare and n * length <= rest and not reached >> rest & 1:
            n = min(n, spare)
            steps.append((i, n, reached))
            reached |= reached << n * length & within
            spare, n = spare - n, 2 * n
    at = reached.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def _targets(sources: DataFrame, weights: tuple, share: float, most: int) -> DataFrame:
    """Adds each source's target: shares by weight, with what is above most times a source's size shared again."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row for each source
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    sources = stored(sources.withColumn("weight", weight))
    cap = F.col("source_size") * most
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:  # the level only rises, and stays when no further source reaches its cap
        capped = cap <= F.lit(level) * F.col("weight")
        full, free = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        before, level = level, (wanted - (full or 0)) / free if free else level
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def row_hash(seed: int = 0) -> Column:
    """Orders documents at random, the same way each time, and tells apart rows that share a doc_id."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = TOTAL_SHARE, most_copies: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """(doc_id, row_hash, size, source_size, target, copies) for each row of docs.

    size is the number of words and row_hash the function of that name. Sources in order, NULL last, take the
    weights in turn and share `share` times the size of all documents; no
    source is taken more than most_copies times. Each source is taken whole
    as often as its target holds it, and the rest of the target is filled by
    documents chosen at random by the seed, so many of each length that
    their sizes sum to it. copies says how often the mix takes the row. Equal rows are chosen
    between at random. NULL and empty texts have size 0 and are taken as
    often as their source is taken whole. An empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
                               row_hash(seed).alias("row_hash")))
    by_length = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = _targets(by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                       weights, share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most_copies))).otherwise(0)
    sources = stored(sources.withColumn("whole", whole.cast("long")).select(
        F.col("source").alias("name"), "source_size", "target", "whole",
        F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long").alias("budget")))

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:  # one row for each length that a source has
        chosen = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["budget"].iloc[0]))
        return lengths[["name", "size"]].assign(chosen=chosen)

    kind = docs.schema["source"].dataType.simpleString()
    chosen = (by_length.join(sources, by_length["source"].eqNullSafe(sources["name"])).select("name", "size", "n", "budget")
              .groupBy("name").applyInPandas(choose, f"name {kind}, size long, chosen long"))
    plan = stored(chosen.alias("c").join(sources.alias("s"), F.col("c.name").eqNullSafe(F.col("s.name"))).select(
        F.col("c.name").alias("name"), F.col("c.size").alias("length"), "chosen", "source_size", "target", "whole"))
    ranked = rank_in_group(sized, ["source", "size"], ["row_hash", "doc_id"], "place")
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("length"))).select(
        "doc_id", "row_hash", "size", "source_size", "target",
        (F.col("whole") + (F.col("place") < F.col("chosen")).cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
