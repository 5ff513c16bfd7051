"""From an exported attention table to ranked, whole-word explanations.

Every step is keyed by film: per-film groups are bounded by the model's
sequence length, so windows over a film never grow with the data. Pooling
and decoding both aggregate on (row_id, position) and so share one hash
partitioning for their join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset

SPECIAL = (preset.CLS_TOKEN, preset.SEP_TOKEN, preset.PAD_TOKEN)


def last_layers(attn: DataFrame, n: int = 4):
    """The n largest layer numbers present (a tiny distinct aggregate)."""
    rows = attn.select("layer").distinct().orderBy(F.desc("layer")).limit(n).collect()
    return [r["layer"] for r in rows]


def pool_attention(attn: DataFrame, layers) -> DataFrame:
    """(row_id, pos, score): mean weight from position 0 over the given layers and all heads.

    Exact copies of a (layer, head) weight count once: each position keeps the
    set of its (layer, head, weight) entries, at most layers x heads long.
    """
    sel = attn.where((F.col("query_pos") == 0) & F.col("layer").isin(*layers))
    g = sel.groupBy("row_id", F.col("key_pos").alias("pos")).agg(
        F.collect_set(F.struct("layer", "head", "weight")).alias("_s"))
    total = F.aggregate(F.col("_s"), F.lit(0.0), lambda a, s: a + s["weight"])
    return g.select("row_id", F.col("pos").cast("int"), (total / F.size("_s")).alias("score"))


def decode_tokens(attn: DataFrame, wordpieces: DataFrame) -> DataFrame:
    """(row_id, pos, token): the word piece at each exported position (NULL if unknown)."""
    ids = attn.groupBy("row_id", F.col("key_pos").alias("pos")).agg(F.min("token_id").alias("token_id"))
    # The vocabulary is a file-backed table: the planner broadcasts it when its
    # size is under the broadcast threshold and shuffles otherwise.
    return ids.join(wordpieces, "token_id", "left").select("row_id", F.col("pos").cast("int"), "token")


def scored_tokens(attn: DataFrame, wordpieces: DataFrame, layers) -> DataFrame:
    """(row_id, pos, score, token) in one aggregation over the export.

    Pooling and decoding share a single scan and a single shuffle on
    (row_id, position); positions without pooled weights are left out.
    """
    cond = (F.col("query_pos") == 0) & F.col("layer").isin(*layers)
    g = attn.groupBy("row_id", F.col("key_pos").alias("pos")).agg(
        F.collect_set(F.when(cond, F.struct("layer", "head", "weight"))).alias("_s"),
        F.min("token_id").alias("token_id"))
    g = g.where(F.size("_s") > 0)
    total = F.aggregate(F.col("_s"), F.lit(0.0), lambda a, s: a + s["weight"])
    return g.join(wordpieces, "token_id", "left").select(
        "row_id", F.col("pos").cast("int"), (total / F.size("_s")).alias("score"), "token")


def merge_subwords(scored: DataFrame) -> DataFrame:
    """(row_id, word_pos, word, score): pieces joined into words, scores averaged.

    Specials ([CLS], [SEP], [PAD]) are skipped; a '##' piece continues the
    current word (or starts one); any other piece starts a new word.
    """
    t = scored.where(~F.coalesce(F.col("token").isin(*SPECIAL), F.lit(False)))
    cont = F.coalesce(F.col("token").startswith("##"), F.lit(False))
    w = Window.partitionBy("row_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_word", F.sum(F.when(cont, 0).otherwise(1)).over(w))
    t = t.withColumn("_piece", F.when(cont, F.substring(F.col("token"), 3, 1 << 20)).otherwise(F.col("token")))
    words = t.groupBy("row_id", "_word").agg(
        F.sort_array(F.collect_list(F.struct("pos", "_piece"))).alias("_ps"), F.avg("score").alias("score"))
    words = words.withColumn("word", F.array_join(F.transform("_ps", lambda s: s["_piece"]), ""))
    wp = Window.partitionBy("row_id").orderBy("_word")
    return words.select("row_id", F.row_number().over(wp).cast("int").alias("word_pos"), "word", "score")


def normalize_word_scores(words: DataFrame) -> DataFrame:
    """Adds weight = score / the film's best word score (or / 1e-9 when that is 0)."""
    best = F.max("score").over(Window.partitionBy("row_id"))
    return words.withColumn("weight", F.col("score") / F.when(best == 0, F.lit(1e-9)).otherwise(best))


def top_words(weighted: DataFrame, k: int = preset.TOP_WORDS) -> DataFrame:
    """(row_id, rank, word_pos, word, weight): k best words per film."""
    w = Window.partitionBy("row_id").orderBy(F.desc("weight"), "word_pos")
    return weighted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_tokens(scored: DataFrame, k: int = preset.TOP_WORDS) -> DataFrame:
    """(row_id, rank, pos, token, score, relative): k best whole-word pieces, unmerged."""
    t = scored.where(
        ~F.coalesce(F.col("token").isin(*SPECIAL) | F.col("token").startswith("##"), F.lit(False)))
    w = Window.partitionBy("row_id").orderBy(F.desc("score"), "pos")
    t = t.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    top = F.first("score").over(Window.partitionBy("row_id").orderBy("rank"))
    rel = F.when(top == 0, F.lit(0.0)).otherwise(F.col("score") / top)
    return t.select("row_id", "rank", "pos", "token", "score", rel.alias("relative"))
