"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table, which is
written before the next stage reads it. All but the last keep the columns of
docs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrelab.llm import line_dedup, mixing, packing, simhash, toxicity
from genrelab.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below the rejection threshold, by a model fitted to the labels of docs."""
    scored = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return scored.where(F.col("score") < toxicity.REJECTED_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that at least three share but for the last of them. n_chars follows the text."""
    found = line_dedup.deduplicated(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id, and of several with that the one with the least hash."""
    row_hash = mixing.row_hash()
    # Rows that share or lack a doc_id are told apart by their hash; those without one come last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), row_hash.alias("hash"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.id").alias("kept_id"), F.col("doc_id.hash").alias("kept_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", row_hash.alias("row_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "row_hash"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id"), F.col("row_hash").alias("mixed_hash")).agg(
        F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", mixing.row_hash().alias("row_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("row_hash") == F.col("mixed_hash"))
    first = F.row_number().over(Window.partitionBy("doc_id", "row_hash").orderBy("doc_id"))  # equal rows share their copies
    once = rows.join(copies, same).withColumn("equal", first).where("equal = 1")
    return once.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the packed sequences."""
    return packing.packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
