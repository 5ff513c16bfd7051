"""Quality rules: counts within each text, and lines that too many documents of a host repeat."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, ascii_lower, let, read_table, stored, words_of

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_DOCS = 20
LEAST_LEFT_SHARE = 0.3


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW_WORDS words that the text has twice or more."""
    def covered(starts: Column) -> Column:  # of windows that begin at these sorted places
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:  # sorted by hash, so equal ones are neighbours
        twice = F.filter(windows, lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
                         | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda w: w["place"])), covered)

    def from_windows(windows: Column) -> Column:  # few texts repeat any, and only those are sorted
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, repeated))

    def from_hashes(hashes: Column) -> Column:  # the last windows are shorter, each by another length, so they equal none
        return let(F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW_WORDS)])), from_windows)

    return let(F.transform(words, lambda word: F.xxhash64(word)), from_hashes)


def text_counts(docs: DataFrame) -> DataFrame:
    """For each row its counts, and the distinct lines with a word: hash and length of the normalised line."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    normal = lambda line: F.lower(F.btrim(line, F.lit(SPACE)))
    in_words = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    in_lines = let(lines, lambda some: F.struct(
        (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        F.array_distinct(F.transform(F.transform(some, normal), lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")))).alias("lines")))
    return docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), in_words.alias("in_words"), in_lines.alias("in_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols")).select(
        "doc_id", "source", "text_hash", "in_words.*", "n_symbols", "in_lines.*")


def frequent_lines(lines: DataFrame, most_docs: int) -> DataFrame:
    """(host, frequent, first_doc): lines in more than most_docs documents of a host, and the least doc_id that has each."""
    counted = lines.groupBy(F.col("source").alias("host"), F.col("line").alias("frequent")).agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc"))
    return counted.where(F.col("docs") > most_docs).drop("docs")


def judge_quality(docs: DataFrame, most_docs: int = MOST_DOCS, least_left: float = LEAST_LEFT_SHARE) -> DataFrame:
    """Counts and a verdict for each row of docs (doc_id, text, source as the host).

    A line is boilerplate in a host if more than most_docs of its documents
    hold it, white space at its ends and the case of A-Z aside. Such lines are
    taken out of every document of the host but the first that has them, so
    nothing is lost altogether. A
    document is depleted when less than least_left of its characters are
    left; each distinct line counts once. Depleted documents are rejected, as
    are texts too short or repetitive.

    NULL and empty texts have no words and are rejected. A NULL source is a
    host of its own. Repeated rows each count, and each get a result. An
    empty table gives no rows.
    """
    counts = stored(text_counts(docs))
    lines = counts.select("doc_id", "text_hash", "source", F.inline("lines"))
    frequent = frequent_lines(lines, most_docs)
    removed = (lines.join(frequent, lines["source"].eqNullSafe(frequent["host"]) & (lines["line"] == frequent["frequent"]))
               .where(~F.col("doc_id").eqNullSafe(F.col("first_doc"))).dropDuplicates(["doc_id", "text_hash", "source", "line"])
               .groupBy(F.col("doc_id").alias("from_doc"), F.col("text_hash").alias("from_text"), F.col("source").alias("from_source"))
               .agg(F.sum("chars").alias("removed"), F.count(F.lit(1)).alias("n_removed_lines")))
    same = counts["doc_id"].eqNullSafe(removed["from_doc"]) & (counts["text_hash"] == removed["from_text"]) & counts["source"].eqNullSafe(removed["from_source"])
    in_lines = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce(in_lines - F.col("removed") < least_left * in_lines, F.lit(False))
    return counts.join(removed, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"), F.coalesce("n_removed_lines", F.lit(0)).alias("n_removed_lines"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; its source stands for the host."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
