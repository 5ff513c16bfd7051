"""Dropping lines that many documents repeat, kept reversible by exact references behind cuckoo filters.

A LineIndex holds one exact reference for each line key and document, and
cuckoo filters of the keys that enough documents hold. The filters are cut
into shards by key. A lookup asks the filters first, and only keys that may be
repeated go on to the exact references. Unlike a Bloom filter, a cuckoo filter
also forgets keys, so documents can be taken out again and lines that are no
longer repeated come back.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, ascii_lower, join_counted, let, read_table, stored

LEAST_DOCS = 3
LEAST_CHARS = 20
SHARDS = 256  # at least; there are more where these would fill up
SHARD_KEYS = 100_000  # about three quarters of a filter's places
_SLOTS, _BUCKETS, _KICKS = 4, 1 << 15, 500
_ADD, _REMOVE, _ASK = 1, 2, 3


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints: it may find a key that was never added, but misses none.

    When a key finds no place the filter is full; from then on it finds every
    key, and the exact references alone decide.
    """

    def __init__(self, table: bytes | None = None):
        self.full = table == b""
        self.table = np.frombuffer(table, "<u2").reshape(_BUCKETS, _SLOTS).copy() if table else np.zeros((_BUCKETS, _SLOTS), "<u2")

    def to_bytes(self) -> bytes:
        return b"" if self.full else self.table.tobytes()

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys >> np.uint64(16)).astype(np.int64) % _BUCKETS
        return mark, first, first ^ (mark * 0x5BD1 % _BUCKETS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(keys), bool)
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def _fill(self, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Puts marks where their buckets have free slots, and says which found none."""
        order = np.argsort(at, kind="stable")
        bucket = at[order]
        nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)  # among the marks for the same bucket
        taken = self.table[bucket] != 0
        fits = nth < _SLOTS - taken.sum(axis=1)
        slot = np.argsort(taken, axis=1, kind="stable")[fits, nth[fits]]
        self.table[bucket[fits], slot] = mark[order[fits]]
        return order[~fits]

    def add(self, keys: np.ndarray) -> None:
        mark, first, second = self._places(keys)
        left = self._fill(mark, first)
        left = left[self._fill(mark[left], second[left])]
        for mark, at in zip(mark[left].tolist(), second[left].tolist()):
            for kick in range(_KICKS):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
                slot = kick % _SLOTS
                mark, self.table[at, slot] = int(self.table[at, slot]), mark
                at ^= mark * 0x5BD1 % _BUCKETS
            else:
                self.full = True
                return

    def remove(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for at in (first, second):
                slots = np.flatnonzero(self.table[at] == mark)
                if len(slots):
                    self.table[at, slots[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """references: (key, check, doc_id), one row for each line key and document. filters: (shard, filter), for the given number of repeated keys."""

    references: DataFrame
    filters: DataFrame
    repeated: int = 0
    shards: int = SHARDS
    least_docs: int = LEAST_DOCS
    least_chars: int = LEAST_CHARS


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def document_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, text_hash, place, key, check): where the texts have lines whose key has at least least_chars characters."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(lines, _key).alias("lines"))  # one hash for a text, not for each line
    found = texts.select("doc_id", "text_hash", F.posexplode_outer("lines").alias("place", "line"))  # a text has at least one line
    return found.where(F.char_length("line") >= least_chars).select(
        "doc_id", "text_hash", "place", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"))


def _run_filters(filters: DataFrame, keys: DataFrame, kind: str, shards: int) -> DataFrame:
    """Adds, removes or asks for keys (key, check, action) in the filter of their shard.

    Each shard's filter comes first and its keys stream past it, so a task
    holds one filter however many keys there are. Returns the changed filters
    (kind 'filters') or the keys found (kind 'keys').
    """
    shard = F.pmod(F.col("check"), F.lit(shards)).cast("int")
    rows = keys.select(shard.alias("shard"), "key", "check", "action", F.lit(None).cast("binary").alias("filter")).unionByName(
        filters.select("shard", F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"), F.lit(0).alias("action"), "filter"))

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, cuckoo = None, CuckooFilter()
        for frame in frames:
            for (shard, action), part in frame.groupby(["shard", "action"], sort=True):
                if shard != current:
                    if current is not None and kind == "filters":
                        yield pd.DataFrame({"shard": [current], "filter": [cuckoo.to_bytes()]})
                    current, cuckoo = shard, CuckooFilter()
                keys = part["key"].to_numpy()
                if action == 0:
                    cuckoo = CuckooFilter(part["filter"].iloc[0])
                elif action == _ADD:
                    cuckoo.add(keys)
                elif action == _REMOVE and not cuckoo.full:
                    cuckoo.remove(keys)
                elif action == _ASK:
                    yield part.loc[cuckoo.find(keys), ["key", "check"]]
        if current is not None and kind == "filters":
            yield pd.DataFrame({"shard": [current], "filter": [cuckoo.to_bytes()]})

    schema = "shard int, filter binary" if kind == "filters" else "key long, check long"
    return rows.repartition("shard").sortWithinPartitions("shard", "action").mapInPandas(work, schema)


def empty_index(spark: SparkSession, doc_id_type: str = "bigint", least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> LineIndex:
    return LineIndex(spark.createDataFrame([], f"key long, check long, doc_id {doc_id_type}"),
                     spark.createDataFrame([], "shard int, filter binary"), least_docs=least_docs, least_chars=least_chars)


def _reindexed(index: LineIndex, references: DataFrame, changed: DataFrame) -> LineIndex:
    """The index over new references, of which the changed ones (key, check, doc_id, change 1 or -1) are known."""
    changes = changed.groupBy("key", "check").agg(F.sum("change").alias("change"))
    counts = references.join(changes.select("key", "check"), ["key", "check"], "left_semi").groupBy("key", "check").agg(F.count(F.lit(1)).alias("n"))
    moved = changes.join(counts, ["key", "check"], "left").select("key", "check", F.coalesce("n", F.lit(0)).alias("now"), "change")
    now, then = F.col("now") >= index.least_docs, F.col("now") - F.col("change") >= index.least_docs
    actions = stored(moved.where(now != then).select("key", "check", F.when(now, _ADD).otherwise(_REMOVE).alias("action")))
    repeated = index.repeated + (actions.agg(F.sum(F.when(F.col("action") == _ADD, 1).otherwise(-1))).first()[0] or 0)
    filters, shards = index.filters, index.shards
    if repeated <= shards * SHARD_KEYS:
        filters = stored(_run_filters(filters, actions, "filters", shards))
    while repeated > shards * SHARD_KEYS or not filters.where(F.octet_length("filter") == 0).isEmpty():
        # Too many keys for the filters, or for one of them: all are built anew, from the exact references, with more shards.
        shards *= 2
        if repeated <= shards * SHARD_KEYS:
            held = references.groupBy("key", "check").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= index.least_docs)
            filters = stored(_run_filters(filters.where("false"), held.select("key", "check", F.lit(_ADD).alias("action")), "filters", shards))
    return LineIndex(references, filters, repeated, shards, index.least_docs, index.least_chars)


def insert_documents(index: LineIndex, lines: DataFrame) -> LineIndex:
    """The index with the lines (document_lines) of further documents; lines it already has for a doc_id don't count twice."""
    new = lines.select("key", "check", "doc_id").distinct()
    had = index.references
    if not had.isEmpty():
        same = (new["key"] == had["key"]) & (new["check"] == had["check"]) & new["doc_id"].eqNullSafe(had["doc_id"])
        new = new.join(had, same, "left_anti")
    new = stored(new)
    return _reindexed(index, new if had.isEmpty() else had.unionByName(new), new.withColumn("change", F.lit(1)))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in doc_ids (doc_id) had never been inserted."""
    had = index.references
    gone = doc_ids.select(F.col("doc_id").alias("gone_id")).distinct()
    same = had["doc_id"].eqNullSafe(gone["gone_id"])
    return _reindexed(index, stored(had.join(gone, same, "left_anti")),
                      had.join(gone, same, "left_semi").withColumn("change", F.lit(-1)))


def repeated_lines(index: LineIndex, lines: DataFrame) -> DataFrame:
    """(key, check, n, keeper) of the given lines that at least least_docs documents hold; keeper is the largest doc_id, n their number."""
    asked = lines.select("key", "check", F.lit(_ASK).alias("action")).distinct()
    maybe = _run_filters(index.filters, asked, "keys", index.shards)
    held = index.references.join(maybe, ["key", "check"], "left_semi").groupBy("key", "check")
    return held.agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= index.least_docs)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, lines: DataFrame | None = None) -> DataFrame:
    """(doc, text, n_lines, n_dropped) for each row of docs: doc is the row itself, text what is left of its text.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Lines whose key is long enough and held by enough documents
    of the index go, except in the largest doc_id that holds the key. The
    lines left are joined as they were. A NULL or empty text is one empty
    line. Rows that share a doc_id count as one document, and rows with a
    NULL doc_id as one that keeps a line only if no other document has it.
    An empty table gives no rows.
    """
    lines = document_lines(docs, index.least_chars) if lines is None else lines
    found = stored(repeated_lines(index, lines))
    gone = (join_counted(lines, found, ["key", "check"], "inner", index.references.count()).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
            .agg(F.collect_set("place").alias("gone")))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(gone, rows["doc_id"].eqNullSafe(gone["gone_id"]) & (rows["text_hash"] == gone["gone_hash"]), "left")
    text = F.coalesce("doc.text", F.lit(""))
    kept = let(F.split(text, "\n", -1), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone")), lambda i: F.get(all_lines, i)), "\n"))
    return joined.select("doc", F.when(F.col("gone").isNull(), text).otherwise(kept).alias("text"),
                         (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """drop_repeated_lines with an index of docs themselves."""
    lines = stored(document_lines(docs, LEAST_CHARS))
    empty = empty_index(docs.sparkSession, docs.schema["doc_id"].dataType.simpleString())
    return drop_repeated_lines(docs, insert_documents(empty, lines), lines)


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many lines it had and lost to other documents, and a checksum of the text left."""
    found = deduplicated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
