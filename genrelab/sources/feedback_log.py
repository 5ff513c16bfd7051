"""The user-verdict log: an append-only folder of deliveries.

Each delivery is written to a folder of its own under _data, and one small
file under _commits, written last, makes it part of the log. So a write that
stopped midway is never read, and nothing depends on renaming folders, which
object stores do file by file. Appending a delivery again adds nothing.

Compaction writes many small deliveries as few large files and commits these
in place of the small ones. It deletes nothing: superseded_folders lists what
readers no longer need.
"""

import hashlib
import math
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as txt
from .store import path_exists
from .tables import FEEDBACK_SCHEMA, select_schema

COLUMNS = [f.name for f in FEEDBACK_SCHEMA.fields]
#: One entry for each delivery (replaces is NULL) and each compaction (delivery is NULL).
COMMIT_SCHEMA = "at long, delivery string, folder string, replaces array<string>"
FILE_BYTES = 128 * 1024 * 1024
_CSV = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}  # so that only an unquoted empty field is NULL
_CSV_EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _read(spark: SparkSession, paths: list[str], fmt: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], FEEDBACK_SCHEMA)
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = reader.options(**_CSV).csv(paths) if fmt == "csv" else reader.parquet(*paths)
    return select_schema(raw, FEEDBACK_SCHEMA, "feedback")


def _write(rows: DataFrame, path: str, fmt: str, by: tuple = ()) -> None:
    writer = rows.write.partitionBy(*by)
    writer.options(**_CSV_EXACT).csv(path) if fmt == "csv" else writer.parquet(path)


def commits_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}/_commits"


def folder_path(log_path: str, folder: str) -> str:
    return f"{log_path.rstrip('/')}/_data/{folder}"


def _commit(spark: SparkSession, log_path: str, entries: list[tuple]) -> None:
    """Makes (delivery, folder, replaces) entries part of the log, all at once: they are in one file."""
    rows = [(time.time_ns(), *e) for e in entries]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(f"{commits_path(log_path)}/{uuid.uuid4().hex}")


def _entries(spark: SparkSession, log_path: str) -> list:
    """All entries, oldest first. There is one for each delivery, however many rows it has."""
    if not path_exists(spark, commits_path(log_path)):
        if path_exists(spark, log_path):
            raise ValueError(f"{log_path} holds plain files: append them as the first delivery of a new log")
        return []
    found = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(commits_path(log_path)).collect()
    return sorted(found, key=lambda e: (e.at, e.folder))


def _deliveries(entries: list) -> dict[str, str]:
    """The folder of each delivery. Where two writers added one at once, the older entry counts."""
    found = {}
    for e in entries:
        if e.replaces is None:
            found.setdefault(e.delivery, e.folder)
    return found


def _live(entries: list) -> list[str]:
    """Folders that together hold each delivery once.

    A compaction counts only if all that it replaces is still in use, so of
    two that ran at once one is left out, and no row is lost or repeated.
    """
    live = dict.fromkeys(_deliveries(entries).values())
    for e in entries:
        if e.replaces is not None and all(f in live for f in e.replaces):
            for f in e.replaces:
                del live[f]
            live[e.folder] = None
    return list(live)


def read_feedback(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The log as a seven-column table; a missing folder reads as zero rows.

    path is a log, or a plain file or folder of verdicts. fmt is "parquet" or
    "csv" (headed, the seven columns by name, correct kept as text).
    Unreadable data raises rather than reading as empty.
    """
    if not path_exists(spark, path):
        return _read(spark, [], fmt)
    if not path_exists(spark, commits_path(path)):
        return _read(spark, [path], fmt)
    return _read(spark, [folder_path(path, f) for f in _live(_entries(spark, path))], fmt)


def with_defaults(batch: DataFrame) -> DataFrame:
    """Rows as the log stores them.

    A NULL or blank correct_genre becomes real_genre, and a NULL logged_at
    becomes the write time (one timestamp for the whole batch).
    """
    blank = F.coalesce(F.length(txt.trimmed(F.col("correct_genre"))) == 0, F.lit(True))
    return batch.select(
        F.coalesce(F.col("logged_at"), F.current_timestamp()).alias("logged_at"),
        "movie_title", "nb_pred", "bert_pred", "real_genre", "correct",
        F.when(blank, F.col("real_genre")).otherwise(F.col("correct_genre")).alias("correct_genre"))


def source_id(spark: SparkSession, path: str) -> str:
    """Identifies a Parquet delivery by its files: their paths, sizes and modification times.

    A rerun over the same files gives the same id. Other files give another
    one, even if they hold equal rows.
    """
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{n}_{total or 0}".replace("-", "n")


def append_batch(spark: SparkSession, batch: DataFrame, log_path: str, batch_id: str,
                 fmt: str = "parquet") -> DataFrame:
    """Append a batch to the log once; returns the batch rows as stored.

    batch_id names the delivery, for instance by source_id: appending under
    an id that the log has adds nothing, and batches with equal rows but
    different ids are all kept.

    fmt "csv" writes headed CSV batches (timestamps in ISO form) for logs
    that other tools read as text.
    """
    rows = with_defaults(select_schema(batch, FEEDBACK_SCHEMA, "feedback batch"))
    folder = _deliveries(_entries(spark, log_path)).get(batch_id)
    if folder is None:
        folder = uuid.uuid4().hex
        _write(rows, folder_path(log_path, folder), fmt)
        _commit(spark, log_path, [(batch_id, folder, None)])
    elif not path_exists(spark, folder_path(log_path, folder)):
        return rows  # compacted, and its own files were cleared away since
    return _read(spark, [folder_path(log_path, folder)], fmt)


def append_deliveries(spark: SparkSession, verdicts: DataFrame, log_path: str, delivery: Column, fmt: str = "parquet") -> None:
    """Append verdicts logged elsewhere, their values as they are, as one delivery for each value of delivery.

    One job writes them all, and they become part of the log together.
    Deliveries that the log has are left out. NULL is a delivery like any other.
    """
    rows = select_schema(verdicts, FEEDBACK_SCHEMA, "feedback").withColumn("_id", F.coalesce(delivery.cast("string"), F.lit("undated")))
    known = list(_deliveries(_entries(spark, log_path)))
    new = rows.join(spark.createDataFrame([(d,) for d in known], "_id string"), "_id", "left_anti")
    new = new.withColumn("part", F.sha1(F.col("_id").cast("binary")))
    ids = [r["_id"] for r in new.select("_id").distinct().collect()]  # names of deliveries, not rows
    if ids:
        attempt = uuid.uuid4().hex
        _write(new.drop("_id").hint("rebalance", "part"), folder_path(log_path, attempt), fmt, ("part",))
        _commit(spark, log_path, [(d, f"{attempt}/part={hashlib.sha1(d.encode()).hexdigest()}", None) for d in ids])


def compact_log(spark: SparkSession, log_path: str, fmt: str = "parquet", file_bytes: int = FILE_BYTES) -> int:
    """Merges deliveries whose files are under half of file_bytes into files of about that size.

    Returns how many folders were merged; 0 if that would not save a file.
    Rows keep all their values, repeats included. It can run beside writers
    and readers, and a run that stops midway leaves the log as it was.
    """
    live = _live(_entries(spark, log_path))
    if not live:
        return 0
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([folder_path(log_path, f) for f in live])
    folder = F.regexp_extract("path", r"/_data/(.*)/[^/]+$", 1)
    sizes = files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"))
    small = [r for r in sizes.collect() if r["bytes"] / r["n"] < file_bytes / 2]  # a row for each folder
    n_files = math.ceil(sum(r["bytes"] for r in small) / file_bytes)
    if sum(r["n"] for r in small) <= max(n_files, 1):
        return 0
    merged, into = sorted(r["folder"] for r in small), uuid.uuid4().hex
    rows = _read(spark, [folder_path(log_path, f) for f in merged], fmt)
    _write(rows.coalesce(max(n_files, 1)), folder_path(log_path, into), fmt)
    _commit(spark, log_path, [(None, into, merged)])
    return len(merged)


def superseded_folders(spark: SparkSession, log_path: str) -> list[str]:
    """Folders that compaction replaced. They can be removed once no reader or stream that began earlier needs them."""
    entries = _entries(spark, log_path)
    live = set(_live(entries))
    return [folder_path(log_path, e.folder) for e in entries if e.folder not in live]


def read_folders(spark: SparkSession, log_path: str, folders: list[str], fmt: str = "parquet") -> DataFrame:
    return _read(spark, [folder_path(log_path, f) for f in folders], fmt)
