"""WARC archives of web pages, written and read as tables of payload chunks.

A payload of any size is several rows (record, chunk number, data), and its
digest is carried from chunk to chunk, so no step after the scan holds a whole
payload. Each chunk is one chunk of HTTP's chunked transfer coding, and each
archive is a plain WARC 1.1 file in one gzip stream, written by Spark's text
writer. So archives work on any file system that Spark knows, and lost tasks
leave nothing behind.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import join_counted, read_table, stored

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 1000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_BATCH_BYTES = 16 << 20


def payload_chunks(pages: DataFrame, payload: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """pages with a row for each chunk: chunk (from 0), data and last. A NULL or empty payload is one empty chunk."""
    data = F.coalesce(payload.cast("binary"), F.lit(b""))
    chunks = F.greatest(F.ceil(F.octet_length(data) / chunk_bytes).cast("int"), F.lit(1))
    cut = pages.withColumn("payload", data).select("*", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
    return cut.select(*[F.col(f"`{c}`") for c in pages.columns], "chunk", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
                      (F.col("chunk") == chunks - 1).alias("last"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """The rows of last chunks, with payload_bytes and payload_digest in place of the chunk. A payload's chunks follow one another."""
    names = [c for c in chunks.columns if c not in ("chunk", "data", "last")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, size = sha1(), 0
        for batch in batches:
            found = []
            for data, last in zip(batch.column(batch.schema.names.index("data")), batch.column(batch.schema.names.index("last")).to_pylist()):
                part = data.as_buffer()
                digest.update(part)
                size += part.size
                if last:
                    found.append((size, digest.hexdigest()))
                    digest, size = sha1(), 0
            ends = batch.filter(batch.column(batch.schema.names.index("last"))).select(names)
            sizes, digests = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*ends.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                             [*names, "payload_bytes", "payload_digest"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chunks.schema if f.name in names)
    return chunks.mapInArrow(work, f"{schema}, payload_bytes long, payload_digest string")


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(":"), digest, F.lit(">"))


def _records(pages: DataFrame, least_bytes: int, chunk_bytes: int) -> DataFrame:
    """(key, check, page_id, payload_bytes, payload_digest, original): original is NULL for a page that keeps its payload."""
    digests = stored(payload_digests(payload_chunks(pages.select("key", "check", "page_id", "html"), F.col("html"), chunk_bytes).drop("html"))).distinct()
    large = digests.where(F.col("payload_bytes") >= least_bytes)
    copies = stored(large.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("original")).where("n > 1"))
    found = join_counted(digests, copies, ["payload_digest"])
    return found.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def write_archives(pages: DataFrame, path: str, date: str | None = None, least_bytes: int = LEAST_REVISIT_BYTES,
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes pages (page_id, url, html) as WARC records to new archives in the folder path.

    Of equal payloads of at least least_bytes, the page with the largest
    page_id keeps its payload, and the others are revisit records that refer
    to it. A NULL html is an empty payload, and a NULL url is left out. Rows
    that share that largest page_id all keep their payload. An empty table
    gives archives without records. date is when the pages were fetched
    (default: now).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    row = ("page_id", "url", "html")
    keyed = pages.select(*row, F.xxhash64(*row).alias("key"), F.xxhash64(F.lit(1), *row).alias("check"))
    records = _records(keyed, least_bytes, chunk_bytes).drop("page_id")
    size, revisit = F.col("payload_bytes"), F.col("original").isNotNull()
    whole, rest = F.floor(size / chunk_bytes), size % chunk_bytes
    body = whole * (chunk_bytes + len(f"{chunk_bytes:X}") + 4) + F.when(rest > 0, rest + F.length(F.hex(rest)) + 4).otherwise(0) + 5
    http = F.concat(F.lit(_HTTP), F.when(revisit, F.concat(F.lit("Content-Length: "), size.cast("string"))).otherwise(F.lit("Transfer-Encoding: chunked")), F.lit("\r\n"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": _record_id(F.col("page_id"), F.col("payload_digest")),
        "WARC-Date": F.lit(date), "WARC-Target-URI": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("original"), F.col("payload_digest"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.length(http) + 2 + F.when(revisit, 0).otherwise(body)).cast("string")}
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()], F.lit(""), http)
    kept = keyed.join(records, ["key", "check"]).withColumn("html", F.when(~revisit, F.col("html")))
    rows = payload_chunks(kept.select("html", header.alias("header"), revisit.alias("revisit")), F.col("html"), chunk_bytes)
    data = F.when(F.octet_length("data") > 0, F.concat(F.hex(F.octet_length("data").cast("long")).cast("binary"), F.lit(b"\r\n"), "data"))
    end = F.when(F.col("last"), F.when(F.col("revisit"), F.lit(b"\r\n")).otherwise(F.lit(b"0\r\n\r\n\r\n")))
    parts = F.array(F.when(F.col("chunk") == 0, F.col("header").cast("binary")), data, end)
    lines = rows.select(F.explode(F.filter(parts.cast("array<string>"), lambda p: p.isNotNull())).alias("line"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


class ArchiveParser:
    """Turns the lines of archives, one after another, into rows of payload chunks."""

    def __init__(self):
        self.state, self.headers, self.http = "between", {}, {}

    @staticmethod
    def _header(headers: dict, line: bytes) -> None:
        name, _, value = line.partition(b":")
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")

    def _row(self, last: bool) -> tuple:
        data, self.parts = b"".join(self.parts), []
        self.digest.update(data)
        self.size, self.chunk = self.size + len(data), self.chunk + 1
        get = self.headers.get
        size, digest, known = self.size, self.digest.hexdigest(), get("warc-payload-digest", "").removeprefix("sha1:")
        if get("warc-type") == "revisit":
            size, digest = int(self.http.get("content-length", 0)), known
        return (get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"), self.chunk, last, data, size, digest,
                digest == known if last else None)

    def feed(self, line: bytes) -> tuple | None:
        """The row that this line completes, if any. A payload chunk waits for the next one, which tells whether it was the last."""
        if self.state == "data":
            if self.want >= len(line) + 2:
                self.parts.append(line + b"\r\n")
                self.want -= len(line) + 2
            else:
                self.parts.append(line[:self.want])
                self.state = "size"
        elif self.state == "size":
            self.want = int(line.split(b";")[0], 16)
            waiting, self.state = bool(self.parts), "data" if self.want else "between"
            if waiting or not self.want:
                return self._row(last=not self.want)
        elif self.state == "between":
            if line.startswith(b"WARC/"):
                self.state, self.headers, self.http = "headers", {}, {}
        elif line:
            self._header(self.headers if self.state == "headers" else self.http, line)
        elif self.state == "headers":
            self.state = "http" if self.headers.get("content-type", "").startswith("application/http") else "between"
        else:
            self.parts, self.digest, self.size, self.chunk = [], sha1(), 0, -1
            self.state = "size" if self.http.get("transfer-encoding") == "chunked" else "between"
            if self.headers.get("warc-type") == "revisit":
                return self._row(last=True)
        return None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The payload chunks of all records in archives that write_archives has written.

    Each row has record_id, record_type, url, refers_to, chunk, last, data,
    and size and digest of the payload up to this chunk. The row with `last`
    has those of the whole payload, and whether they are as the record says
    (intact). Without payloads, only these rows come back, with empty data.
    A revisit record is one row with size and digest of the payload that it
    refers to. Other records are passed over.
    """
    schema = ("record_id string, record_type string, url string, refers_to string, chunk int, last boolean, data binary, "
              "payload_bytes long, payload_digest string, intact boolean")
    columns = [pa.string()] * 4 + [pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [field.split()[0] for field in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, rows, held = ArchiveParser(), [], 0
        for batch in batches:
            for line in batch.column(0).to_pylist():
                row = parser.feed(line)
                if row and (payloads or row[5]):
                    rows.append(row if payloads else (*row[:6], b"", *row[7:]))
                    held += len(rows[-1][6]) + 200
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), columns)], names)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), columns)], names)

    return spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").cast("binary")).mapInArrow(work, schema)


def page_id_of(record_id: Column, kind: str) -> Column:
    """The page_id in a record's identifier. A NULL or empty one is NULL."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1)), F.lit("")).cast(kind)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new archives of all pages say about each page."""
    pages, path = read_table(spark, tables_dir, "pages"), f"{work_dir(spark)}/genrelab/archives/{uuid.uuid4().hex}"
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType.simpleString()
    return read_archives(spark, path, payloads=False).select(
        page_id_of(F.col("record_id"), kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id_of(F.col("refers_to"), kind).alias("refers_to"), "url", "intact")
